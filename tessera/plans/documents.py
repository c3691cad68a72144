"""Document-corpus jobs: TF-IDF vocabulary and weights, keyword search,
retrieval chunks and licence lines with context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.operators import retrieval as R
from tessera.sources.scratch import Scratch
from tessera.sources.tables import read_table

CHUNK_SIZE, CHUNK_OVERLAP = 512, 100
CONTEXT_LINES = 2
SEARCH_K = 5
CONTEXTS, MAX_CONTEXT_DISTANCE, CONTEXT_DIM = 3, 0.5, 256


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus term with its code-point index, document frequency and smoothed idf."""
    return R.tfidf_vocabulary(documents(spark, tables_dir))


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length TF-IDF weight per (document, term)."""
    docs = documents(spark, tables_dir)
    counts = R.term_counts(docs, "doc_id", "text", materialize=True)
    return R.tfidf_weights(counts, R.term_idf(docs, counts))


def keyword_search(spark: SparkSession, tables_dir: str, k: int = SEARCH_K) -> DataFrame:
    """Best ``k`` documents per benchmark query by TF-IDF cosine."""
    docs = documents(spark, tables_dir)
    counts = R.term_counts(docs, "doc_id", "text", materialize=True)
    tables = Scratch(spark, "keyword_search")
    vocab = tables.table(R.term_idf(docs, counts), "vocabulary")
    queries = read_table(spark, tables_dir, "benchmark").select("item_id", "text")
    q_counts = R.term_counts(queries, "item_id", "text", materialize=True)
    asked = tables.table(vocab.join(q_counts.select("term").distinct(), "term", "left_semi"), "asked")
    q_weights = R.tfidf_weights(q_counts, asked, id_col="item_id")
    # Every term counts for a document's length, but only terms of queries need a weight.
    postings = counts.join(asked, "term").join(R.text_lengths(counts, vocab), "doc_id").select(
        "doc_id", "term", (F.col("count") * F.col("idf") / F.col("length")).alias("weight"))
    top = R.sparse_topk(q_weights, postings, k, "item_id", "doc_id")
    return top.select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def document_chunks(spark: SparkSession, tables_dir: str, size: int = CHUNK_SIZE,
                    overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Overlapping white-space-token chunks of every document, numbered from 0."""
    return R.chunk_tokens(documents(spark, tables_dir), "doc_id", "text", size, overlap)


def question_contexts(spark: SparkSession, tables_dir: str, k: int = CONTEXTS,
                      max_distance: float = MAX_CONTEXT_DISTANCE) -> DataFrame:
    """For every benchmark question, the ``k`` closest document chunks as context for an answer.

    Questions and chunks become word-hash vectors; only chunks nearer than
    ``max_distance`` (1 minus the cosine) count, equally near ones in order of
    document and place.  Repeated rows count once, texts of one ``item_id`` are one
    question, and texts without words match nothing.
    """
    tables = Scratch(spark, "question_contexts")
    unsigned = F.lpad(F.hex(F.col("doc_id").bitwiseXOR(F.lit(-2**63))), 16, "0")
    docs = read_table(spark, tables_dir, "documents").select(unsigned.alias("place"), F.struct("doc_id", "source").alias("doc"), "text")

    def chunks(docs: DataFrame) -> DataFrame:
        # The id sorts like document and place; the text tells apart documents that share an id.
        key = F.concat("doc.place", F.lpad(F.hex("start_token"), 8, "0"), F.hex(F.xxhash64("text", "doc.doc.source")))
        found = R.chunk_tokens(docs.select(F.struct("place", "doc").alias("doc"), "text"), "doc", "text", CHUNK_SIZE, CHUNK_OVERLAP)
        return found.select(key.alias("id"), "doc.doc.*", "start_token", "text")
    questions = read_table(spark, tables_dir, "benchmark").where("item_id IS NOT NULL").select(F.col("item_id").alias("id"), "text")

    def vectors(texts: DataFrame, name: str) -> DataFrame:
        return tables.table(R.unit_vectors(R.word_vectors(texts, "id", F.col("text"), CONTEXT_DIM), "id", "embedding", CONTEXT_DIM), name)

    found = tables.table(R.nearest_within(vectors(questions, "questions"), vectors(chunks(docs), "vectors"), k, max_distance), "found")
    # Only documents with a chunk among the closest are cut again for their texts.
    named = docs.join(found.select(F.substring("neighbor_id", 1, 16).alias("place")).distinct(), "place", "left_semi")
    texts = chunks(named).join(found.select(F.col("neighbor_id").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    return found.join(texts, found.neighbor_id == texts.id).select(
        F.col("query_id").alias("item_id"), "rank", "doc_id", "start_token", "source", "text", (1 - F.col("score")).alias("distance"))


def document_line_context(spark: SparkSession, tables_dir: str,
                          n: int = CONTEXT_LINES) -> DataFrame:
    """Lines mentioning a licence plus ``n`` lines either side, numbered from 1.

    The context window runs over one document's lines (bounded by its length).
    """
    lines = documents(spark, tables_dir).select(
        "doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line"))
    low = F.lower(F.col("line"))
    lines = lines.select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line",
                         (low.contains("licence") | low.contains("license")).alias("is_match"))
    w = Window.partitionBy("doc_id").orderBy("line_no").rowsBetween(-n, n)
    near = F.max(F.col("is_match").cast("int")).over(w)
    docs_with_match = lines.where("is_match").select("doc_id").distinct()
    return (lines.join(docs_with_match, "doc_id", "left_semi")
            .withColumn("_near", near).where(F.col("_near") == 1)
            .select("doc_id", "line_no", "line", "is_match"))


# DuckDB SQL stating what each job returns, used by the tests.
_TOKENS = """
toks AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}')) AS term
         FROM documents),
vocab AS (SELECT term, COUNT(DISTINCT doc_id) AS df,
                 ln((1 + (SELECT COUNT(*) FROM documents)) / (1 + COUNT(DISTINCT doc_id))) + 1 AS idf
          FROM toks GROUP BY term),
raw AS (SELECT doc_id, term, COUNT(*) * ANY_VALUE(idf) AS raw
        FROM toks JOIN vocab USING (term) GROUP BY doc_id, term),
weights AS (SELECT doc_id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY doc_id)) AS weight
            FROM raw)
"""

TFIDF_VOCABULARY_SQL = f"""
WITH {_TOKENS}
SELECT term, ROW_NUMBER() OVER (ORDER BY term) - 1 AS term_index, df, idf FROM vocab
"""

TFIDF_WEIGHTS_SQL = f"WITH {_TOKENS} SELECT doc_id, term, weight FROM weights"

KEYWORD_SEARCH_SQL = f"""
WITH {_TOKENS},
qt AS (SELECT item_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term
       FROM benchmark),
qraw AS (SELECT item_id, term, COUNT(*) * ANY_VALUE(idf) AS raw FROM qt JOIN vocab USING (term)
         GROUP BY item_id, term),
qw AS (SELECT item_id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY item_id)) AS weight
       FROM qraw),
scores AS (SELECT item_id, doc_id, SUM(qw.weight * weights.weight) AS score
           FROM qw JOIN weights USING (term) GROUP BY item_id, doc_id HAVING SUM(qw.weight * weights.weight) > 0)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id) AS rank FROM scores)
WHERE rank <= 5
""".replace("{{", "{").replace("}}", "}")

DOCUMENT_CHUNKS_SQL = """
WITH t AS (SELECT doc_id, regexp_extract_all(text, '[^\\s\\p{Z}\\x{0B}\\x{85}]+') AS tok FROM documents),
s AS (SELECT doc_id, tok, len(tok) AS n, unnest(range(0, len(tok), 412)) AS st FROM t WHERE len(tok) > 0)
SELECT doc_id, CAST(st // 412 AS INTEGER) AS chunk_no, CAST(st AS INTEGER) AS start_token,
       CAST(least(st + 512, n) - st AS INTEGER) AS n_tokens,
       array_to_string(tok[st + 1 : least(st + 512, n)], ' ') AS text
FROM s WHERE st = 0 OR st + 100 < n
"""

DOCUMENT_LINE_CONTEXT_SQL = """
WITH l AS (SELECT doc_id, CAST(generate_subscripts(string_split(text, chr(10)), 1) AS INTEGER) AS line_no,
                  unnest(string_split(text, chr(10))) AS line FROM documents),
m AS (SELECT *, contains(lower(line), 'licence') OR contains(lower(line), 'license') AS is_match FROM l)
SELECT doc_id, line_no, line, is_match FROM m a
WHERE EXISTS (SELECT 1 FROM m b WHERE b.doc_id = a.doc_id AND b.is_match
              AND abs(b.line_no - a.line_no) <= 2)
"""
