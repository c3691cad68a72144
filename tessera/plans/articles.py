"""Scientific-article retrieval jobs: exact and inverted-file nearest
neighbours by cosine, distance-bounded neighbours, dense/keyword rank fusion,
identifier extraction, search-index batches and text embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json import json_paths
from tessera.operators import retrieval as R
from tessera.session import new_run_dir
from tessera.sources.tables import read_table

DIM = 1024
NLIST = 1024
NPROBE = 10
LEAST_CELL = 0.5  # of the average; smaller cells would use up probes for few articles
K = 5
RELATED_K, MAX_DISTANCE = 3, 0.5
REF = "opensearch_ref_id"


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def usable_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, vec, norm)`` of articles with a full, non-zero vector."""
    return R.unit_vectors(articles(spark, tables_dir), REF, "article_vector", DIM)


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles(spark, tables_dir).select(F.col(REF).alias("neighbor_ref"),
                                              F.col("article_title").alias("neighbor_title"))


def article_neighbors(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Exact ``k`` most similar other articles per article by cosine."""
    u = usable_vectors(spark, tables_dir)
    top = R.exact_topk(u, u, k).select(F.col("query_id").alias("query_ref"), "rank",
                                       F.col("neighbor_id").alias("neighbor_ref"), "score")
    return top.join(_titles(spark, tables_dir), "neighbor_ref").select(
        "query_ref", "rank", "neighbor_ref", "score", "neighbor_title")


def related_articles_within(spark: SparkSession, tables_dir: str, k: int = RELATED_K,
                            max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Up to ``k`` closest other articles with cosine distance below ``max_distance``."""
    u = usable_vectors(spark, tables_dir)
    top = R.exact_topk(u, u, k).where(1.0 - F.col("score") < max_distance)
    return top.select(F.col("query_id").alias("query_ref"), "rank",
                      F.col("neighbor_id").alias("neighbor_ref"),
                      (1.0 - F.col("score")).alias("distance"))


def build_ivf(spark: SparkSession, tables_dir: str, nlist: int = NLIST):
    """Learn up to ``nlist`` cosine centroids and store every usable article under
    its nearest one.  Returns ``(centroids DataFrame, centroid matrix, cells)``."""
    u = usable_vectors(spark, tables_dir)
    n = u.count()
    cents = R.train_centroids(u, max(1, min(nlist, n)), least=LEAST_CELL)
    matrix = R.load_centroids(cents)
    cells = R.assign_cells(u, matrix)
    return cents, matrix, cells


def article_ivf_build(spark: SparkSession, tables_dir: str, nlist: int = NLIST) -> DataFrame:
    """Write the centroids and the articles by cell; return the cell of every usable article."""
    index = write_ivf_index(spark, tables_dir, new_run_dir(spark, "ivf"), nlist)
    return spark.read.parquet(index["articles"]).select(REF, F.col("cell").cast("int"))


def write_ivf_index(spark: SparkSession, tables_dir: str, out_dir: str,
                    nlist: int = NLIST) -> dict[str, str]:
    """Write the centroid table and the articles partitioned by cell."""
    cents, _, cells = build_ivf(spark, tables_dir, nlist)
    paths = {"centroids": f"{out_dir}/centroids", "articles": f"{out_dir}/articles"}
    cents.write.mode("errorifexists").parquet(paths["centroids"])
    stored = articles(spark, tables_dir).join(cells.withColumnRenamed("id", REF), REF)
    stored.repartition("cell").write.mode("errorifexists").partitionBy("cell").parquet(paths["articles"])
    return paths


def search_ivf_index(spark: SparkSession, index: dict[str, str], k: int = K,
                     nprobe: int = NPROBE) -> DataFrame:
    """Approximate ``k`` nearest stored articles for every stored article."""
    matrix = R.load_centroids(spark.read.parquet(index["centroids"]))
    stored = spark.read.parquet(index["articles"])
    u = R.unit_vectors(stored, REF, "article_vector", DIM)
    indexed = R.unit_vectors(stored, REF, "article_vector", DIM, keep=("cell",))
    top = R.ivf_search(u, indexed, matrix, k, nprobe)
    return top.select(F.col("query_id").alias("query_ref"), "rank",
                      F.col("neighbor_id").alias("neighbor_ref"), "score")


def article_ivf_search(spark: SparkSession, tables_dir: str, k: int = K,
                       nprobe: int = NPROBE, index_dir: str | None = None) -> DataFrame:
    """Build the inverted-file index (in a fresh folder) and search it for every article."""
    index = write_ivf_index(spark, tables_dir, index_dir or new_run_dir(spark, "ivf"))
    return search_ivf_index(spark, index, k, nprobe)


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles(spark, tables_dir).select(
        F.col(REF).alias("id"),
        F.concat(F.col("article_title"), F.lit(" "), F.coalesce(F.col("summary"), F.lit("")))
        .alias("text"))


def keyword_neighbors(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """``(query_ref, neighbor_ref, rank)``: other articles by positive TF-IDF cosine."""
    docs = article_texts(spark, tables_dir)
    counts = R.term_counts(docs, "id", "text", materialize=True)
    vocab = R.term_idf(docs, counts)
    w = R.tfidf_weights(counts, vocab, id_col="id")
    q = w.withColumnRenamed("id", "query_ref")
    d = w.withColumnRenamed("id", "neighbor_ref")
    return R.sparse_topk(q, d, k, "query_ref", "neighbor_ref", exclude_self=True)


def article_hybrid_neighbors(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Reciprocal-rank fusion of the dense and keyword neighbour lists."""
    dense = article_neighbors(spark, tables_dir, k).select("query_ref", "neighbor_ref", "rank")
    sparse = keyword_neighbors(spark, tables_dir, k).select("query_ref", "neighbor_ref", "rank")
    fused = R.reciprocal_rank_fusion([dense, sparse], "query_ref", "neighbor_ref", k)
    return fused.select("query_ref", F.col("rank").cast("int"), "neighbor_ref", "fused_score")


def article_identifiers(spark: SparkSession, tables_dir: str, default: str = "n/a") -> DataFrame:
    """DOI and PMID from the identifiers JSON, ``default`` when missing or null."""
    cols = json_paths("identifiers_json", {"doi": "$.doi", "pmid": "$.pmid"}, default)
    return articles(spark, tables_dir).select(REF, cols["doi"].alias("doi"),
                                              cols["pmid"].alias("pmid"))


def article_index_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        batch_rows: int = 1000) -> DataFrame:
    """Search-index ``add`` records: id, title, space-joined authors, year.

    They are written as JSON files of at most ``batch_rows`` records each.
    """
    from tessera.operators.extract import index_actions
    records = index_actions(articles(spark, tables_dir), "add", REF,
                         {"title": "article_title", "year": "publication_year"},
                         list_field=("authors", "authors_list"))
    path = out_dir or new_run_dir(spark, "index_batches")
    records.write.mode("errorifexists").option("maxRecordsPerFile", batch_rows).option("ignoreNullFields", "false").json(path)
    return spark.read.schema(records.schema).json(path)


def article_embed(spark: SparkSession, tables_dir: str, dim: int = DIM,
                  encoder=None) -> DataFrame:
    """One vector per article from title plus summary.

    ``encoder`` is a callable from a list of texts to a 2-D array, loaded once
    per task inside an iterator pandas UDF; without one, signed feature
    hashing into ``dim`` buckets runs in the JVM.
    """
    texts = article_texts(spark, tables_dir)
    if encoder is None:
        out = R.hashed_embedding(texts, "id", F.col("text"), dim)
    else:
        out = texts.select("id", R.encode_with(encoder, dim)(F.col("text")).alias("embedding"))
    return out.select(F.col("id").alias(REF), "embedding")


# DuckDB SQL stating what each job returns, used by the tests.
_USABLE = """
u AS (SELECT opensearch_ref_id AS id, article_title AS title,
             CAST(article_vector AS DOUBLE[]) AS v FROM articles
      WHERE article_vector IS NOT NULL AND len(article_vector) = 1024
        AND list_dot_product(CAST(article_vector AS DOUBLE[]), CAST(article_vector AS DOUBLE[])) > 0),
pairs AS (SELECT a.id AS q, b.id AS c, b.title, list_cosine_similarity(a.v, b.v) AS score
          FROM u a JOIN u b ON a.id <> b.id)
"""

ARTICLE_NEIGHBORS_SQL = f"""
WITH {_USABLE}
SELECT q AS query_ref, CAST(rank AS INTEGER) AS rank, c AS neighbor_ref, score, title AS neighbor_title
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY q ORDER BY round(score, 9) DESC, c) AS rank FROM pairs)
WHERE rank <= 5
"""

RELATED_ARTICLES_WITHIN_SQL = f"""
WITH {_USABLE}
SELECT q AS query_ref, CAST(rank AS INTEGER) AS rank, c AS neighbor_ref, 1 - score AS distance
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY q ORDER BY round(score, 9) DESC, c) AS rank
      FROM pairs WHERE 1 - score < 0.5)
WHERE rank <= 3
"""

ARTICLE_IDENTIFIERS_SQL = """
SELECT opensearch_ref_id,
       COALESCE(CASE WHEN json_valid(identifiers_json) AND json_type(identifiers_json) = 'OBJECT'
                     THEN json_extract_string(identifiers_json, '$.doi') END, 'n/a') AS doi,
       COALESCE(CASE WHEN json_valid(identifiers_json) AND json_type(identifiers_json) = 'OBJECT'
                     THEN json_extract_string(identifiers_json, '$.pmid') END, 'n/a') AS pmid
FROM articles
"""

ARTICLE_INDEX_BATCH_SQL = """
SELECT 'add' AS type, opensearch_ref_id AS id, article_title AS title,
       array_to_string(list_filter(authors_list, lambda x: x IS NOT NULL), ' ') AS authors,
       publication_year AS year
FROM articles
"""
