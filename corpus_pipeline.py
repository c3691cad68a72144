"""The corpus pipeline: documents in, a packing plan for training sequences out.

``STAGES`` lists its steps in order.  Each takes ``(spark, docs, tables_dir)``
and works on all rows that its predecessor kept.  All but the last return the
columns of ``documents``; every result is written and read again before the next
step, so a lost executor costs at most one step's running tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import json_tokenizer
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.jobs import tokenizer_file
from tessera.llm.language_id import UNKNOWN, identify_languages
from tessera.llm.packing import pack
from tessera.llm.repeats import cut_repeats
from tessera.llm.simhash import simhash_groups
from tessera.sources.scratch import Scratch
from tessera.sources.tables import read_table

# Executors still hold some memory of earlier stages when the last one begins.
WORDS_KEPT, BLOCK_BYTES = 150_000, 1_000_000


def place() -> Column:
    """Puts rows with the smallest id first and those without one last; rows that share an id have an order, too."""
    return F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")


def numbered(docs: DataFrame, tables: Scratch) -> DataFrame:
    """Add ``_row``, a number that no other row has and that every read of ``docs`` gives again.

    It is made of the row's file and its place there.  Rows that come from no file
    are stored first.
    """
    docs = docs if docs.inputFiles() else tables.table(docs, "input")
    rows = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    files = sorted(r[0] for r in rows.select("_file").distinct().collect())
    files = docs.sparkSession.createDataFrame([(f, i) for i, f in enumerate(files)], "_file string, _number long")
    number = F.shiftleft("_number", 40) + F.col("_at")
    return rows.join(F.broadcast(files), "_file").select(*docs.columns, number.alias("_row"))


def without(docs: DataFrame, dropped: DataFrame, tables: Scratch) -> DataFrame:
    """Numbered ``docs`` without the rows in ``dropped``, a stored list that is shorter than that of the rest."""
    return docs.join(tables.table(dropped, "dropped"), "_row", "left_anti").select(docs.columns).drop("_row")


def with_own_names(docs: DataFrame, *read: str) -> DataFrame:
    """``docs`` with all columns but those ``read`` renamed, so that an operator's results replace none of them."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c not in read})


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, unwanted: tuple[str, ...] = ()) -> DataFrame:
    """Documents without letters go, and those mainly in a language that is not wanted; a missing ``lang`` is filled in.

    Texts that switch between languages count for the one with most of their
    words.  All texts with letters stay where no labelled ones are there to learn
    from.
    """
    found = identify_languages(with_own_names(docs, "text"), docs.select("text", "lang"))
    known = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    kept = found.where((known.isNotNull() & ~known.isin(*unwanted)) | (known.isNull() & F.col("text").rlike(r"\p{L}")))
    own = {c: F.col("text" if c == "text" else f"_own_{c}") for c in docs.columns}
    own["lang"] = F.coalesce(own["lang"], known)
    return kept.select([value.alias(c) for c, value in own.items()])


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document stays of those equal without white space."""
    tables = Scratch(spark, "exact_dedup")
    docs = numbered(docs, tables)
    found = exact_duplicates(docs.select(place().alias("place"), "text"), "place")
    return without(docs, found.where("NOT kept").select("place._row"), tables)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id stays of those linked by SimHash fingerprints."""
    tables = Scratch(spark, "near_dedup")
    docs = numbered(docs, tables)
    groups = tables.table(simhash_groups(docs, "_row", words=3, max_bits=2).select("_row", "component_id"), "groups")
    first = (groups.join(docs.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.count("*").alias("size"), F.min(place())["_row"].alias("first")).where("size > 1"))
    return without(docs, groups.join(first, "component_id").where("_row <> first").select("_row"), tables)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of 50 bytes or more stay in the first document that has them.

    Documents without an id come in the order of a hash of their text.

    Characters that a cut would leave incomplete go with it, and so do documents
    of which nothing is left.
    """
    order = F.coalesce("doc_id", F.xxhash64("text"))
    rest = cut_repeats(with_own_names(docs.withColumn("_order", order), "text", "_order"), "_order", shared_ids=True, whole_chars=True)
    rest = rest.withColumn("text", F.col("kept").cast("string")).where("n_removed = 0 OR text <> ''")
    own = {c: F.col("text" if c == "text" else f"_own_{c}") for c in docs.columns}
    own["n_chars"] = F.length("text").cast("long")
    return rest.select([own[c].alias(c) for c in docs.columns])


def plan_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's token ids go in sequences of 2048."""
    ids = json_tokenizer.encode_texts(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"), end_id=1,
                                       words_kept=WORDS_KEPT, block_bytes=BLOCK_BYTES)
    return pack(ids, capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", plan_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs, tables, before = read_table(spark, tables_dir, "documents"), Scratch(spark, "corpus_pipeline"), None
    for name, stage in STAGES:
        docs = tables.table(stage(spark, docs, tables_dir), name)
        if before:
            tables.drop(before)
        before = name
    return docs
