"""Exact duplicates by progressive refinement: length, prefix hash, full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.scratch import Scratch

PREFIX_CHARS = 64
RESULTS = ("keep_id", "group_size", "kept", "text_sha256")


def without_whitespace(text: Column) -> Column:
    """``text`` without ASCII white space; NULL counts as the empty text."""
    out = F.coalesce(text, F.lit(""))
    for char in " \t\n\x0b\x0c\r":
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS, hash_all: bool = False) -> DataFrame:
    """Mark every row with the row of its group of equal texts that stays.

    Texts are equal when they are identical without ASCII white space.  Groups
    are refined in three steps: rows that share their length with no other row
    leave first, then those whose length and prefix hash are unique; only the
    rest are hashed in full.  The counts of the first two steps come from a
    table of group sizes by length and prefix hash, never from the texts again.

    Adds ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (of the compared text, in hex; NULL where no full hash was
    needed, unless ``hash_all`` asks for it in every row).  Of equal texts the one with the most characters stays, then the
    smallest id (a NULL id comes last).  Rows that repeat both text and id count
    separately in ``group_size`` and are all kept or all dropped.  NULL and empty
    texts form one group.  An input column named like a result is replaced.
    """
    spark = docs.sparkSession
    tables = Scratch(spark, "exact_dedup")
    rows = (docs.drop(*RESULTS)
            .withColumn("_same", without_whitespace(F.col(text_col)))
            .withColumn("_len", F.length("_same"))
            .withColumn("_prefix", F.xxhash64(F.substring("_same", 1, prefix_chars))))

    sizes = tables.table(rows.groupBy("_len", "_prefix").count(), "sizes")
    by_length = sizes.groupBy("_len").agg(F.sum("count").alias("rows")).where("rows > 1")
    by_prefix = (sizes.where("count > 1").join(by_length, "_len", "left_semi")
                 .select("_len", "_prefix", F.lit(True).alias("_open")))
    by_prefix = tables.table(by_prefix, "open_groups")

    # Rows that left early get a join key of their own: NULL keys would all meet in one task.
    alone = F.concat_ws("/", "_len", "_prefix")
    hashed = (rows.join(by_prefix, ["_len", "_prefix"], "left")
              .withColumn("text_sha256", F.when(F.lit(hash_all) | F.coalesce("_open", F.lit(False)),
                                                F.sha2(F.col("_same"), 256)))
              .withColumn("_key", F.coalesce("text_sha256", alone))
              .withColumn("_chars", F.length(F.coalesce(F.col(text_col), F.lit("")))))
    first = F.struct(-F.col("_chars"), F.col(id_col).isNull(), F.col(id_col))
    groups = (hashed.where("_open").groupBy("_key")
              .agg(F.count("*").alias("group_size"), F.min(first).alias("_first"))
              .where("group_size > 1")
              .select("_key", "group_size", F.col(f"_first.{id_col}").alias("keep_id")))
    groups = tables.table(groups, "groups")

    size, keep = F.col("group_size"), F.col("keep_id")
    return (hashed.join(groups, "_key", "left")
            .withColumn("keep_id", F.when(size.isNull(), F.col(id_col)).otherwise(keep))
            .withColumn("group_size", F.coalesce(size, F.lit(1).cast("long")))
            .withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id_col)))
            .drop("_key", "_len", "_prefix", "_same", "_open", "_chars"))
