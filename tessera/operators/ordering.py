"""Limits, top-k and dense numbering under a total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def top_rows(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """First ``n`` rows under ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    only its own top ``n`` before the single final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Best ``k`` rows of each group; Spark inserts a per-task group limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def with_previous(df: DataFrame, by: list[str], part: Column, order: list[str], values: list[str] | None = None,
                  name: str = "previous") -> DataFrame:
    """Add a struct of ``order`` and ``values`` from the row before, among rows with the same ``by``.

    ``part`` splits long histories: it must never fall along ``order``, such as the
    day of a first column that holds a time.  Each part is sorted alone and only its
    last row goes on to the next, so no history is sorted whole in one task.  NULL
    comes first in ``order`` and ``part``; the columns in ``by`` hold none.
    """
    row = F.struct(*order, *(values or []))
    df = df.withColumn("_part", part)
    last = df.groupBy(*by, "_part").agg(F.max_by(row, F.struct(*order)).alias("_last"))
    carried = last.select(*by, "_part", F.lag("_last").over(Window.partitionBy(*by).orderBy("_part")).alias("_carried"))
    near = df.withColumn("_near", F.lag(row).over(Window.partitionBy(*by, "_part").orderBy(*order)))
    return (near.join(carried, [*by, "_part"], "left")
            .select(*[c for c in df.columns if c != "_part"], F.coalesce("_near", "_carried").alias(name)))


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no",
                start: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` under a total ``order`` without a
    single-partition window.

    The sorted rows are checkpointed to the shared folder so that partition
    boundaries are fixed; each partition's size is counted (one row per
    partition), running offsets are computed over that small table, and every
    row gets ``offset + position within its partition``.  Only the columns in
    ``keep`` are stored, if given.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = (df.orderBy(*order).select(*(keep or df.columns))
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    numbered = sorted_df.join(F.broadcast(offsets), "_pid")
    pos = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (numbered
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + pos + F.lit(start))
            .drop("_pid", "_mono", "_offset"))


def store_pages(df: DataFrame, order: list[Column], path: str, keep: list[str]) -> None:
    """Write the columns in ``keep`` of every row with its number under ``order``.

    Each file holds a range of numbers, so that later reads of a page skip the others.
    """
    number_rows(df, order, keep=keep).write.mode("errorifexists").parquet(path)


def read_pages(spark: SparkSession, path: str, page_size: int, page: int | None = None) -> DataFrame:
    """Stored rows with ``row_no`` and ``page = (row_no - 1) div page_size + 1``; pages start at 1.

    With ``page`` set, only its range of rows is read, equal to
    ``orderBy().offset((page - 1) * size).limit(size)``.
    """
    rows = spark.read.parquet(path)
    if page is not None:
        rows = rows.where(F.col("row_no").between((page - 1) * page_size + 1, page * page_size))
    return rows.withColumn("page", F.floor((F.col("row_no") - 1) / F.lit(page_size)).cast("long") + 1)
