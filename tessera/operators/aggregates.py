"""Grouped aggregations; all run as Spark's partial (map-side) plus final aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import top_rows


def group_count_having(df: DataFrame, keys: list[str], min_count: int,
                       name: str = "rows") -> DataFrame:
    """GROUP BY keys, COUNT(*), HAVING count >= min_count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) >= min_count))


def one_per_group(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One representative row per key: the smallest under ``order`` (explicit, not arbitrary)."""
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_r"))
            .select(*keys, "_r.*"))


def map_sum(df: DataFrame, expr: Column, name: str, count_name: str | None = None) -> DataFrame:
    """Element-wise expression, then a global sum of per-partition partial sums."""
    aggs = [F.sum(expr).alias(name)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.agg(*aggs)


def popular_pairs(df: DataFrame, a: str, a_name: str, b: str, b_name: str,
                  k: int) -> DataFrame:
    """The ``k`` most frequent (a, b) pairs with rank, ties by a then b ascending."""
    counts = df.groupBy(a, b).agg(F.min(a_name).alias(a_name), F.min(b_name).alias(b_name),
                                  F.count(F.lit(1)).alias("trips"))
    top = top_rows(counts, [F.col("trips").desc(), F.col(a), F.col(b)], k)
    return top.select(F.col("rank").cast("int"), a, a_name, b, b_name, "trips")


def counter_totals(ops: DataFrame, key: str = "key", op: str = "op", amount: str = "amount",
                   order: list[str] | None = None) -> DataFrame:
    """Final counter per key after ``set``, ``incr`` and ``decr`` operations.

    The value is the last ``set`` (0 when there is none) plus the sum of the
    deltas after it; both are aggregates, so a hot key is reduced map-side.
    """
    order = order or ["ts", "seq"]
    pos = F.struct(*order)
    last_set = (ops.where(F.col(op) == "set").groupBy(key)
                .agg(F.max_by(F.struct(pos.alias("_pos"), F.col(amount).alias("_base")), pos)
                     .alias("_s"))
                .select(key, "_s._pos", "_s._base"))
    delta = F.when(F.col(op) == "incr", F.col(amount)).when(F.col(op) == "decr", -F.col(amount))
    joined = ops.join(last_set, key, "left")
    after = F.col("_pos").isNull() | (pos > F.col("_pos"))
    return (joined.groupBy(key)
            .agg(F.first("_base", ignorenulls=True).alias("_base"),
                 F.sum(F.when(after, delta)).alias("_delta"))
            .select(key, (F.coalesce(F.col("_base"), F.lit(0))
                          + F.coalesce(F.col("_delta"), F.lit(0))).alias("value")))
