"""Join shapes: optional lookups, existence flags, nesting, child counts,
bridge resolution and one-row decoration.

No join algorithm is chosen here; Catalyst picks broadcast, shuffled-hash or
sort-merge from size statistics, and adaptive execution re-plans at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def lookup_optional(rows: DataFrame, dim: DataFrame, on) -> DataFrame:
    """Attach the parent row when one exists, else NULLs."""
    return rows.join(dim, on, "left")


def flag_existing(rows: DataFrame, other: DataFrame, on: list[str], name: str) -> DataFrame:
    """Add boolean ``name``: whether the row's key exists in ``other``."""
    keys = other.select(*on).distinct().withColumn(name, F.lit(True))
    return rows.join(keys, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def nest_children(parent: DataFrame, child: DataFrame, on: str, fields: list[str],
                  name: str) -> DataFrame:
    """Each parent with its children's ``fields`` as a sorted array of structs;
    an empty array when there are none.  Children are grouped before the join,
    so each parent key meets one pre-built row."""
    nested = child.groupBy(on).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
    empty = F.array().cast(nested.schema[name].dataType)
    return (parent.join(nested, on, "left")
            .withColumn(name, F.coalesce(F.col(name), empty)))


def count_children(parent: DataFrame, counts: DataFrame, on: str,
                   count_cols: list[str]) -> DataFrame:
    """Attach pre-aggregated child counts; parents without children get 0."""
    out = parent.join(counts, on, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in count_cols})


def join_bridge(bridge: DataFrame, dimensions: list[tuple[str, DataFrame]]) -> DataFrame:
    """Resolve a many-to-many bridge: inner-join each (key column, dimension) in turn."""
    out = bridge
    for key, dim in dimensions:
        out = out.join(dim, key, "inner")
    return out


def decorate_rows(df: DataFrame, context: DataFrame) -> DataFrame:
    """Add the columns of a one-row ``context`` to every row.

    The context is first reduced to one row by the caller (an aggregate);
    joining on a constant key lets the single row broadcast to every task.
    """
    ctx = context.withColumn("_ctx", F.lit(1))
    return (df.withColumn("_ctx", F.lit(1))
            .join(F.broadcast(ctx), "_ctx", "left").drop("_ctx"))
