"""Connected components of a link table that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.scratch import Scratch


def connected_components(links: DataFrame, tables: Scratch, name: str = "components") -> DataFrame:
    """Smallest reachable node for every node that has a link.

    ``links`` holds pairs ``(a, b)`` of integers in any order and number.  The
    result is ``(node, component)``, one row per node.

    Large and small stars alternate: every node hands its larger, then its
    smaller neighbours to the smallest node it knows, until only stars around
    the components' smallest nodes are left.  A pass takes the minima per node
    (combined before the shuffle) and joins them back; both sides are stored
    tables, so the join broadcasts small minima and splits busy nodes.  The
    number of passes grows with the logarithm of the longest path.
    """
    a, b = F.col("a"), F.col("b")
    ordered = (links.where(a.isNotNull() & b.isNotNull() & (a != b))
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges, before, step = tables.table(ordered, f"{name}_0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b")).groupBy("node").agg(F.min("component").alias("component")))
        before, old = state, [f"{name}_{step}"]
        both = edges.union(edges.select("b", "a"))
        low = tables.table(both.groupBy("a").agg(F.least(F.min("b"), a).alias("low")), f"{name}_{step}_large")
        large = both.join(low, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b"))
        large = tables.table(large.where(a != b).distinct(), f"{name}_{step}_stars")
        low = tables.table(large.groupBy("a").agg(F.min("b").alias("low")), f"{name}_{step}_small")
        small = (large.join(low, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")).distinct())
        old += [f"{name}_{step}_{part}" for part in ("large", "stars", "small")]
        step += 1
        edges = tables.table(small, f"{name}_{step}")
        tables.drop(*old)
