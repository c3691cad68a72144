"""Importance of the nodes of a graph by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import number_rows
from tessera.sources.scratch import Scratch

STEPS = 8  # between two stored tables


def node_scores(nodes: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """``(node, score)`` for each distinct ``node``: how often a reader who follows links at random is there.

    The reader follows a link with probability ``follow`` and else, or where no link
    leads on, goes to any node.  ``links`` holds pairs ``(src, dst)``; repeated ones
    count once, those to the node itself or to unknown nodes not at all.

    Each node passes on a weight of 1 and what it receives.  Going to any node adds
    the same to all, so the weights need only be scaled to a sum of 1 at the end, and
    nodes without links to them never have to be stored.  Steps are repeated until no
    weight grows by more than ``tolerance`` of itself within ``STEPS`` of them.
    """
    tables = Scratch(nodes.sparkSession, "node_scores")
    known = tables.table(number_rows(nodes.dropna().distinct(), [F.col("node")], "id"), "nodes")
    pairs = (links.distinct().join(known.select(F.col("node").alias("src"), F.col("id").alias("a")).hint("merge"), "src")
             .join(known.select(F.col("node").alias("dst"), F.col("id").alias("b")).hint("merge"), "dst").where("a <> b").select("a", "b"))
    pairs = tables.table(pairs, "pairs")
    shares = tables.table(pairs.join(pairs.groupBy("a").agg((follow / F.count("*")).alias("share")).hint("merge"), "a"), "shares")
    weights, step = tables.table(shares.select("b").distinct().select(F.col("b").alias("a"), F.lit(1.0).alias("weight")), "weights_0"), 0
    while True:
        new = weights
        for _ in range(STEPS):
            received = shares.join(new.hint("merge"), "a", "left").groupBy("b").agg(F.sum(F.col("share") * F.coalesce("weight", F.lit(1.0))).alias("sum"))
            new = received.select(F.col("b").alias("a"), (F.col("sum") + 1).alias("weight"))
        step += 1
        new = tables.table(new, f"weights_{step}")
        growth = new.join(weights.withColumnRenamed("weight", "before").hint("merge"), "a").agg(F.max(F.col("weight") / F.col("before") - 1)).first()[0]
        tables.drop(f"weights_{step - 1}")
        weights = new
        if (growth or 0) <= tolerance:
            break
    all_weights = known.join(weights.withColumnRenamed("a", "id").hint("merge"), "id", "left").select("node", F.coalesce("weight", F.lit(1.0)).alias("weight"))
    total = all_weights.agg(F.sum("weight")).first()[0]
    return all_weights.select("node", (F.col("weight") / F.lit(total)).alias("score"))
