"""Near-duplicate vectors: sign hashing in several tables, exact cosine, components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.sources.scratch import Scratch

BUCKET, BLOCK = 256, 2_048
RECALL, SEED = 0.999, 11


def tables_and_bits(vectors: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """Number of hash tables, and of bits in each, for a number of vectors.

    Vectors that have nothing in common share a bucket with about ``BUCKET``
    others.  A pair just at the threshold meets in some table with probability
    ``recall``, a closer one more often.
    """
    bits = max(1, math.ceil(math.log2(max(vectors, 2) / BUCKET)))
    alike = 1 - math.acos(threshold) / math.pi
    return math.ceil(math.log(1 - recall) / math.log(1 - alike ** bits)), bits


def signatures(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """On which side of random hyperplanes each vector lies, as a number for each table."""
    planes = np.random.default_rng([SEED, vectors.shape[1]]).normal(size=(vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(-1, tables, bits)
    return (sides * (1 << np.arange(bits, dtype=np.int64))).sum(2)


def linked(group: pa.Table, threshold: float) -> pa.Table:
    """Links in one bucket, or between two blocks of one, that no earlier table has found.

    Returns for each vector the number of vectors behind its links, and the
    smallest id that it reaches by them.
    """
    table, i, j = (group.column(c)[0].as_py() for c in ("table", "i", "j"))
    ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
    x = np.stack(group.column("vector").combine_chunks().to_numpy(zero_copy_only=False)).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    marks = np.stack(group.column("marks").combine_chunks().to_numpy(zero_copy_only=False))
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    if i != j:
        near &= block[:, None] != block[None, :]
    for earlier in range(table):
        near &= marks[:, earlier, None] != marks[None, :, earlier]
    root, before = ids, None
    while before is None or not np.array_equal(root, before):
        before = root
        root = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(1))
    some = near.any(1)
    return pa.table({"id": ids[some], "links": (near @ copies)[some], "root": root[some]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Link vectors by cosine and find the connected components of the links.

    Returns a row for each input row: ``id_col``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable, itself included)
    and ``kept`` (is it that id).  Every link has a cosine of at least
    ``threshold`` in double precision; see ``tables_and_bits`` for the share of
    such pairs that is found.  A vector that is NULL, empty or zero or holds
    NULL, NaN or infinite components links with nothing, and vectors of
    different lengths never link.  Rows that repeat an id are vectors of their
    own.

    Equal vectors are compared once.  A bucket of over ``BLOCK`` vectors is dealt
    out in pairs of blocks, so that even a third of all vectors in one bucket is
    compared by many tasks, and none of them returns pairs.
    """
    spark, store = vectors.sparkSession, Scratch(vectors.sparkSession, "vector_dedup")
    v, zero = F.col("vector"), F.lit(0.0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = rows.withColumn("sound", F.coalesce(sound & F.exists("vector", lambda x: x != zero), F.lit(False)))
    distinct = store.table(rows.where("sound").groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).where("id IS NOT NULL"), "distinct")
    tables, bits = tables_and_bits(distinct.count(), threshold)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector")
            sizes = values.value_lengths().to_numpy()
            flat, ends = values.flatten().to_numpy(), np.cumsum(sizes)
            marks = np.empty((len(sizes), tables), np.int64)
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                marks[at] = signatures(flat[(ends[at] - size)[:, None] + np.arange(size)], tables, bits)
            marks = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * tables, pa.int32()), marks.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, marks], [*batch.schema.names, "marks"])

    schema = "id long, copies long, vector array<double>, marks array<long>"
    marked = store.table(distinct.select("id", "copies", "vector").mapInArrow(mark, schema), "marked")
    bucket = ["table", "mark", "size"]
    dealt = marked.select("id", F.size("vector").alias("size"), F.posexplode("marks").alias("table", "mark"))
    large = store.table(dealt.groupBy(*bucket).count().where(F.col("count") > BLOCK)
                        .select(*bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large")
    dealt = (marked.select("*", F.size("vector").alias("size"), F.posexplode("marks").alias("table", "mark"))
             .join(large, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    found = store.table(dealt.groupBy(*bucket, "i", "j").applyInArrow(
        lambda group: linked(group, threshold), "id long, links long, root long"), "found")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), store)
    result = store.table(
        distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(v.alias("vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")), "result")
    alone = rows.where("NOT sound").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (rows.where("sound").join(result, "vector", "left")
            .select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .union(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
