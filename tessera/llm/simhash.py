"""Near duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ragged import release_memory
from tessera.operators.components import connected_components
from tessera.sources.scratch import Scratch

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of ``text`` over shingles of ``words`` words.

    A-Z count as a-z and words are separated by ASCII white space.  A shingle's
    bits come from its XXH64 hash; a bit of the result is set if more than half
    of the shingles, repeats included, set it.  A text of fewer words is one
    shingle; no words give zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    counts = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        spans = zip(starts[i:i + BLOCK].tolist(), ends[i:i + BLOCK].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[s:e], SEED) for s, e in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            marks = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())],
                                             ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` or fewer differing bits.

    Returns ``(id_col, fingerprint, component_id)``, one row per input row;
    ``component_id`` is the smallest id reachable over links.  Rows without
    words share the fingerprint zero.  A row without an id gets the component of
    its fingerprint, and counts for no other row.

    Two fingerprints within the distance have a value half-way between them.
    Every distinct fingerprint is therefore sent to all values within half the
    distance of it, and those that meet at a value are linked to the smallest
    one there that is near enough to link with all.  Copies cost nothing more:
    they share one fingerprint.  As many fingerprints can meet at a value as
    there are values around it, whatever the corpus.
    """
    tables = Scratch(docs.sparkSession, "simhash")
    marks = tables.table(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = tables.table(marks.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")

    far, near = (max_bits + 1) // 2, max_bits // 2
    masks = [(sum(1 << b for b in bits), k) for k in range(far + 1) for bits in combinations(range(64), k)]
    signed = [m - (1 << 64) if m >> 63 else m for m, _ in masks]
    steps = F.arrays_zip(F.array(*map(F.lit, signed)).alias("mask"),
                         F.array(*[F.lit(k) for _, k in masks]).alias("bits"))
    # Each row becomes many, so few small files must not mean few tasks.
    spread = distinct.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
    balls = (spread.where("id IS NOT NULL").select("id", "fingerprint", F.explode(steps).alias("m"))
             .select(F.col("fingerprint").bitwiseXOR(F.col("m.mask")).alias("value"),
                     F.struct("id", "fingerprint").alias("member"),
                     (F.col("m.bits") <= near).alias("near")))
    met = (balls.groupBy("value")
           .agg(F.min(F.when(F.col("near"), F.col("member"))).alias("hub"),
                F.collect_list("member").alias("members"))
           .where((F.size("members") > 1) & F.col("hub").isNotNull())
           .select("hub", F.explode("members").alias("member")))
    apart = F.bit_count(F.col("hub.fingerprint").bitwiseXOR(F.col("member.fingerprint")))
    links = (met.where((F.col("hub.id") != F.col("member.id")) & (apart <= max_bits))
             .select(F.col("hub.id").alias("a"), F.col("member.id").alias("b")))
    groups = connected_components(links, tables)

    component = F.coalesce("component", "id").alias("component_id")
    of = tables.table(distinct.join(groups, F.col("id") == F.col("node"), "left")
                      .select("fingerprint", component), "groups")
    return marks.join(of, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
