"""Packing token sequences by their length histogram, the shortest pack first."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.scratch import Scratch


@dataclass(frozen=True)
class Pattern:
    """Lengths that share a sequence, as (length, repeats), and how many sequences do so."""

    parts: tuple[tuple[int, int], ...]
    count: int

    @property
    def filled(self) -> int:
        return sum(length * repeats for length, repeats in self.parts)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that place every piece of a length histogram.

    Lengths are placed from the longest to the shortest.  A piece goes to the
    pack that holds the least so far, if it fits there, and else to a new one.
    All packs of a pattern move together, so the work depends on the number of
    lengths, not on that of pieces.
    """
    packs: dict[int, list[Pattern]] = {}  # by what they hold
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            filled = min(packs, default=capacity)
            if filled + length > capacity:
                each = capacity // length
                grown = [Pattern(((length, each),), left // each), Pattern(((length, left % each),), 1)]
                grown, left = [p for p in grown if p.count and p.parts[0][1]], 0
            else:
                old = packs[filled].pop()
                moved = min(left, old.count)
                left -= moved
                if old.count > moved:
                    packs[filled].append(Pattern(old.parts, old.count - moved))
                if not packs[filled]:
                    del packs[filled]
                *head, (last, repeats) = old.parts
                parts = (*head, (last, repeats + 1)) if last == length else (*old.parts, (length, 1))
                grown = [Pattern(parts, moved)]
            for pattern in grown:
                packs.setdefault(pattern.filled, []).append(pattern)
    return [p for filled in sorted(packs, reverse=True) for p in packs[filled]]


def places(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by their rank among pieces of that length.

    Rows are (length, first rank, end rank, first sequence, sequences, offset).
    """
    rows, ranks, sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.parts:
            first = ranks.get(length, 0)
            ranks[length] = first + repeats * pattern.count
            rows.append((length, first, ranks[length], sequence, pattern.count, offset))
            offset += length * repeats
        sequence += pattern.count
    return rows


def pack(docs: DataFrame, capacity: int, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Place all token ids in sequences of at most ``capacity`` ids.

    ``ids_col`` holds little-endian unsigned 32-bit integers.  A document longer
    than a sequence is cut into full sequences and a rest; shorter ones and
    rests stay whole and share sequences.  So some padding stays where nothing
    short enough is left to fill up a frequent length of over half a sequence.  Returns a row for each piece:
    ``id_col``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` from 0 and ``offset`` in the
    sequence.  Pieces fill a sequence from 0 without gaps.  Rows without ids
    have no piece; rows that repeat an id are packed like any other.

    Only the histogram, at most ``capacity`` numbers, comes to the driver, and
    only the places derived from it are broadcast.  Pieces are ranked among
    those of their length in shares, so a frequent length is spread over tasks.
    """
    spark = docs.sparkSession
    tables = Scratch(spark, "packing")
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokens = (F.octet_length(ids_col) / 4).cast("long")
    cut = F.transform(F.sequence(F.lit(0).cast("long"), tokens - 1, F.lit(capacity).cast("long")), lambda start: F.struct(
        start.alias("start"), F.least(tokens - start, F.lit(capacity)).cast("int").alias("length"),
        F.crc32(F.substring(ids_col, (start * 4 + 1).cast("int"), F.lit(4 * capacity))).alias("ids_crc32")))
    pieces = (docs.where(tokens > 0).select(F.col(id_col).alias("id"), tokens.alias("doc_tokens"), F.explode(cut).alias("p"))
              .select("id", "doc_tokens", "p.*")
              .withColumn("share", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(shares)).cast("int")))
    pieces = tables.table(pieces, "pieces")

    sizes = tables.table(pieces.groupBy("length", "share").count(), "sizes")
    histogram = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("count")).collect()}
    rows = places(packing_patterns(histogram, capacity))
    place = spark.createDataFrame(rows, "length int, first long, end long, sequence long, sequences long, at int")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    sizes = sizes.select("length", "share", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("id", "start", "ids_crc32")) - 1
    ranked = (pieces.withColumn("within", within).join(sizes, ["length", "share"])
              .withColumn("rank", F.col("before") + F.col("within")))
    turn = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(place), "length").where((turn >= 0) & (F.col("rank") < F.col("end")))
            .select(F.col("id").alias(id_col), "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
                    (F.col("sequence") + turn % F.col("sequences")).alias("sequence_id"),
                    (F.col("at") + F.floor(turn / F.col("sequences")) * F.col("length")).cast("long").alias("offset")))
