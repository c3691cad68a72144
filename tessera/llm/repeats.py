"""Passages that repeat across documents, found on sorted suffixes and cut out."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ragged import tidy
from tessera.sources.scratch import Scratch

GRAM, MATCH = 24, 50  # bytes; every match holds MATCH - GRAM + 1 grams
SIDE = MATCH - GRAM
BLOCK_BYTES = 2_000_000
MOST_RANGES, SAMPLE = 1_024, 20_000  # bounds that a plan or a task holds, whatever the number of blocks
MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                                      0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 3)]


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIERS[1]
    return x ^ (x >> np.uint64(29))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on, put together from halves."""
    hashes, size, power = data.astype(np.uint64) + np.uint64(1), 1, int(MULTIPLIERS[0])
    while size < 8:
        hashes = hashes[:-size] * np.uint64(power) + hashes[size:]
        size, power = 2 * size, power * power % 2**64
    n = len(data) - GRAM + 1
    return scramble((hashes[:n] * np.uint64(power) + hashes[8:8 + n]) * np.uint64(power) + hashes[16:16 + n])


@dataclass
class Block:
    """Documents of a range of ids, smallest id first, and the anchors of their windows.

    The anchor of a window of ``MATCH`` bytes is its gram with the smallest
    hash, the first of equals.  Equal windows have equal anchors at the same
    place, so only suffixes that start at anchors need comparing, about one in
    fourteen.  ``low`` and ``high`` bound the windows that share an anchor.
    """

    ids: list[int | None]
    texts: list[bytes]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self.texts), np.int64, len(self.texts))

    @cached_property
    def data(self) -> np.ndarray:
        return np.frombuffer(b"".join(self.texts) + bytes(MATCH), np.uint8)

    @cached_property
    def suffixes(self) -> dict[str, np.ndarray]:
        """Per anchor: its position, its windows, its document's rank by id, and two hashes.

        ``gram`` hashes the anchor, ``around`` all bytes of its windows.
        """
        hashes = gram_hashes(self.data)
        n = len(hashes)
        below = np.uint64((1 << n.bit_length()) - 1)
        least, size, windows = (hashes & ~below) | np.arange(n, dtype=np.uint64), 1, n - SIDE
        while 2 * size <= SIDE + 1:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        rest = SIDE + 1 - size
        at = (np.minimum(least[:windows], least[rest:rest + windows]) & below).astype(np.int64)
        ranks = np.cumsum([0, *(a != b for a, b in zip(self.ids[1:], self.ids))])
        row = np.append(np.repeat(np.arange(len(self.texts)), self.lengths), np.full(MATCH, -1))
        whole = (row[:windows] == row[MATCH - 1:MATCH - 1 + windows]) & (row[:windows] >= 0)
        cut = np.concatenate(([True], (at[1:] != at[:-1]) | (row[1:windows] != row[:windows - 1])))
        low = np.flatnonzero(whole & cut)
        high = np.flatnonzero(whole & np.append(cut[1:] | ~whole[1:], True))
        at, end = at[low], high + SIDE
        middle = np.minimum(low + GRAM, end)
        parts = (hashes[low], hashes[middle], hashes[np.minimum(middle + GRAM, end)], hashes[end],
                 (at - low).astype(np.uint64), (high - low).astype(np.uint64))
        around = scramble(sum(p * m for p, m in zip(parts, MULTIPLIERS)))
        return {"at": at, "low": low, "high": high, "rank": ranks[row[low]], "gram": hashes[at], "around": around}

    def records(self, splitters: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct surroundings of anchors, ordered by bucket and hash.

        Leading bytes so common that several splitters are equal to them are dealt
        among as many buckets by the anchor's hash, which equal suffixes share.
        Each range of leading bytes has ``slots`` buckets.
        Returns the first suffix of each, its bucket, and for every suffix the
        number of its record.
        """
        s = self.suffixes
        lead = np.zeros(len(s["at"]), np.uint64)
        for i in range(8):
            lead = (lead << np.uint64(8)) | self.data[s["at"] + i].astype(np.uint64)
        lead, slot = lead.astype(np.float64), (s["gram"] >> np.uint64(8)).astype(np.int64)
        low, high = (np.searchsorted(splitters, lead, side=side) for side in ("left", "right"))
        bucket = np.where(high - low > 1, low + 1 + slot % np.maximum(high - low, 1), high) * slots + (slot >> 24) % slots
        both = scramble(s["gram"] * MULTIPLIERS[2] + s["around"])
        order = np.lexsort((both, bucket))  # stable, so the smallest document of equals comes first
        new = np.concatenate(([True], both[order[1:]] != both[order[:-1]])) if len(order) else np.zeros(0, bool)
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        return order[new], bucket[order[new]], number


def parts(bucket: np.ndarray) -> tuple[list[int], list[int]]:
    """Buckets that occur, and where each begins and the last one ends."""
    cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
    return bucket[cuts[:-1]].tolist(), cuts


def block_of(group: pa.Table, id_col: str, text_col: str, shared_ids: bool) -> tuple[pa.Table, Block]:
    group = group.sort_by([(id_col, "ascending"), (text_col, "ascending")])
    ids = list(range(group.num_rows)) if shared_ids else group.column(id_col).to_pylist()
    return group, Block(ids, [(t or "").encode() for t in group.column(text_col).to_pylist()])


def settle(group: pa.Table) -> pa.Table:
    """Compare one bucket's records by hash.

    ``seen`` marks those whose surroundings occur in an earlier block too,
    ``open`` the earliest ones of those whose gram also has other surroundings.
    """
    blocks, sizes = group.column("block").to_numpy(), [len(x.as_py()) // 8 for x in group.column("around")]
    gram = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in group.column("gram")])
    around = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in group.column("around")])
    order = np.lexsort((np.repeat(blocks, sizes), around, gram))
    g, a = gram[order], around[order]
    new_gram = np.concatenate(([True], g[1:] != g[:-1]))
    new = new_gram | np.concatenate(([True], a[1:] != a[:-1]))
    which = np.cumsum(new_gram) - 1
    seen, mixed = np.empty(len(g), bool), np.empty(len(g), bool)
    seen[order], mixed[order] = ~new, new & (np.bincount(which, new)[which] > 1)
    cuts = np.cumsum(sizes)[:-1]
    pack = [[np.packbits(x).tobytes() for x in np.split(flags, cuts)] for flags in (seen, mixed)]
    return pa.table({"block": group.column("block"), "bucket": group.column("bucket"),
                     "seen": pa.array(pack[0], pa.binary()), "open": pa.array(pack[1], pa.binary())})


def compare(group: pa.Table) -> pa.Table:
    """Compare one bucket's open suffixes byte by byte, for each place that a window can have.

    Sorting by successive eight-byte keys brings equal windows together; bit i of
    a suffix is set if the window that begins i bytes before it also begins in a
    document with a smaller id.
    """
    width = 2 * SIDE + GRAM
    text = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in group.column("text")]).reshape(-1, width)
    ranges = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in group.column("windows")]).reshape(-1, 2)
    ranks = [np.frombuffer(x.as_py(), np.uint32) for x in group.column("rank")]
    sizes = list(map(len, ranks))
    age = (np.repeat(group.column("block").to_numpy().astype(np.int64), sizes) << 32) | np.concatenate(ranks)
    bits = np.zeros(len(age), np.uint32)
    for i in range(SIDE + 1):
        at = np.flatnonzero((ranges[:, 0] <= i) & (i <= ranges[:, 1]))
        if not len(at):
            continue
        window = np.zeros((len(at), 56), np.uint8)
        window[:, :MATCH] = text[at, SIDE - i:SIDE - i + MATCH]
        keys = window.view(np.uint64).T
        order = np.lexsort((age[at], *keys))
        ordered = keys[:, order]
        new = np.concatenate(([True], (ordered[:, 1:] != ordered[:, :-1]).any(0)))
        first = age[at][order][new][np.cumsum(new) - 1]
        bits[at[order[age[at][order] > first]]] |= np.uint32(1 << i)
    found = [x.tobytes() for x in np.split(bits, np.cumsum(sizes)[:-1])]
    return pa.table({"block": group.column("block"), "bucket": group.column("bucket"), "bits": pa.array(found, pa.binary())})


def place_among(value: Column, starts: Column) -> Column:
    """Number of the range that holds ``value``, larger for larger values.

    ``starts`` holds the ranges' first values in order, in arrays of up to 256.
    Smaller values and NULL belong to the first range.
    """
    group = F.greatest(F.size(F.filter(starts, lambda g: F.get(g, F.lit(0)) <= value)) - 1, F.lit(0))
    within = F.greatest(F.size(F.filter(F.get(starts, group), lambda x: x <= value)) - 1, F.lit(0))
    return F.coalesce(group * 256 + within, F.lit(0)).cast("int")


def with_blocks(docs: DataFrame, key: Column, size: Column, bounds: list, block_bytes: float, store: Scratch) -> DataFrame:
    """Add ``_block``: consecutive ids whose texts take about ``block_bytes``, numbered in the order of ids.

    ``bounds`` cut the ids into ranges; each range adds up the sizes of its own texts
    and notes where its blocks start.  Rows with the same id share a block.
    """
    ranges = F.array(*[F.array(*map(F.lit, bounds[i:i + 256])) for i in range(0, len(bounds), 256)])
    sizes = docs.select(key.alias("_key"), size.alias("_size")).where("_key IS NOT NULL").groupBy("_key").agg(F.sum("_size").alias("_size"))
    before = Window.partitionBy("_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (sizes.withColumn("_range", place_among(F.col("_key"), ranges))
            .withColumn("_at", F.floor(F.coalesce(F.sum("_size").over(before), F.lit(0)) / block_bytes))
            .groupBy("_range", "_at").agg(F.min("_key").alias("_start")))
    order = Window.partitionBy("_range").orderBy("_at")
    starts = (cuts.withColumn("_group", F.floor((F.row_number().over(order) - 1) / 256))
              .groupBy("_range", "_group").agg(F.sort_array(F.collect_list("_start")).alias("_starts"))
              .groupBy("_range").agg(F.sort_array(F.collect_list("_starts")).alias("_starts")))
    ranged = docs.withColumn("_range", place_among(key, ranges)).join(store.table(starts, "starts"), "_range", "left")
    return ranged.withColumn("_block", F.shiftleft("_range", 20) + place_among(key, F.col("_starts"))).drop("_range", "_starts")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shared_ids: bool = False,
                whole_chars: bool = False) -> DataFrame:
    """Remove every byte that a string of ``MATCH`` bytes covers which also begins in an earlier document.

    Texts are UTF-8 bytes, and a document is earlier if its id is smaller; rows
    with the same id, or without one, don't count for each other, and rows
    without an id are earlier than all others.  With ``shared_ids`` every row is a
    document of its own, and those with the same id come in the order of their texts.  With
    ``whole_chars`` characters that would lose some of their bytes go whole.  Matches never cross documents,
    overlaps count, and strings are judged on the input, not on what is left.
    Returns the input columns but the text, and ``kept`` (remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).  NULL counts as the
    empty text; input columns of these names are replaced.

    The suffixes that can tell matches apart are range-partitioned by their
    leading bytes at sampled splitters, so equal ones always share a bucket.
    Both blocks and buckets grow in number with the corpus, not in size.
    Blocks of documents in order of their ids send each surrounding once, however
    often a passage repeats in them, and get flags back.  Hashes settle suffixes
    that occur once or with equal surroundings; only the edges of copied passages
    are sorted and compared as bytes.
    """
    spark = docs.sparkSession
    results = ("kept", "n_bytes", "n_removed", "n_spans")
    rest = [c for c in docs.columns if c not in (*results, text_col)]
    text, key = F.encode(F.coalesce(F.col(text_col), F.lit("")), "utf-8"), F.col(id_col)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(size // BLOCK_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    splits, slots = min(blocks, MOST_RANGES), -(-blocks // MOST_RANGES)
    grid = [i / splits for i in range(1, splits)] or [0.5]
    place = F.pmod(F.xxhash64(key), F.greatest(F.octet_length(text_col) - 7, F.lit(1))).cast("int") + 1
    lead = F.conv(F.hex(F.substring(text, place, F.lit(8))), 16, 10).cast("double")
    lead = F.when(F.octet_length(text_col) >= 8, lead)
    bounds, splitters = docs.agg(F.percentile_approx(key, grid[3::4] or grid[:1], SAMPLE), F.percentile_approx(lead, grid, SAMPLE)).first()
    bounds, splitters = sorted(set(bounds or [0])), np.array(splitters or [0.0])
    rows = with_blocks(docs.select(*rest, text_col), key, F.coalesce(F.octet_length(text_col), F.lit(0)), bounds,
                       min(BLOCK_BYTES, size / blocks + 1), Scratch(spark, "repeats"))

    def send(group: pa.Table) -> pa.Table:
        number, block = group.column("_block")[0].as_py(), block_of(group, id_col, text_col, shared_ids)[1]
        first, bucket, _ = block.records(splitters, slots)
        names, cuts = parts(bucket)
        gram = (block.suffixes["gram"][first] >> np.uint64(32)).astype(np.uint32)
        around = block.suffixes["around"][first]
        spans = list(zip(cuts, cuts[1:]))
        return pa.table({"block": pa.array([number] * len(names), pa.int32()), "bucket": pa.array(names, pa.int32()),
                         "gram": pa.array([gram[i:j].tobytes() for i, j in spans], pa.binary()),
                         "around": pa.array([around[i:j].tobytes() for i, j in spans], pa.binary())})

    def flags(answers: pa.Table, column: str, bucket: np.ndarray) -> np.ndarray:
        """One flag for each record, put together from the buckets' answers."""
        found = dict(zip(answers.column("bucket").to_pylist(), answers.column(column).to_pylist()))
        names, cuts = parts(bucket)
        bits = [np.unpackbits(np.frombuffer(found[b], np.uint8), count=j - i) for b, i, j in zip(names, cuts, cuts[1:])]
        return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)

    def send_open(group: pa.Table, answers: pa.Table) -> pa.Table:
        columns = {"block": [], "bucket": [], "text": [], "windows": [], "rank": []}
        if group.num_rows:
            number, block = group.column("_block")[0].as_py(), block_of(group, id_col, text_col, shared_ids)[1]
            first, bucket, _ = block.records(splitters, slots)
            left = flags(answers, "open", bucket)
            s, first, bucket = block.suffixes, first[left], bucket[left]
            names, cuts = parts(bucket)
            padded = np.concatenate((np.zeros(SIDE, np.uint8), block.data))
            for name, i, j in zip(names, cuts, cuts[1:]):
                at = s["at"][first[i:j]]
                windows = np.stack((at - s["high"][first[i:j]], at - s["low"][first[i:j]]), 1)
                row = (number, name, padded[at[:, None] + np.arange(2 * SIDE + GRAM)].tobytes(),
                       windows.astype(np.uint8).tobytes(), s["rank"][first[i:j]].astype(np.uint32).tobytes())
                for column, value in zip(columns.values(), row):
                    column.append(value)
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.table({c: pa.array(v, k) for (c, v), k in zip(columns.items(), kinds)})

    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        group, block = block_of(group, id_col, text_col, shared_ids)
        first, bucket, number = block.records(splitters, slots)
        s, data = block.suffixes, block.data
        change = np.zeros(len(data) + 1, np.int32)
        if len(first):
            seen, left = flags(answers, "seen", bucket), flags(answers, "open", bucket)
            bits = dict(zip(answers.column("bucket").to_pylist(), answers.column("bits").to_pylist()))
            places = np.zeros(len(first), np.uint32)
            places[left] = np.concatenate([np.frombuffer(bits[b] or b"", np.uint32) for b in parts(bucket)[0]])
            whole = seen[number] | (s["rank"] > s["rank"][first][number])
            np.add.at(change, s["low"][whole], 1)
            np.add.at(change, s["high"][whole] + MATCH, -1)
            some = np.flatnonzero(~whole & (places[number] > 0))
            for i in range(SIDE + 1):
                at = s["at"][some[places[number[some]] >> np.uint32(i) & np.uint32(1) > 0]] - i
                np.add.at(change, at, 1)
                np.add.at(change, at + MATCH, -1)
        gone = np.cumsum(change[:-1]) > 0
        if whole_chars:
            starts = np.flatnonzero((data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, starts), np.diff(starts, append=len(data)))
        ends = np.concatenate(([0], np.cumsum(block.lengths)))
        begins = gone & ~np.concatenate(([False], gone[:-1]))
        begins[ends[:-1]] = gone[ends[:-1]]
        removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[ends]) for x in (gone, begins))
        bounds = np.concatenate(([0], np.cumsum(block.lengths - removed))).astype(np.int32)
        kept = pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [
            None, pa.py_buffer(bounds), pa.py_buffer(data[:ends[-1]][~gone[:ends[-1]]].tobytes())])
        return pa.table([*(group.column(c) for c in rest), kept, pa.array(block.lengths), pa.array(removed), pa.array(spans)],
                        names=[*rest, *results])

    by_block = rows.groupBy("_block")
    hashed = by_block.applyInArrow(lambda group: tidy(send, group), "block int, bucket int, gram binary, around binary")
    settled = hashed.groupBy("bucket").applyInArrow(lambda group: tidy(settle, group), "block int, bucket int, seen binary, open binary")
    edges = by_block.cogroup(settled.groupBy("block")).applyInArrow(
        lambda group, found: tidy(send_open, group, found), "block int, bucket int, text binary, windows binary, rank binary")
    compared = edges.groupBy("bucket").applyInArrow(lambda group: tidy(compare, group), "block int, bucket int, bits binary")
    answers = settled.join(compared, ["block", "bucket"], "left")
    schema = docs.select(*rest, F.lit(b"").alias("kept"), *[F.lit(0).cast("long").alias(c) for c in results[1:]]).schema
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(lambda group, found: tidy(cut, group, found), schema)
