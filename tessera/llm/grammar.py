"""Files of token ids, compressed by a Re-Pair grammar for each shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.json_tokenizer import BLOCK_BYTES, binary, tokenizer
from tessera.llm.ragged import blocks, positions

SHARD_TOKENS = 4_000_000
RULES_A_ROUND, LEAST = 4_096, 16
BUCKETS_LOG2 = 20

FILE_SCHEMA = ("part int, shard int, first long, doc_ids array<long>, bounds array<long>, "
               "base int, rules binary, lengths binary, body binary")


@dataclass
class Grammar:
    """A sequence of ids in which nonterminals, numbered from ``base``, stand for pairs.

    ``rules`` has the two symbols behind each nonterminal, ``lengths`` the number
    of ids that each expands to.
    """

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    body: np.ndarray

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Ids from ``start`` up to ``end``; only symbols that overlap them are expanded."""
        size = np.ones(len(self.body), np.int64)
        made = self.body >= self.base
        size[made] = self.lengths[self.body[made] - self.base]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        end = total if end is None else min(end, total)
        i, j = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, end, side="left") + 1
        out = self.expand(self.body[i:j])
        before = int(ends[i - 1]) if i else 0
        return out[start - before:end - before]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """All ids behind ``symbols``, from a table of what each nonterminal expands to."""
        bounds = np.concatenate(([0], np.cumsum(self.lengths, dtype=np.int64)))
        table = np.empty(int(bounds[-1]), np.uint32)
        for k, pair in enumerate(self.rules.tolist()):
            at = bounds[k]
            for symbol in pair:
                if symbol < self.base:
                    table[at] = symbol
                    at += 1
                else:
                    i, j = bounds[symbol - self.base], bounds[symbol - self.base + 1]
                    table[at:at + j - i] = table[i:j]
                    at += j - i
        made = symbols >= self.base
        lengths, starts = np.ones(len(symbols), np.int64), np.arange(len(symbols)) + len(table)
        lengths[made] = self.lengths[symbols[made] - self.base]
        starts[made] = bounds[symbols[made] - self.base]
        return np.concatenate((table, symbols))[positions(starts, lengths)]


def frequent_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequent values of ``keys``, where they stand, and which of them stands there.

    Values are counted by hash bucket.  Each of the ``RULES_A_ROUND`` fullest
    buckets offers one of its values, which counts if it stands ``LEAST`` times.
    """
    bucket = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKETS_LOG2)).view(np.int64)
    counts = np.bincount(bucket, minlength=1 << BUCKETS_LOG2)
    full = np.argpartition(counts, -RULES_A_ROUND)[-RULES_A_ROUND:]
    offered = np.zeros(1 << BUCKETS_LOG2, np.int64)
    offered[bucket] = keys
    wanted = np.full(1 << BUCKETS_LOG2, -1)
    wanted[full] = offered[full]
    at = np.flatnonzero(wanted[bucket] == keys)
    slot = np.empty(1 << BUCKETS_LOG2, np.int64)
    slot[full] = np.arange(len(full))
    which = slot[bucket[at]]
    often = np.bincount(which, minlength=len(full)) >= LEAST
    kept = often[which]
    return offered[full][often], at[kept], (np.cumsum(often) - 1)[which[kept]]


def remaining_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``frequent_pairs`` for all values that stand ``LEAST`` times, also those that share a bucket."""
    values, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    often = counts >= LEAST
    at = np.flatnonzero(often[which])
    return values[often], at, (np.cumsum(often) - 1)[which[at]]


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs by nonterminals until none is left that stands ``LEAST`` times.

    The most frequent pairs of a round are replaced together.  Where two
    replacements overlap the left one is made.
    """
    base = int(ids.max(initial=0)) + 1
    body, rules, lengths = ids.astype(np.uint32), np.empty((0, 2), np.uint32), np.empty(0, np.uint32)
    while len(body) > LEAST:
        symbols = base + len(rules)
        keys = body[:-1].astype(np.int64) * symbols + body[1:]
        chosen, at, rule = frequent_pairs(keys)
        if not len(chosen):
            chosen, at, rule = remaining_pairs(keys)
        if not len(chosen):
            break
        i = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, i, 0))
        made = (i - run) % 2 == 0
        at = at[made]
        body[at] = symbols + rule[made]
        alive = np.ones(len(body), bool)
        alive[at + 1] = False
        body = body[alive]
        pairs = np.stack((chosen // symbols, chosen % symbols), 1)
        known = np.concatenate((np.ones(1, np.uint32), lengths))
        part = np.where(pairs >= base, pairs - base + 1, 0)
        rules = np.concatenate((rules, pairs.astype(np.uint32)))
        lengths = np.concatenate((lengths, known[part].sum(1).astype(np.uint32)))
    return Grammar(base, rules, lengths, body)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all texts and write their ids, in ascending order of document ids, to a new folder.

    The files are Parquet, so that any store takes them and a lost task leaves
    nothing behind.  A row is a shard of about ``shard_tokens`` ids: ``part`` and
    ``shard`` give its place, ``first`` the ids before it in its part,
    ``doc_ids`` and ``bounds`` its documents, and the rest its grammar, whose
    symbols are little-endian unsigned 32-bit integers.  Each text is followed by
    ``end_id``; a NULL or empty text has that id alone.  Rows without an id come
    first; rows that repeat an id lie side by side, ordered by a hash of their
    text.
    """
    tie = F.xxhash64(F.col(text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), tie.alias("tie"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, first = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, bounds = [], [], [0]

        def close() -> pa.RecordBatch:
            g = compress(np.concatenate(ids))
            blobs = [x.astype("<u4").tobytes() for x in (g.rules, g.lengths, g.body)]
            row = [part, shard, first, doc_ids, bounds, g.base, *blobs]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(),
                     *[pa.binary()] * 3]
            names = [c.split()[0] for c in FILE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for block in blocks(batch, "text", min(BLOCK_BYTES, 4 * shard_tokens)):
                found, ends = tokenizer(tokenizer_path).encode(block.column("text"), end_id)
                doc_ids += block.column("id").to_pylist()
                bounds += (ends[1:] + bounds[-1]).tolist()
                ids.append(found)
                if bounds[-1] >= shard_tokens:
                    yield close()
                    shard, first = shard + 1, first + bounds[-1]
                    ids, doc_ids, bounds = [], [], [0]
        if doc_ids:
            yield close()

    rows.mapInArrow(run, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of a folder of token files: ``id_col``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum(F.element_at("bounds", -1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes = sizes.select("part", before.alias("before"))  # a row for each task that wrote, so it is small

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, lengths, body = (np.frombuffer(row[c], "<u4") for c in ("rules", "lengths", "body"))
                ids = Grammar(row["base"], rules.reshape(-1, 2), lengths, body).decode()
                bounds = np.array(row["bounds"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(bounds[:-1] + row["before"] + row["first"]),
                     binary(ids, bounds)], [id_col, "start", "ids"])

    return shards.join(F.broadcast(sizes), "part").mapInArrow(run, f"`{id_col}` long, start long, ids binary")
