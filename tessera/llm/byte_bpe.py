"""Byte-level BPE: encoding by replaying every merge over a corpus, and decoding."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.ragged import WordIds, blocks

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_KEPT = 500_000
BLOCK_BYTES = 8_000_000
NONE = np.iinfo(np.int32).max


class Merges:
    """The merges that a rank file implies, and the words encoded with them so far."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.size = max(ranks.values()) + 1
        pairs = {ranks[t[:i]] * self.size + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.results = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.words = WordIds(WORDS_KEPT)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two neighbours form, ``NONE`` if they form none."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.results[at], NONE)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one word after the other, and their number in each word.

        An index from merge to the positions where its pair stands is worked off
        in rank order.  A merge is applied to all words at once; only the pairs
        beside a merged one are looked up again and put into the index.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        n, ends = len(ids), np.cumsum(lengths) - 1
        right, left = np.arange(1, n + 1), np.arange(-1, n - 1)
        right[ends], left[ends[:-1] + 1] = -1, -1
        rank = np.full(n, NONE, np.int32)
        rank[:-1] = self.rank(ids[:-1], ids[1:])
        rank[ends] = NONE
        index: dict[int, list[np.ndarray]] = {}
        todo: list[int] = []

        def enter(at: np.ndarray) -> None:
            found = rank[at]
            at, found = at[found < NONE], found[found < NONE]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(at)]
            for i, j in zip(cuts, cuts[1:]):
                merge = int(found[i])
                if merge not in index:
                    index[merge] = []
                    heapq.heappush(todo, merge)
                index[merge].append(at[i:j])

        enter(np.arange(n))
        while todo:
            merge = heapq.heappop(todo)
            parts = index.pop(merge)
            at = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
            at = at[rank[at] == merge]
            if not len(at):
                continue
            gone = right[at]
            touching = gone[:-1] == at[1:]
            if touching.any():  # as in "aaa": the first two go together, then the next two
                i = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.concatenate(([True], ~touching)), i, 0))
                at = at[(i - run) % 2 == 0]
                gone = right[at]
                at, gone = at[gone >= 0], gone[gone >= 0]
            after = right[gone]
            ids[at], ids[gone], rank[gone] = merge, -1, NONE
            right[at] = after
            follows = after >= 0
            left[after[follows]] = at[follows]
            before = left[at]
            near = np.unique(np.concatenate((before[before >= 0], at)))
            beside = right[near]
            rank[near] = np.where(beside >= 0, self.rank(ids[near], ids[beside]), NONE)
            enter(near)
        alive = ids >= 0
        return ids[alive], np.add.reduceat(alive.astype(np.int64), ends - lengths + 1)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; the merges are replayed over the words not seen before."""
        words, find = self.words, regex.compile(PATTERN).findall
        if len(words.index) > words.limit:
            words.clear()
        numbered = [words.number(find(t)) if t else np.empty(0, np.int32) for t in texts]
        if new := words.new():
            words.add(*self.replay([w.encode() for w in new]))
        return [words.text(n) for n in numbered]

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def merges(path: str) -> Merges:
    return Merges(path)


def encode_texts(docs: DataFrame, path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace every text by its token ids, as little-endian unsigned 32-bit integers.

    ``path`` names a rank file that every executor can read.  NULL and empty
    texts have no ids.  An input column named ``ids_col`` is replaced, too.
    """
    rest = [c for c in docs.columns if c not in (text_col, ids_col)]
    rows = docs.select(*rest, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text_col, BLOCK_BYTES):
                ids = merges(path).encode(part.column(text_col).to_pylist())
                ids = pa.array([x.tobytes() for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*rest, ids_col])

    fields = docs.select(*rest).schema.fields
    return rows.mapInArrow(run, T.StructType([*fields, T.StructField(ids_col, T.BinaryType())]))


def decode_ids(rows: DataFrame, path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids in ``ids_col`` stand for; no ids give no bytes.

    An id outside the vocabulary fails.  An input column named ``bytes_col`` is
    replaced.
    """
    rows = rows.drop(bytes_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([merges(path).decode(x.as_py()) for x in batch.column(ids_col)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, bytes_col])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(bytes_col, T.BinaryType())]))
