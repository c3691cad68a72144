"""Arrays of lists kept as one flat array and the positions where the lists begin."""

from __future__ import annotations

import ctypes
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Flat positions of several ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def release_memory(forget_words: bool = True) -> None:
    """Forget all encoded words, if they aren't needed, and give freed memory back to the machine.

    Spark's Python workers live on, so a stage begins with this lest it pays for
    the memory of those before it.
    """
    for words in WordIds.kept if forget_words else ():
        words.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def tidy(work: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    """What ``work`` makes of some tables; its memory then goes back at once, as idle workers keep theirs."""
    try:
        return work(*tables)
    finally:
        release_memory()


def blocks(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts have at most ``size`` bytes together, or one row."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    i = 0
    while i < batch.num_rows:
        before = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(i, j - i)
        i = j


class WordIds:
    """Token ids of the distinct words seen so far, ``limit`` words at most between blocks."""

    kept: WeakSet[WordIds] = WeakSet()

    def __init__(self, limit: int):
        self.limit = limit
        self.kept.add(self)
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)
        self.ids = np.empty(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def number(self, words: list[str]) -> np.ndarray:
        """Position of each word; new words are added and await their ids."""
        return np.fromiter(map(self.index.__getitem__, words), np.int32, len(words))

    def new(self) -> list[str]:
        """Words that still await their ids."""
        return list(self.index)[len(self.bounds) - 1:] if len(self.index) >= len(self.bounds) else []

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Ids of the waiting words, one word after the other, and their number for each."""
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(lengths)))

    def text(self, numbered: np.ndarray) -> np.ndarray:
        """Ids of a text that is given by the positions of its words."""
        starts = self.bounds[numbered]
        return self.ids[positions(starts, self.bounds[numbered + 1] - starts)]
