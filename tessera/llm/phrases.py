"""Phrases whose words stand together more often than apart, from suffix trees of words.

The suffixes of all texts, cut after ``max_words`` words, form one tree that no
machine could hold.  It is partitioned from its root: first words are counted in
a fixed number of slots, slots that fit the memory budget are put together in
groups, and those beyond it are divided again by one more word.  Every group
then builds its subtrees by itself and reads each phrase's count from the totals
of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ragged import blocks, tidy
from tessera.sources.scratch import Scratch

SLOTS = 4_096
BLOCK_BYTES = 8 << 20
SUFFIXES_IN_GROUP = 1_000_000
SHARES = 256

WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK


def suffixes(texts: pa.Array, max_words: int) -> tuple[pa.Array, np.ndarray]:
    """Distinct words of some texts, and for every word the numbers of those from it on.

    The numbers have a row for each of the ``max_words`` places; -1 stands beyond
    the end of a piece.
    """
    texts = pc.ascii_lower(texts.fill_null(""))
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    begins = (ends[:-1] - ends[0])[np.diff(ends) > 0]
    kinds = KINDS[data]
    inside = kinds == WORD
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[begins] = inside[begins]
    offsets = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    pieces = np.searchsorted(np.union1d(np.flatnonzero(kinds == BREAK), begins), np.flatnonzero(first), side="right")

    numbers = np.asarray(found.indices)
    paths = np.full((max_words, len(numbers)), -1, np.int32)
    for k in range(min(max_words, len(numbers))):
        here = slice(None, len(numbers) - k)
        paths[k, here] = np.where(pieces[k:] == pieces[here], numbers[k:], -1)
    return found.dictionary, paths


def merge_leaves(paths: np.ndarray, totals: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes and add up the totals of equal ones."""
    key = paths[0].astype(np.int64)
    for k, numbers in enumerate(paths[1:]):
        key = (np.unique(key, return_inverse=True)[1] if k else key) * (n_words + 1) + numbers + 1
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return paths[:, order[first]], np.add.reduceat(totals[order], first) if len(first) else totals


def prefix_hashes(lang: str, words: pa.Array, paths: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the first word of each suffix, of its first two words and so on."""
    values = pd.util.hash_array(np.array([lang, *words.to_pylist(), ""], object), categorize=False)
    hashes = np.full(paths.shape[1], values[0])
    for numbers in paths:
        hashes = (hashes ^ values[1:][numbers]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        yield hashes


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for block in blocks(batch, "text", BLOCK_BYTES):
            for lang in block["lang"].unique():
                yield lang.as_py(), block.filter(pc.equal(block["lang"], lang))["text"]


def count_prefixes(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[pa.RecordBatch]:
    """How many suffixes fall in each slot by their first word, first two words and so on."""
    sizes = np.zeros((max_words - 1, SLOTS), np.int64)
    for lang, texts in by_language(batches):
        hashes = prefix_hashes(lang, *suffixes(texts, max_words))
        for size, values in zip(sizes, hashes):
            size += np.bincount((values % SLOTS).astype(np.int64), minlength=SLOTS)
    level, slot = np.nonzero(sizes)
    yield pa.RecordBatch.from_arrays([pa.array(level.astype(np.int32)), pa.array(slot.astype(np.int32)), pa.array(sizes[level, slot])],
                                     ["level", "slot", "size"])


class Partition:
    """Which group builds the subtree that a suffix belongs to.

    ``sizes`` has a row for each prefix length.  A slot that holds more than
    ``budget`` suffixes is left to the next longer prefix; after the last one it
    is dealt out by whole suffixes.
    """

    def __init__(self, sizes: np.ndarray, budget: int):
        self.tables, self.bounds, begin = [], [], 0
        for size in sizes:
            fits = size <= budget
            groups = begin + np.cumsum(np.where(fits, size, 0)) // budget
            self.tables.append(np.where(fits, groups, -1))
            begin = int(groups[-1]) + 1
            self.bounds.append(begin)
        self.parts = -(-sizes[-1] // budget)
        self.begins = begin + np.cumsum(self.parts) - self.parts

    def groups(self, hashes: Iterator[np.ndarray]) -> np.ndarray:
        *prefixes, whole = hashes
        out = np.full(len(whole), -1)
        for table, values in zip(self.tables, prefixes):
            slots = (values % SLOTS).astype(np.int64)
            out = np.where(out < 0, table[slots], out)
        rest = np.flatnonzero(out < 0)
        slots = slots[rest]
        out[rest] = self.begins[slots] + (whole[rest] >> np.uint64(16)).astype(np.int64) % self.parts[slots]
        return out

    def prefix_words(self, group: int) -> int:
        """How many words all suffixes of one prefix in ``group`` share; counts of shorter phrases are partial there."""
        return 1 + int(np.searchsorted(self.bounds, group, side="right"))


def deal_suffixes(batches: Iterator[pa.RecordBatch], max_words: int, partition: Partition) -> Iterator[pa.RecordBatch]:
    """The distinct suffixes of each block with their totals, one row for each group that they go to.

    A row holds the words that its suffixes need, separated by spaces, and their
    numbers in that list.
    """
    def deal(lang: str, texts: pa.Array) -> pa.RecordBatch:
        words, paths = suffixes(texts, max_words)
        paths, totals = merge_leaves(paths, np.ones(paths.shape[1], np.int32), len(words))
        groups = partition.groups(prefix_hashes(lang, words, paths))
        order = np.argsort(groups, kind="stable")
        groups, paths, totals = groups[order], paths[:, order], totals[order]
        ids, begins = np.unique(groups, return_index=True)

        some = paths >= 0
        keys, local = np.unique((groups * len(words) + paths)[some], return_inverse=True)
        lists = np.searchsorted(keys, np.append(ids, ids[-1] + 1 if len(ids) else 0) * len(words)).astype(np.int32)
        used = pc.binary_join(pa.ListArray.from_arrays(lists, words.take(pa.array(keys % max(len(words), 1)))), " ")
        paths[some] = local
        leaves = []
        for at, (i, j) in enumerate(zip(begins, [*begins[1:], len(groups)])):
            part = paths[:, i:j]
            leaves.append(np.vstack((np.where(part < 0, -1, part - lists[at]), totals[i:j])).astype(np.int32).tobytes())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([lang] * len(ids), pa.string()), used.cast(pa.string()),
                                           pa.array(leaves, pa.binary())], ["group", "lang", "words", "leaves"])

    for lang, texts in by_language(batches):
        yield tidy(deal, lang, texts)


def count_phrases(key: tuple[pa.Scalar], rows: pa.Table, max_words: int, least: int, partition: Partition) -> pa.Table:
    """Build one group's subtrees and read the counts of their nodes."""
    complete, out = partition.prefix_words(key[0].as_py()), []
    for lang in rows["lang"].unique():
        mine = rows.filter(pc.equal(rows["lang"], lang))
        lists = pc.split_pattern(mine["words"].combine_chunks(), " ")
        words = lists.flatten().dictionary_encode()
        numbers = np.append(np.asarray(words.indices), -1)
        leaves = [np.frombuffer(x.as_buffer(), np.int32).reshape(max_words + 1, -1) for x in mine["leaves"]]
        begins = np.repeat(np.asarray(lists.offsets)[:-1], [x.shape[1] for x in leaves])
        leaves = np.concatenate(leaves, axis=1)
        paths = numbers[np.where(leaves[:-1] < 0, -1, leaves[:-1] + begins)]
        paths, totals = merge_leaves(paths, leaves[-1].astype(np.int64), len(words.dictionary))
        out.append(pa.table({"lang": [lang.as_py()], "size": pa.array([0], pa.int32()), "phrase": [""], "total": [int(totals.sum())]}))
        new = np.append(True, np.zeros(len(totals) - 1, bool))
        for depth in range(1, max_words + 1):
            new[1:] |= paths[depth - 1, 1:] != paths[depth - 1, :-1]
            first = np.flatnonzero(new)
            counts = np.add.reduceat(totals, first)
            node = (paths[depth - 1, first] >= 0) & ((counts >= least) | (depth < complete))
            names = [words.dictionary.take(pa.array(p)) for p in paths[:depth, first[node]]]
            out.append(pa.table({"lang": pa.array([lang.as_py()] * int(node.sum()), pa.string()), "size": pa.array(np.full(node.sum(), depth, np.int32)),
                                 "phrase": pc.binary_join_element_wise(*names, " "), "total": counts[node]}))
    return pa.concat_tables(out)


def phrase_counts(docs: DataFrame, lang_col: str, text_col: str, max_words: int, least: int,
                  suffixes_in_group: int = SUFFIXES_IN_GROUP) -> DataFrame:
    """Occurrences (``total``) of each phrase of up to ``max_words`` words with ``least`` or more.

    The row with ``size`` 0 counts all words of a language.
    """
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(partial(count_prefixes, max_words=max_words), "level int, slot int, size long")
    sizes = np.zeros((max_words - 1, SLOTS), np.int64)
    for level, slot, size in found.groupBy("level", "slot").agg(F.sum("size")).collect():
        sizes[level, slot] = size
    partition = Partition(sizes, suffixes_in_group)
    dealt = rows.mapInArrow(partial(deal_suffixes, max_words=max_words, partition=partition),
                            "group long, lang string, words string, leaves binary")

    def count(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        return tidy(partial(count_phrases, key, max_words=max_words, least=least, partition=partition), group)

    nodes = dealt.groupBy("group").applyInArrow(count, "lang string, size int, phrase string, total long")
    return nodes.groupBy("lang", "size", "phrase").agg(F.sum("total").alias("total")).where((F.col("size") == 0) | (F.col("total") >= least))


def inner_phrases(phrase: Column, size: Column) -> Column:
    """All shorter phrases of two or more words that lie within a longer one."""
    words = F.split(phrase, " ")

    def of_length(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), of_length))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_words: int = 3, least: int = 10,
                 covered_percent: int = 50, top: int = 2_000, suffixes_in_group: int = SUFFIXES_IN_GROUP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    Texts are lower-cased in A-Z and cut at ``.,;:!?`` and line ends into pieces;
    words lie between spaces and tabs, phrases within a piece.  A phrase that occurs
    ``least`` times or more is cut in two at the place where its parts belong
    together least: its score is floor(1,000,000 a*a / (l*r)) for ``a``, ``l`` and
    ``r`` occurrences of the phrase, its first part and the rest.  It goes if a
    longer phrase around it has ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``, by score, ``a`` and phrase.  A missing language is
    ``und``; NULL and empty texts have no words; repeated rows count as often as
    they occur; other columns are ignored.  No rows give no rows.
    """
    tables = Scratch(docs.sparkSession, "phrases")
    counts = tables.table(phrase_counts(docs, lang_col, text_col, max_words, least, suffixes_in_group), "counts")
    parts = counts.where("size > 0").select("lang", "phrase", "total")
    found = counts.where("size > 1").withColumnRenamed("total", "a")

    first = F.expr("substring_index(phrase, ' ', k)")
    rest = F.substring("phrase", F.length(first) + 2, F.length("phrase"))
    cuts = (found.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("*", first.alias("first"), rest.alias("rest"))
            .join(parts.select("lang", F.col("phrase").alias("first"), F.col("total").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("total").alias("r")), ["lang", "rest"]))
    score = F.expr("(1000000BD * (CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)))) DIV (CAST(l AS DECIMAL(15)) * CAST(r AS DECIMAL(15)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    around = (found.where("size > 2").select("lang", "a", F.explode(F.array_distinct(inner_phrases(F.col("phrase"), F.col("size")))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    left = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # Ranked in shares first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    best = (left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    words = counts.where("size = 0").select("lang", F.col("total").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
