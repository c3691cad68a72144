"""Token ids of whole texts from a tokenizer file, each distinct word encoded once."""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.byte_bpe import PATTERN
from tessera.llm.ragged import WordIds, blocks, release_memory

WORDS_KEPT, PARTS_KEPT = 700_000, 400_000
BLOCK_BYTES = 4_000_000
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# Two white-space characters of Unicode side by side, for Arrow's regular expressions.
SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Characters that normalisation leaves alone, apart from their case.
PLAIN = re.compile(r"[\n -~\u00a1-\u00ac\u00ae-\u012f]*")
STOPS = (".", ",", ";", ":", "!", "?")
# How byte-level vocabularies write bytes: visible Latin-1 characters as they are, the rest from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
WRITTEN = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}
SPACE_WRITTEN, LINE_WRITTEN = chr(WRITTEN[0x20]), chr(WRITTEN[0x0A])


class JsonTokenizer:
    """A tokenizer file of the ``tokenizers`` library, with the words encoded so far.

    Texts are cut at single spaces, each left in front of its word, and every
    distinct word is encoded once.  The file's own rules must never join what
    such a cut separates; this holds for byte-level and word-end BPE, whose words
    end before white space.  Words of plain characters are split by the file's
    pattern and their parts go straight to its model, others through all of its
    steps.  Special tokens written out in a text are ordinary text.
    """

    def __init__(self, path: str, words_kept: int = WORDS_KEPT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words, self.parts = WordIds(words_kept), WordIds(words_kept * PARTS_KEPT // WORDS_KEPT)
        with open(path, encoding="utf-8") as file:
            rules = json.dumps({k: v for k, v in json.load(file).items() if k.endswith("izer")}, ensure_ascii=False)
        pattern = re.search(r'"Split", "pattern": \{"Regex": ("(?:[^"\\]|\\.)*")', rules)
        self.split = regex.compile(json.loads(pattern[1]) if pattern else PATTERN).findall
        self.case = str.lower if '"Lowercase"' in rules else str
        self.space = " " if self.split(" a") == [" a"] else ""

    def encode(self, texts: pa.StringArray, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after the other, and the bounds of each text.

        ``end`` follows each text.  NULL counts as the empty text.
        """
        if len(self.words.index) > self.words.limit:
            self.words.clear()
        texts = texts.fill_null("")
        spaced = pc.match_substring_regex(texts, SPACE + "{2}")
        parts = pc.split_pattern(pc.if_else(spaced, "", texts), " ")
        found = parts.flatten().dictionary_encode()
        distinct = self.words.number(found.dictionary.to_pylist())
        numbered, lengths = distinct[found.indices.to_numpy()], pc.list_value_length(parts).to_numpy()
        first = np.cumsum(lengths) - lengths
        # No space precedes a text's first word, so it has a key of its own.
        numbered[first] = self.words.number([(t,) for t in parts.flatten().take(pa.array(first)).to_pylist()])
        pieces = np.split(numbered, first[1:]) if spaced.true_count else None
        for i in np.flatnonzero(spaced.to_numpy(zero_copy_only=False)).tolist():
            head, *rest = BETWEEN_WORDS.split(texts[i].as_py())
            pieces[i] = self.words.number([(head,), *rest])
        if pieces:
            numbered, lengths = np.concatenate(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
        if end is not None:
            closed = np.full(len(numbered) + len(lengths), self.words.number([end])[0])
            closed[np.arange(len(numbered)) + np.repeat(np.arange(len(lengths)), lengths)] = numbered
            numbered, lengths = closed, lengths + 1
        if new := self.words.new():
            gc.disable()  # its passes over all cached words cost more than the small lists made here
            try:
                self.words.add(*self.encode_words(new))
            finally:
                gc.enable()
        bounds = np.concatenate(([0], np.cumsum(np.diff(self.words.bounds)[numbered])))
        return self.words.text(numbered), bounds[np.concatenate(([0], np.cumsum(lengths)))]

    def encode_words(self, keys: list[str | tuple[str] | int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words behind a space, of first words (tuples) and of ids that stand for themselves."""
        if len(self.parts.index) > self.parts.limit:
            self.parts.clear()
        parts = [self.cut(key) for key in keys]
        numbered = self.parts.number(list(chain.from_iterable(parts)))
        if new := self.parts.new():
            ids = [self.encode_part(p) for p in new]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self.parts.add(np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths)
        before = np.concatenate(([0], np.cumsum(np.diff(self.parts.bounds)[numbered])))
        ends = np.cumsum([0, *map(len, parts)])
        return self.parts.text(numbered), np.diff(before[ends])

    def cut(self, key: str | tuple[str] | int) -> list[str | tuple[str] | int]:
        """Parts of a word that its model encodes on their own; a tuple needs all steps of the file."""
        if isinstance(key, int):
            return [key]
        if isinstance(key, str):
            stem, stop = (key[:-1], [key[-1]]) if key[-1:] in STOPS else (key, [])
            if stem.isalpha() and (stem.isascii() or PLAIN.fullmatch(stem)):
                return [self.space + self.case(stem), *stop]
        word = key[0] if isinstance(key, tuple) else " " + key
        return self.split(self.case(word)) if PLAIN.fullmatch(word) else [(word,)]

    def encode_part(self, part: str | tuple[str] | int) -> list[int]:
        if isinstance(part, int):
            return [part]
        if isinstance(part, tuple):
            return self.tokenizer.encode(part[0], add_special_tokens=False).ids
        if part.isascii():
            part = part.replace(" ", SPACE_WRITTEN).replace("\n", LINE_WRITTEN)
        else:
            part = part.encode().decode("latin-1").translate(WRITTEN)
        return [token.id for token in self.model.tokenize(part)]


@lru_cache(maxsize=2)
def tokenizer(path: str, words_kept: int = WORDS_KEPT) -> JsonTokenizer:
    return JsonTokenizer(path, words_kept)


def binary(ids: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Lists of ids as little-endian unsigned 32-bit integers."""
    offsets = (bounds * 4).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1,
                                       [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


def encode_texts(docs: DataFrame, path: str, end_id: int, text_col: str = "text", ids_col: str = "ids",
                 words_kept: int = WORDS_KEPT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Replace every text by its token ids and ``end_id``, as little-endian unsigned 32-bit integers.

    ``path`` names a tokenizer file that every executor can read.  A NULL or
    empty text has the end id alone.  An input column named ``ids_col`` is
    replaced, too.  A task remembers the ids of about ``words_kept`` words, which
    take some 250 bytes each, and encodes ``block_bytes`` of text at a time, which
    take some 30 times that; smaller blocks need more processor time.
    """
    rest = [c for c in docs.columns if c not in (text_col, ids_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory(forget_words=False)
        for batch in batches:
            for part in blocks(batch, text_col, block_bytes):
                ids = binary(*tokenizer(path, words_kept).encode(part.column(text_col), end_id))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*rest, ids_col])
        release_memory(forget_words=False)

    fields = docs.select(*rest).schema.fields
    return docs.select(*rest, text_col).mapInArrow(
        run, T.StructType([*fields, T.StructField(ids_col, T.BinaryType())]))
