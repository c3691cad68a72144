"""Languages of the words of a text, by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.ragged import blocks, release_memory

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
BUCKETS_LOG2 = 18
LEXICON = 20_000
SPAN, LENGTH, SEQUENCES, STEPS, RATE, DECAY = 12, 48, 1_000, 60, 0.3, 1e-5
BLOCK_BYTES, BLOCK_WORDS, CACHE_WORDS = 3_000_000, 50_000, 600_000
FIRST, LAST = 2, 3  # mark the ends of a word in its n-grams


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 2- and 3-grams and affixes of 3 letters of each word, and where each word starts.

    Row i holds the up to three features that begin at code point i; those that
    don't exist point behind the last bucket.  Grams that include a word's end
    mark are its affixes of one and two letters.
    """
    points = np.frombuffer("".join([f"\2{w}\3" for w in words]).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *(len(w) + 2 for w in words[:-1])])
    c = np.concatenate((points, np.full(3, LAST, np.uint32))).astype(np.uint64)
    n, mul = len(points), np.uint64(0x9E3779B97F4A7C15)
    inside = c != LAST
    two = (c[:-1] * np.uint64(1_000_003)) ^ c[1:]
    three = (two[:-1] * np.uint64(1_000_003)) ^ c[2:]
    four = (three[:-1] * np.uint64(1_000_003)) ^ c[3:]
    ok2 = inside[:n]
    ok3 = ok2 & inside[1:n + 1]
    ok4 = ok3 & inside[2:n + 2] & ((c[:n] == FIRST) | (c[3:n + 3] == LAST))
    out = np.empty((n, 3), np.int32)
    for k, (gram, ok) in enumerate(((two, ok2), (three, ok3), (four, ok4))):
        hashed = ((gram[:n] + np.uint64(k)) * mul) >> np.uint64(64 - BUCKETS_LOG2)
        out[:, k] = np.where(ok, hashed, 1 << BUCKETS_LOG2)
    return out, starts


@dataclass
class LanguageModel:
    """Weights of the field: n-gram features, lexicon words, first word, transitions."""

    langs: list[str]
    grams: np.ndarray
    lexicon: dict[str, int] = field(default_factory=dict)
    words: np.ndarray | None = None
    start: np.ndarray | None = None
    moves: np.ndarray | None = None

    def emissions(self, words: list[str]) -> np.ndarray:
        """Score of each word in each language, without its neighbours."""
        out = np.empty((len(words), len(self.langs)), np.float32)
        for i in range(0, len(words), BLOCK_WORDS):
            part = words[i:i + BLOCK_WORDS]
            at, starts = grams(part)
            score = self.grams[at[:, 0]] + self.grams[at[:, 1]] + self.grams[at[:, 2]]
            known = np.fromiter((self.lexicon.get(w, -1) for w in part), np.int64, len(part))
            out[i:i + BLOCK_WORDS] = np.add.reduceat(score, starts) + self.words[known]
        return out


def forward_backward(scores: np.ndarray, lengths: np.ndarray, start: np.ndarray,
                     moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word of several texts at once.

    ``scores`` holds the texts' words one text after the other.  Also returns
    the expected number of transitions between each two languages.
    """
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    offset = np.concatenate(([0], np.cumsum(active)))
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    first = np.cumsum(lengths) - lengths
    step = np.arange(len(scores)) - np.repeat(first, lengths)
    place = offset[step] + np.repeat(rank, lengths)  # all first words, then all second words, ...
    local = np.empty(scores.shape, np.float64)
    local[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    go = np.exp(moves - moves.max())

    alpha = np.empty_like(local)
    last = np.exp(start - start.max())[None, :]
    for t, n in enumerate(active):
        now = local[offset[t]:offset[t + 1]] * (last[:n] if t else last)
        now /= now.sum(axis=1, keepdims=True)
        alpha[offset[t]:offset[t + 1]] = now
        last = now @ go
    pairs = np.zeros_like(go)
    ahead = None
    for t in range(len(active) - 1, -1, -1):
        now = alpha[offset[t]:offset[t + 1]]
        if ahead is not None:
            m = len(ahead)
            back = ahead @ go.T
            weight = 1 / (now[:m] * back).sum(axis=1, keepdims=True)
            pairs += (now[:m] * weight).T @ ahead * go
            now[:m] *= back * weight
            beta = np.ones_like(now)
            beta[:m] = back / back.sum(axis=1, keepdims=True)
        else:
            beta = np.ones_like(now)
        ahead = local[offset[t]:offset[t + 1]] * beta
    return alpha[place], pairs


def train(texts: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Fit the field to texts of known languages.

    The training sequences switch language every ``SPAN`` words on average, as
    their words are taken in turn from the texts of randomly chosen languages;
    that is what the transitions are learned from.
    """
    langs = sorted({lang for _, lang in texts})
    k, rng = len(langs), np.random.default_rng(seed)
    ids: dict[str, int] = {}
    streams: list[list[int]] = [[] for _ in langs]
    for text, lang in texts:
        streams[langs.index(lang)] += [ids.setdefault(w, len(ids)) for w in LETTERS.findall(text.lower())]
    model = LanguageModel(langs, np.zeros(((1 << BUCKETS_LOG2) + 1, k), np.float32),
                          start=np.zeros(k), moves=np.zeros((k, k)))
    streams = [np.array(s or [0], np.int64) for s in streams]
    vocabulary = list(ids)
    counts = np.bincount(np.concatenate(streams), minlength=len(ids)) if ids else np.zeros(0)
    common = [int(i) for i in np.argsort(-counts, kind="stable")[:LEXICON] if counts[i] > 1]
    model.lexicon = {vocabulary[i]: n for n, i in enumerate(common)}
    model.words = np.zeros((len(common) + 1, k), np.float32)  # the last row: not in the lexicon
    if not ids:
        return model
    at, starts = grams(vocabulary)
    sizes = np.diff(np.append(starts, len(at)))
    in_lexicon = np.full(len(ids), len(common))
    in_lexicon[common] = np.arange(len(common))
    squares = [np.full_like(x, 1e-2, dtype=np.float64) for x in (model.grams, model.words, model.start, model.moves)]
    lengths = np.full(SEQUENCES, LENGTH)
    for _ in range(STEPS):
        spans = rng.geometric(1 / SPAN, SEQUENCES * LENGTH)
        spans = spans[:np.searchsorted(np.cumsum(spans), SEQUENCES * LENGTH) + 1]
        which, begin = rng.integers(k, size=len(spans)), rng.random(len(spans))
        gold = np.repeat(which, spans)[:SEQUENCES * LENGTH]
        words = np.concatenate([np.take(streams[s], np.arange(n) + int(b * len(streams[s])), mode="wrap")
                                for s, b, n in zip(which, begin, spans)])[:SEQUENCES * LENGTH]
        score = model.grams[at[:, 0]] + model.grams[at[:, 1]] + model.grams[at[:, 2]]
        score = np.add.reduceat(score, starts) + model.words[in_lexicon]
        likely, pairs = forward_backward(score[words], lengths, model.start, model.moves)
        likely[np.arange(len(gold)), gold] -= 1
        slope = np.stack([np.bincount(words, likely[:, j], len(ids)) for j in range(k)], 1) / SEQUENCES
        by_char = np.repeat(slope, sizes, axis=0)
        by_gram = np.stack([sum(np.bincount(at[:, i], by_char[:, j], len(model.grams)) for i in range(3))
                            for j in range(k)], 1)
        by_word = np.stack([np.bincount(in_lexicon, slope[:, j], len(common) + 1) for j in range(k)], 1)
        by_gram[-1] = by_word[-1] = 0
        seen = np.zeros((k, k))
        label = gold.reshape(SEQUENCES, LENGTH)
        np.add.at(seen, (label[:, :-1].ravel(), label[:, 1:].ravel()), 1)
        slopes = (by_gram, by_word, likely.reshape(SEQUENCES, LENGTH, k)[:, 0].mean(0), (pairs - seen) / SEQUENCES)
        for weights, square, g in zip((model.grams, model.words, model.start, model.moves), squares, slopes):
            g = g + DECAY * weights
            square += g * g
            weights -= (RATE * g / np.sqrt(square)).astype(weights.dtype)
    return model


def sample_labelled(docs: DataFrame, text_col: str, lang_col: str, per_language: int,
                    max_chars: int) -> list[tuple[str, str]]:
    """About ``per_language`` distinct texts of each language, none over ``max_chars`` characters.

    Texts are chosen by their hash, so copies of one text count once.
    """
    key = F.xxhash64(F.col(text_col))
    rows = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) <= max_chars))
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).agg(F.approx_count_distinct(key)).collect()}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 1e6 * per_language / max(n, 1))])
    chosen = rows.where(F.pmod(key, F.lit(1_000_000)) < share[F.col(lang_col)])
    found = (chosen.groupBy(F.col(lang_col).alias("lang"), key.alias("key"))
             .agg(F.min(text_col).alias("text")).orderBy("lang", "key").limit(2 * per_language * len(sizes)))
    return [(r.text, r.lang) for r in found.collect()]


def identify_languages(docs: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 250, max_chars: int = 20_000, word_labels: bool = False) -> DataFrame:
    """Label every word of every text with a language, and every text with its most frequent one.

    The field is fitted on about ``per_language`` texts of up to ``max_chars``
    characters of each language in ``labelled``; everything else reads whole
    texts.  Predictions depend on the text alone.  Adds ``lang_pred`` (``und``
    for NULL, for texts without letters, and if nothing is labelled) and
    ``score``, the expected share of the text's words in that language; with
    ``word_labels`` also ``word_langs``, the likeliest language of each run of
    letters.  Ties go to the language first in the alphabet.  Input columns of
    these names are replaced.
    """
    model = train(sample_labelled(labelled, text_col, lang_col, per_language, max_chars))
    names = [UNKNOWN, *model.langs]
    results = ["lang_pred", "score", *["word_langs"] * word_labels]

    def label(texts: list[str | None], ids: dict[str, int], known: np.ndarray) -> tuple[list[pa.Array], np.ndarray]:
        """Columns of the results for some texts; ids and known: words seen so far, and their scores."""
        found = [LETTERS.findall((t or "").lower()) for t in texts]
        flat = np.array([ids.setdefault(w, len(ids)) for words in found for w in words], np.int64)
        if len(ids) > len(known):
            known = np.concatenate((known, model.emissions(list(ids)[len(known):])))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        best, score, each = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(flat), np.int64)
        if len(flat) and model.langs:
            full = lengths > 0
            likely, _ = forward_backward(known[flat], lengths[full], model.start, model.moves)
            shares = np.add.reduceat(likely, (np.cumsum(lengths) - lengths)[full]) / lengths[full, None]
            best[full], score[full] = shares.argmax(1) + 1, np.clip(shares.max(1), 0, 1)
            each = likely.argmax(1) + 1
        columns = [pa.array(names).take(pa.array(best)), pa.array(score)]
        if word_labels:
            ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(ends, pa.array(names).take(pa.array(each))))
        return columns, known

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        ids: dict[str, int] = {}
        known = np.empty((0, len(model.langs)), np.float32)
        for batch in batches:
            for part in blocks(batch, text_col, BLOCK_BYTES):
                if len(ids) > CACHE_WORDS:
                    ids, known = {}, known[:0]
                columns, known = label(part.column(text_col).to_pylist(), ids, known)
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *results])
        del ids, known
        release_memory()

    rows = docs.drop(*results)
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
             *[T.StructField("word_langs", T.ArrayType(T.StringType()))] * word_labels]
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the rows by the CRC-32 of their id as text; a model isn't fitted on them."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0
