import itertools
import random

import numpy as np

from tessera.llm.language_id import forward_backward, held_out, identify_languages, train

# Made-up words of two languages for the tests.
PARTS = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "lich"]}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(3)
    lengths, k = np.array([3, 1, 4]), 2
    scores, start, moves = rng.normal(size=(8, k)), rng.normal(size=k), rng.normal(size=(k, k))
    got, pairs = forward_backward(scores, lengths, start, moves)
    want, want_pairs, at = np.zeros((8, k)), np.zeros((k, k)), 0
    for n in lengths:
        paths = list(itertools.product(range(k), repeat=int(n)))
        weight = np.array([np.exp(start[p[0]] + sum(scores[at + i, s] for i, s in enumerate(p))
                                  + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for i, s in enumerate(p):
                want[at + i, s] += w
            for a, b in zip(p, p[1:]):
                want_pairs[a, b] += w
        at += n
    assert np.allclose(got, want) and np.allclose(pairs, want_pairs)


def test_held_out_accuracy_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held_out", held_out())
    found = identify_languages(docs, docs.where("NOT held_out")).where("held_out").collect()
    assert len(found) > 150 and np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_switches_inside_a_text_and_odd_rows(spark):
    rng = random.Random(2)
    labelled = [(made_up(rng, lang, 60), lang, 0.5) for lang in PARTS for _ in range(40)]
    labelled += [(None, "aa", 0.5), ("ka to", None, 0.5), ("", "bb", 0.5)]
    labelled = spark.createDataFrame(labelled, "text string, lang string, score double")
    mixed = made_up(rng, "aa", 20) + " " + made_up(rng, "bb", 10)
    texts = [mixed, None, "", "12 !?", "ka " * 200_000, "Schung"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(docs, labelled, word_labels=True).collect()}
    right = [a == b for a, b in zip(got[0].word_langs, ["aa"] * 20 + ["bb"] * 10)]
    assert len(got[0].word_langs) == 30 and sum(right) >= 28
    assert [got[i].lang_pred for i in range(6)] == ["aa", "und", "und", "und", "aa", "bb"]
    assert got[1].score == 0 and got[3].word_langs == [] and len(got[4].word_langs) == 200_000


def test_nothing_labelled_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ka to")], "doc_id long, text string")
    empty = spark.createDataFrame([], "text string, lang string")
    assert [(r.lang_pred, r.score) for r in identify_languages(docs, empty).collect()] == [("und", 0.0)]
    assert identify_languages(docs.limit(0), empty).count() == 0
    assert train([("", "aa"), ("1", "bb")]).langs == ["aa", "bb"]
