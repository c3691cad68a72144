import random
import re
from collections import Counter

import pytest

from tessera.llm.phrases import collocations


def brute_force(docs, least, top, max_words=3):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, words = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i:i + n])) for n in range(1, max_words + 1) for i in range(len(found) - n + 1))
    out = []
    for (lang, p), a in counts.items():
        if len(p) < 2 or a < least:
            continue
        score, _, left, right = min((1_000_000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]])
                                    for k in range(1, len(p)))
        longer = [b for (other, q), b in counts.items() if other == lang and b >= least and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
        if not any(100 * b >= 50 * a for b in longer):
            out.append((lang, -score, -a, " ".join(p).encode(), left, right))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, left, right in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, left, right, words[lang], -score))
    return rows


def made_up_docs():
    rng = random.Random(3)
    vocabulary = ["a", "B", "c", "été", "É", "d-e", "x y", "\U0001f600", "zz", "the"]
    docs = []
    for i in range(150):
        words = rng.choices(vocabulary, weights=[9, 8, 7, 6, 5, 4, 3, 2, 1, 20], k=rng.randint(0, 60))
        docs.append((rng.choice(["en", "en", "en", "fr", None, ""]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for w in words)))
    return docs + [("en", None), ("fr", ""), ("de", "a b c"), ("en", "la " * 50), ("en", "The THE the.the")] + docs[:20]


@pytest.mark.parametrize("budget", [1_000_000, 60])
def test_matches_brute_force(spark, budget):
    docs = made_up_docs()
    table = spark.createDataFrame([(lang, text, "x", 1) for lang, text in docs], "lang string, text string, phrase string, n int").repartition(5)
    got = collocations(table, least=4, top=40, suffixes_in_group=budget).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(docs, 4, 40)) and len(got) > 60


def test_longer_phrases_and_no_rows(spark):
    docs = made_up_docs()[:80]
    table = spark.createDataFrame(docs, "lang string, text string")
    got = collocations(table, max_words=4, least=3, suffixes_in_group=100).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(docs, 3, 2000, max_words=4))
    assert collocations(table.limit(0)).count() == 0
    assert collocations(table.select("lang", table.text.substr(0, 0).alias("text"))).count() == 0


def test_very_long_text_without_breaks(spark):
    table = spark.createDataFrame([("en", "one two three " * 700_000)], "lang string, text string")
    got = [(r.phrase, r.a, r.l, r.r, r.n) for r in collocations(table).collect()]
    assert got == [("one two three", *[700_000] * 3, 2_100_000), ("three one two", 699_999, *[700_000] * 2, 2_100_000),
                   ("two three one", 699_999, *[700_000] * 2, 2_100_000)]
