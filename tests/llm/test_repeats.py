import random

from tessera.llm import repeats
from tessera.llm.repeats import cut_repeats


def brute_force(texts):
    """(kept bytes, removed bytes, removed runs) of each (id, text), in order."""
    docs = [(i, (t or "").encode()) for i, t in texts]
    out = []
    for i, data in docs:
        earlier = {d[p:p + 50] for j, d in docs if (i is not None and j is None) or (None not in (i, j) and j < i)
                   for p in range(len(d) - 49)}
        gone = [False] * len(data)
        for p in range(len(data) - 49):
            if data[p:p + 50] in earlier:
                gone[p:p + 50] = [True] * 50
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs))
    return out


def found(df):
    return [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in df.collect()]


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(12)]
    texts = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(0, 30)))
                 for _ in range(rng.randint(0, 6))]
        texts.append((rng.randint(0, 90), rng.choice(["", " "]).join(p[rng.randint(0, 9):] for p in parts)))
    return texts


def test_matches_brute_force(spark):
    for seed in range(2):
        texts = made_up_texts(seed) + [(200, "x" * 49), (201, "x" * 49), (202, "y" * 50), (203, "y" * 51), (204, "ab" * 90),
                                       (205, "ba" * 90), (206, None), (207, ""), (None, "z" * 60), (208, "z" * 70)]
        docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, n_bytes string")
        assert sorted(found(cut_repeats(docs)), key=repr) == sorted(brute_force(texts), key=repr)


def test_long_text_and_no_rows(spark):
    rng = random.Random(9)
    long = " ".join(str(rng.random()) for _ in range(60_000))
    docs = spark.createDataFrame([(1, long), (2, "new " + long[500_000:600_000] + " end"), (3, long)], "doc_id long, text string")
    got = {i: rest for i, *rest in found(cut_repeats(docs))}
    assert got[1][2] == 0 and got[3][0] == b"" and got[3][3] == 1
    assert got[2][2] >= 100_000 and got[2][3] == 1 and got[2][0].startswith(b"new") and got[2][0].endswith(b"end")
    assert cut_repeats(docs.limit(0)).count() == 0


def test_small_blocks_and_a_common_beginning(spark, monkeypatch):
    """Many blocks share few splitters, and most suffixes begin with the same bytes."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 400)
    monkeypatch.setattr(repeats, "MOST_RANGES", 8)
    rng = random.Random(4)
    texts = [(i, "".join(" " * rng.randint(8, 40) + rng.choice("abc") * rng.randint(1, 3) for _ in range(rng.randint(0, 20))))
             for i in range(150)] + made_up_texts(5)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(found(cut_repeats(docs)), key=repr) == sorted(brute_force(texts), key=repr)
