import random

import xxhash

from tessera.llm.simhash import fingerprint, simhash_groups
from tessera.operators.components import connected_components
from tessera.sources.scratch import Scratch


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    found = {}
    for start in sorted(nodes):
        if start in found:
            continue
        todo, found[start] = [start], start
        while todo:
            x = todo.pop()
            for y in nodes:
                if y not in found and linked(x, y):
                    found[y] = start
                    todo.append(y)
    return found


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for base in range(12):
        body = rng.choices(words, k=rng.choice([5, 60, 300]))
        for _ in range(6):
            texts[len(texts)] = " ".join(body)
            body = list(body)
            body[rng.randrange(len(body))] = rng.choice(words)
    texts |= {100: None, 101: "", 102: " \n\t", 103: "One", 104: "one", 105: "ÀB c", 106: "Àb\tC  ",
              107: "long " * 70_000, 108: "a b"}
    return texts


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                 "doc_id long, text string, fingerprint string")
    for bits in (2, 3):
        got = {r.doc_id: r for r in simhash_groups(docs, max_bits=bits).collect()}
        marks = {i: plain_fingerprint(t) for i, t in texts.items()}
        assert {i: f"{m:016x}" for i, m in marks.items()} == {i: r.fingerprint for i, r in got.items()}
        want = smallest_reachable(marks, lambda a, b: (marks[a] ^ marks[b]).bit_count() <= bits)
        assert want == {i: r.component_id for i, r in got.items()}
    assert got[101].component_id == 100 and fingerprint(None, 3) == 0


def test_no_rows_missing_ids_and_repeats(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "other words here")],
                                 "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash_groups(docs).collect())
    assert got == [("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]
    assert simhash_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    rng = random.Random(1)
    path = list(range(100, 400))
    rng.shuffle(path)
    pairs = list(zip(path, path[1:])) + [(7, i) for i in range(1000, 1300)] + [(5, 5), (1300, 7)]
    links = spark.createDataFrame(pairs, "a long, b long")
    got = dict(connected_components(links, Scratch(spark, "test")).collect())
    assert got == {i: 100 for i in path} | {i: 7 for i in [7, *range(1000, 1301)]}
