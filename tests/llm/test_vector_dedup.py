import math

import numpy as np
import pytest

from tessera.llm import vector_dedup
from tessera.llm.vector_dedup import near_duplicate_vectors
from tests.llm.test_simhash import smallest_reachable


def brute_force(vectors, threshold=0.9):
    sound = {i: np.array(v, float) for i, v in vectors.items()
             if v and None not in v and np.isfinite(v).all() and np.any(v)}
    x = {i: v / np.linalg.norm(v) for i, v in sound.items()}
    near = {(a, b) for a in x for b in x if a != b and len(x[a]) == len(x[b]) and x[a] @ x[b] >= threshold}
    roots = smallest_reachable(vectors, lambda a, b: (a, b) in near)
    return {i: (sum((i, j) in near for j in vectors), roots[i], roots[i] == i) for i in vectors}


@pytest.mark.parametrize("block", [2_048, 20])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    monkeypatch.setattr(vector_dedup, "BUCKET", 32)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(25, 16))
    vectors = {i: (centres[i % 25] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3, 0.5])).tolist() for i in range(400)}
    vectors |= {i: centres[0].tolist() for i in range(400, 460)} | {460: (2 * centres[0]).tolist()}
    vectors |= {500: None, 501: [], 502: [0.0] * 16, 503: [math.nan] * 16, 504: [None, *[1.0] * 15],
                505: [math.inf, *[1.0] * 15], 506: [1.0], 507: [2.0], 508: [-1.0]}
    rows = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, kept int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(rows).collect()}
    want = brute_force(vectors)
    links = sum(n for n, _, _ in want.values())
    assert set(got) == set(want) and all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _, _ in got.values()) >= 0.99 * links
    assert sum(got[i][1:] == want[i][1:] for i in want) >= 0.98 * len(want)
    assert all(got[i] == want[i] for i in range(400, 509) if i in want and i != 460)


def test_no_rows_and_repeated_ids(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in near_duplicate_vectors(rows).collect())
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]
    assert near_duplicate_vectors(rows.limit(0)).count() == 0
