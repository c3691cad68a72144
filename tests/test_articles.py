import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import articles as A
from tests.helpers import assert_same

CASES = [
    (A.article_neighbors, A.ARTICLE_NEIGHBORS_SQL),
    (A.related_articles_within, A.RELATED_ARTICLES_WITHIN_SQL),
    (A.article_identifiers, A.ARTICLE_IDENTIFIERS_SQL),
    (A.article_index_batch, A.ARTICLE_INDEX_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_article_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables)


def test_ivf_build_and_search(spark, sf001):
    built = A.article_ivf_build(spark, sf001)
    usable = A.usable_vectors(spark, sf001)
    assert built.count() == usable.count() == built.select("opensearch_ref_id").distinct().count()
    approx = A.article_ivf_search(spark, sf001)
    exact = A.article_neighbors(spark, sf001)
    hits = approx.join(exact, ["query_ref", "neighbor_ref"]).count()
    assert hits / exact.count() >= 0.9
    diff = (approx.alias("a").join(exact.alias("e"), ["query_ref", "neighbor_ref"])
            .where(F.abs(F.col("a.score") - F.col("e.score")) > 1e-6).count())
    assert diff == 0


def test_hybrid_ranks_are_fused_from_both_lists(spark, sf001):
    scores = defaultdict(float)
    for ranking in (A.article_neighbors(spark, sf001), A.keyword_neighbors(spark, sf001)):
        for r in ranking.collect():
            scores[r.query_ref, r.neighbor_ref] += 1 / (60 + r["rank"])
    want = set()
    for query in {q for q, _ in scores}:
        best = sorted((-round(s, 9), n) for (q, n), s in scores.items() if q == query)[:5]
        want |= {(query, i + 1, n, -s) for i, (s, n) in enumerate(best)}
    got = A.article_hybrid_neighbors(spark, sf001).collect()
    assert {(r.query_ref, r["rank"], r.neighbor_ref, round(r.fused_score, 9)) for r in got} == want


def test_embedding_is_a_unit_vector_of_its_words(spark, sf001):
    texts = {r.id: r.text for r in A.article_texts(spark, sf001).collect()}
    made = {r.opensearch_ref_id: np.array(r.embedding) for r in A.article_embed(spark, sf001).collect()}
    assert set(made) == set(texts) and all(v.shape == (1024,) for v in made.values())
    words = {i: set(re.findall(r"\w{2,}", (t or "").lower())) for i, t in texts.items()}
    some = sorted(texts)[:60]
    assert all(abs(np.linalg.norm(made[i]) - 1) < 1e-5 for i in some if words[i])
    overlap = [len(words[a] & words[b]) / max(1, len(words[a] | words[b])) for a in some for b in some if a < b]
    cosine = [float(made[a] @ made[b]) for a in some for b in some if a < b]
    assert np.corrcoef(overlap, cosine)[0, 1] > 0.6


def test_embedding_with_a_given_encoder(spark, sf001):
    def lengths(texts):
        return np.array([[len(t), t.count(" "), 1.0] for t in texts])

    texts = {r.id: r.text for r in A.article_texts(spark, sf001).collect()}
    for r in A.article_embed(spark, sf001, dim=3, encoder=lengths).collect():
        text = texts[r.opensearch_ref_id] or ""
        assert list(r.embedding) == [len(text), text.count(" "), 1.0]
