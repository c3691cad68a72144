import numpy as np
import pytest
from tessera.plans import documents as D
from tests.helpers import assert_same

CASES = [
    (D.tfidf_vocabulary, D.TFIDF_VOCABULARY_SQL),
    (D.tfidf_weights, D.TFIDF_WEIGHTS_SQL),
    (D.keyword_search, D.KEYWORD_SEARCH_SQL),
    (D.document_chunks, D.DOCUMENT_CHUNKS_SQL),
    (D.document_line_context, D.DOCUMENT_LINE_CONTEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_document_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables)


def test_weights_have_unit_norm(spark, sf001):
    from pyspark.sql import functions as F
    w = D.tfidf_weights(spark, sf001)
    sq = w.groupBy("doc_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert sq.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_question_contexts_store_no_texts(spark, sf001, monkeypatch):
    from tessera.sources.scratch import Scratch
    stored, store = [], Scratch.table
    monkeypatch.setattr(Scratch, "table", lambda tables, df, name: stored.extend(df.columns) or store(tables, df, name))
    assert D.question_contexts(spark, sf001).where("text IS NOT NULL").count() > 0
    assert stored and "text" not in stored
