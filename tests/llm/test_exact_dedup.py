from tessera.llm import jobs
from tessera.llm.exact_dedup import exact_duplicates
from tests.helpers import assert_same


def rows(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_matches_sql(spark, sf001, odd):
    assert_same(jobs.mark_exact_duplicates(spark, sf001), jobs.EXACT_DUPLICATES_SQL, sf001)


def test_odd_texts_and_clashing_columns(spark):
    long = "word " * 50_000
    docs = spark.createDataFrame(
        [(1, "a b", 7), (2, "ab ", 7), (3, "a  b", 7), (4, None, 7), (5, "", 7), (6, " \t", 7),
         (7, "ab\u00a0", 7), (8, long, 7), (9, long.strip(), 7), (10, "A b", 7)],
        "doc_id long, text string, kept int")
    got = rows(exact_duplicates(docs))
    assert got[3] == (3, 3, True) and got[1] == (3, 3, False) and got[2] == (3, 3, False)
    assert got[6] == (6, 3, True) and got[4] == (6, 3, False) and got[5] == (6, 3, False)
    assert got[7] == (7, 1, True) and got[10] == (10, 1, True)
    assert got[8] == (8, 2, True) and got[9] == (8, 2, False)


def test_ties_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "x"), (2, "x"), (2, "x"), (3, "y")], "doc_id long, text string")
    got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == [(2, 2, 3, True), (2, 2, 3, True), (3, 3, 1, True), (5, 2, 3, False)]
    assert exact_duplicates(docs.limit(0)).count() == 0
