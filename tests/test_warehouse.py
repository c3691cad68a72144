from tessera.plans import warehouse as W
from tests.helpers import assert_same


def test_sql_query_matches_duckdb(spark, sf001):
    assert_same(W.sql_query(spark, sf001), W.SQL_QUERY_SQL, sf001)


def test_cell_scan_prefix(spark, sf001):
    assert_same(W.cell_scan(spark, sf001), W.CELL_SCAN_SQL, sf001)


def test_cell_scan_keys(spark, sf001):
    got = W.cell_scan(spark, sf001, prefix=None, keys=["3", "999999"]).collect()
    assert [r["row_key"] for r in got] == ["3"]
    assert set(got[0]["cells"]) == {"c_name", "c_nationkey", "c_acctbal", "c_mktsegment"}
