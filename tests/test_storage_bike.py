import pytest

from tessera.plans import bike as B
from tessera.plans import storage as S
from tests.helpers import assert_same

CASES = [
    (S.file_manifest, S.FILE_MANIFEST_SQL),
    (S.purge_candidates, S.PURGE_CANDIDATES_SQL),
    (S.corpus_inventory, S.CORPUS_INVENTORY_SQL),
    (S.object_file_names, S.OBJECT_FILE_NAMES_SQL),
    (B.popular_routes, B.POPULAR_ROUTES_SQL),
    (B.bike_total_hours, B.BIKE_TOTAL_HOURS_SQL),
    (B.bike_trips_purge_invalid, B.BIKE_TRIPS_PURGE_INVALID_SQL),
    (B.bike_station_balance, B.BIKE_STATION_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables)


def test_counter_totals_against_brute_force(spark):
    from tessera.operators.aggregates import counter_totals
    ops = [("a", "incr", 2, 1, 1), ("a", "set", 10, 2, 1), ("a", "incr", 3, 3, 1),
           ("a", "decr", 1, 3, 2), ("b", "decr", 4, 1, 1), ("c", "set", 5, 1, 1),
           ("c", "set", 7, 2, 1), ("c", "incr", 1, 1, 2)]
    df = spark.createDataFrame(ops, "key string, op string, amount bigint, ts bigint, seq bigint")
    got = {r["key"]: r["value"] for r in counter_totals(df).collect()}
    expected = {}
    for key, op, amount, ts, seq in sorted(ops, key=lambda o: (o[3], o[4])):
        cur = expected.get(key, 0)
        expected[key] = amount if op == "set" else cur + (amount if op == "incr" else -amount)
    assert got == expected
