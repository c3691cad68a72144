import datetime as dt

import pytest

from tessera.plans import vocabulary as V
from tests.helpers import assert_same

CASES = [
    (V.vocabulary_load, V.VOCABULARY_LOAD_SQL),
    (V.vocabulary_load_rejects, V.VOCABULARY_LOAD_REJECTS_SQL),
    (V.vocabulary_load_audit, V.VOCABULARY_LOAD_AUDIT_SQL),
    (V.vocabulary_refresh, V.VOCABULARY_REFRESH_SQL),
    (V.vocabulary_constraints, V.VOCABULARY_CONSTRAINTS_SQL),
    (V.concept_load, V.CONCEPT_LOAD_SQL),
    (V.concept_load_audit, V.CONCEPT_LOAD_AUDIT_SQL),
    (V.concept_change_log, V.CONCEPT_CHANGE_LOG_SQL),
    (V.domain_ids, V.DOMAIN_IDS_SQL),
    (V.vocabulary_ids_extend, V.VOCABULARY_IDS_EXTEND_SQL),
    (V.concept_vocabulary_lookup, V.CONCEPT_VOCABULARY_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vocabulary_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_task_loads_batch_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(V.task_file_loads_batch(spark, tables), V.TASK_FILE_LOADS_SQL, tables)


def test_read_feed_round_trip(spark, tmp_path):
    from tessera.sources.files import read_feed
    folder = tmp_path / "feed"
    folder.mkdir()
    # Made-up vocabulary lines: a latin-1 accent, a short line, a blank field, quotes, and a quoted tab and line break.
    (folder / "v1.tsv").write_bytes("ref\tname\n R1 \tCaf\xe9\nR2\n\t \n".encode("latin-1"))
    (folder / "v2.tsv").write_bytes(b'ref\tname\nR3\t"X\t\n""Y"""\nR4\tZ\n')
    got = sorted(tuple(r) for r in read_feed(spark, str(folder), ["ref", "name"]).collect())
    assert got == [("v1.tsv", 1, " R1 ", "Caf\xe9"), ("v1.tsv", 2, "R2", None),
                   ("v1.tsv", 3, None, " "), ("v2.tsv", 1, "R3", 'X\t\n"Y"'), ("v2.tsv", 2, "R4", "Z")]


def test_load_jobs_write_all_their_tables(spark, sf001, tmp_path):
    for job, parts in ((V.vocabulary_load, ("snapshot", "rejects", "audit")), (V.concept_load, ("snapshot", "errors", "audit"))):
        out = str(tmp_path / job.__name__)
        rows = job(spark, sf001, out).count()
        written = {p: spark.read.parquet(f"{out}/{p}").count() for p in parts}
        assert written["snapshot"] == rows and all(written.values())


def test_key_errors_show_the_parts_that_are_known(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/concept_feed.parquet")
    errors = V.load_concept_lines(feed, spark.read.parquet(f"{sf001}/concepts.parquet"))["errors"].collect()
    lines = {(r.file_name, r.line_no): [(r[c] or "").strip() for c in V.CONCEPT_KEY] for r in feed.collect()}
    assert errors and all(r.key == "|".join(x for x in lines[r.file_name, r.line_no] if x) for r in errors)
