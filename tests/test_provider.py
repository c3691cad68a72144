import pytest

from tessera.plans import provider as P
from tests.helpers import assert_same

CASES = [
    (P.report_null_histogram, P.REPORT_NULL_HISTOGRAM_SQL),
    (P.report_nulls_by_column, P.REPORT_NULLS_BY_COLUMN_SQL),
    (P.report_nulls_by_row, P.REPORT_NULLS_BY_ROW_SQL),
    (P.report_row_count, P.REPORT_ROW_COUNT_SQL),
    (P.report_distinct, P.REPORT_DISTINCT_SQL),
    (P.report_export_csv, P.REPORT_EXPORT_SQL),
    (P.report_export_json, P.REPORT_EXPORT_SQL),
    (P.report_pages, P.REPORT_PAGES_SQL),
    (P.provider_location_duplicates, P.PROVIDER_LOCATION_DUPLICATES_SQL),
    (P.provider_profiles, P.PROVIDER_PROFILES_SQL),
    (P.provider_lookup, P.PROVIDER_LOOKUP_SQL),
    (P.provider_name_search, P.PROVIDER_NAME_SEARCH_SQL),
    (P.provider_filter_compare, P.PROVIDER_FILTER_COMPARE_SQL),
    (P.provider_latest_row, P.PROVIDER_LATEST_ROW_SQL),
    (P.provider_full_names, P.PROVIDER_FULL_NAMES_SQL),
    (P.stale_email_status, P.STALE_EMAIL_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_provider_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables)


def test_histogram_sums_to_row_count(spark, odd):
    from pyspark.sql import functions as F
    hist = P.report_null_histogram(spark, odd)
    total = hist.agg(F.sum("rows")).first()[0]
    assert total == spark.read.parquet(f"{odd}/provider_report.parquet").count()


def test_pages_partition_the_table(spark, sf001):
    from pyspark.sql import functions as F
    pages = P.report_pages(spark, sf001, page_size=7)
    n = spark.read.parquet(f"{sf001}/provider_report.parquet").count()
    stats = pages.agg(F.min("row_no"), F.max("row_no"), F.count_distinct("row_no")).first()
    assert tuple(stats) == (1, n, n)
    sizes = [r[0] for r in pages.groupBy("page").count().orderBy("page").select("count").collect()]
    assert all(s == 7 for s in sizes[:-1]) and 0 < sizes[-1] <= 7


def test_one_page_of_a_numbered_report(spark, sf001):
    from tessera.session import new_run_dir
    path = new_run_dir(spark, "test_pages")
    pages = P.report_pages(spark, sf001, page_size=7, pages_dir=path).where("page = 3").collect()
    third = P.report_page(spark, path, 3, page_size=7)
    assert sorted(third.collect()) == sorted(pages) and len(pages) == 7
    assert "PushedFilters: [IsNotNull(row_no), GreaterThanOrEqual(row_no,15), LessThanOrEqual(row_no,21)]" in third._jdf.queryExecution().toString()
