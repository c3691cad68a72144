"""Jobs over the wide provider report: NULL profiles, exports, lookups, pagination."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import filters, quality
from tessera.operators.ordering import read_pages, store_pages
from tessera.session import new_run_dir
from tessera.sources import sinks
from tessera.sources.tables import read_table

# The 50 report columns, in table order.
REPORT_COLUMNS = [
    "hcp_overview_npi", "hcp_overview_first", "hcp_overview_middle", "hcp_overview_last",
    "hcp_overview_profession", "hcp_overview_taxonomy_code",
    "hcp_overview_taxonomy_description", "hcp_overview_gender",
    "hcp_overview_years_in_practice", "hcp_overview_loc_pl_id", "hcp_overview_phone",
    "hcp_overview_address1", "hcp_overview_address2", "hcp_overview_city",
    "hcp_overview_state", "hcp_overview_zip5", "hcp_overview_county",
    "hcp_overview_division", "hcp_overview_region", "hcp_overview_cbsa_code",
    "hcp_overview_cbsa_description", "hcp_overview_latitude", "hcp_overview_longitude",
    "hcp_overview_geo_precision", "hcp_overview_status", "hcp_overview_status_date",
    "hcp_overview_last_updated_date", "hcp_pl_id", "hcp_identifiers_id_type_code",
    "hcp_identifiers_id_type_description", "hcp_identifiers_id_value",
    "hcp_identifiers_id_issuing_state", "hcp_identifiers_id_issuing_auth_license_type",
    "hcp_identifiers_id_status", "hcp_identifiers_id_issue_date",
    "hcp_identifiers_id_expiration_date", "hcp_identifiers_last_updated_date",
    "hcp_languages_language_code", "hcp_languages_language_description",
    "hcp_languages_last_updated_date", "hcp_online_presence_url_type_code",
    "hcp_online_presence_url_type_description", "hcp_online_presence_url",
    "hcp_online_presence_last_updated_date", "hcp_email_email_type_code",
    "hcp_email_email_type_description", "hcp_email_email", "hcp_email_is_preferred",
    "hcp_email_status", "hcp_email_status_date",
]

PAGE_SIZE = 200


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "provider_report").select(*REPORT_COLUMNS)


def report_null_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many report rows have 0, 1, 2, ... NULL fields (NaN and '' are values)."""
    return quality.null_count_histogram(_report(spark, tables_dir))


def report_nulls_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every report column that has at least one NULL."""
    return quality.null_count_by_column(_report(spark, tables_dir))


def report_nulls_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row with its number of NULL fields appended."""
    return quality.null_count_by_row(_report(spark, tables_dir))


def report_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, non-NULL e-mails and distinct providers of the report, in one scan."""
    df = read_table(spark, tables_dir, "provider_report")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("hcp_email_email").alias("email_count"),
        F.count_distinct("hcp_overview_npi").alias("distinct_npi"),
    )


def report_distinct(spark: SparkSession, tables_dir: str,
                    limit: int | None = None) -> DataFrame:
    """Distinct rows of the 50-column projection; with ``limit``, the first
    ``limit`` rows in ascending column order (NULLs first)."""
    distinct = _report(spark, tables_dir).distinct()
    if limit is None:
        return distinct
    return distinct.orderBy(*[F.col(c).asc_nulls_first() for c in REPORT_COLUMNS]).limit(limit)


def report_export_csv(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Export the report as a UTF-8 CSV folder with header (a new folder per
    export) and return the folder read back with the table's schema."""
    df = _report(spark, tables_dir)
    path = out_dir or new_run_dir(spark, "report_export_csv")
    sinks.export_csv(df, path)
    return sinks.read_exported_csv(spark, path, df.schema)


def report_export_json(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Export the report as JSON Lines keeping NULL fields, and read it back."""
    df = _report(spark, tables_dir)
    path = out_dir or new_run_dir(spark, "report_export_json")
    sinks.export_json(df, path)
    return sinks.read_exported_json(spark, path, df.schema)


PAGE_COLUMNS = ["hcp_overview_npi", "hcp_pl_id", "hcp_identifiers_id_value", "hcp_email_email"]


def report_pages(spark: SparkSession, tables_dir: str, page_size: int = PAGE_SIZE, page: int | None = None,
                 pages_dir: str | None = None) -> DataFrame:
    """Number the report under a total order and cut it into pages of ``page_size``.

    The numbered rows are written to ``pages_dir`` (a fresh folder by default),
    from which :func:`report_page` reads single pages later.
    """
    path = pages_dir or new_run_dir(spark, "report_pages")
    store_pages(_report(spark, tables_dir), [F.col(c).asc_nulls_first() for c in REPORT_COLUMNS], path, PAGE_COLUMNS)
    return report_page(spark, path, page, page_size)


def report_page(spark: SparkSession, pages_dir: str, page: int | None, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of a report that was numbered before, or all of them."""
    return read_pages(spark, pages_dir, page_size, page).select("page", "row_no", *PAGE_COLUMNS)


def provider_location_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(provider, practice location) pairs found in more than one report row."""
    df = read_table(spark, tables_dir, "provider_report")
    return (df.groupBy("hcp_overview_npi", "hcp_pl_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def provider_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per provider from all its report rows, with sorted lists of what is known about it.

    The name comes from the row updated last; of those updated together, from the
    first by last and first name.  Sets are built before the shuffle, so repeated
    rows cost nothing beyond it.
    """
    def known(value: str) -> Column:
        return F.sort_array(F.collect_set(value))

    age = F.coalesce(-F.unix_date("hcp_overview_last_updated_date"), F.lit(2**31 - 1))
    name = F.min(F.struct(age, F.col("hcp_overview_last").alias("last"), F.col("hcp_overview_first").alias("first")))
    identifier = F.when(F.col("hcp_identifiers_id_value").isNotNull(), F.struct(
        F.col("hcp_identifiers_id_type_code").alias("id_type_code"), F.col("hcp_identifiers_id_value").alias("id_value")))
    return (_report(spark, tables_dir).withColumn("identifier", identifier).groupBy("hcp_overview_npi")
            .agg(name.alias("name"), known("identifier").alias("identifiers"), known("hcp_languages_language_code").alias("languages"),
                 known("hcp_email_email").alias("emails"), known("hcp_online_presence_url").alias("urls"), known("hcp_pl_id").alias("locations"))
            .select("hcp_overview_npi", F.col("name.first").alias("first_name"), F.col("name.last").alias("last_name"),
                    "identifiers", "languages", "emails", "urls", "locations"))


def provider_lookup(spark: SparkSession, tables_dir: str, state: str | None = "NY",
                    gender: str | None = "F", years_in_practice: int | None = 0) -> DataFrame:
    """Report rows equal to every supplied criterion; ``None`` skips a criterion."""
    df = read_table(spark, tables_dir, "provider_report")
    return (filters.filter_equals(df, hcp_overview_state=state, hcp_overview_gender=gender,
                                  hcp_overview_years_in_practice=years_in_practice)
            .select("hcp_overview_npi", "hcp_overview_last", "hcp_overview_state",
                    "hcp_overview_gender", "hcp_overview_years_in_practice"))


def provider_name_search(spark: SparkSession, tables_dir: str,
                         pattern: str = "%an%") -> DataFrame:
    """Distinct (provider, last name) pairs flagged by a case-insensitive LIKE."""
    df = (read_table(spark, tables_dir, "provider_report")
          .select("hcp_overview_npi", "hcp_overview_last")
          .where(F.col("hcp_overview_last").isNotNull())
          .distinct())
    return filters.flag_like(df, "hcp_overview_last", pattern, "matched")


def provider_filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where (years < 5 AND state <> 'CA') OR gender = 'U' is true."""
    df = read_table(spark, tables_dir, "provider_report")
    cond = (((F.col("hcp_overview_years_in_practice") < 5)
             & (F.col("hcp_overview_state") != "CA"))
            | (F.col("hcp_overview_gender") == "U"))
    return (filters.filter_compare(df, cond)
            .select("hcp_overview_npi", "hcp_overview_years_in_practice",
                    "hcp_overview_state", "hcp_overview_gender"))


def provider_latest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently updated report row per provider under an explicit total order.

    Written as a ``min_by`` aggregate rather than a window so the work is a
    partial-plus-final hash aggregate: a provider with a huge number of rows
    is reduced map-side and never sorted in one task.
    """
    df = read_table(spark, tables_dir, "provider_report")
    days = F.datediff(F.col("hcp_overview_last_updated_date"), F.lit(dt.date(1970, 1, 1)))
    order_key = F.struct(
        F.coalesce(-days, F.lit(2 ** 31 - 1)).alias("newest_first"),
        F.col("hcp_identifiers_id_value"), F.col("hcp_email_email"),
        F.col("hcp_languages_language_code"))
    picked = F.struct("hcp_overview_last_updated_date", "hcp_identifiers_id_value",
                      "hcp_email_email", "hcp_languages_language_code")
    return (df.groupBy("hcp_overview_npi")
            .agg(F.min_by(picked, order_key).alias("r"))
            .select("hcp_overview_npi", "r.*"))


def provider_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``first || ' ' || last`` per provider; NULL when either part is NULL."""
    df = read_table(spark, tables_dir, "provider_report")
    names = df.groupBy("hcp_overview_npi").agg(
        F.min("hcp_overview_first").alias("first"), F.min("hcp_overview_last").alias("last"))
    return names.select("hcp_overview_npi",
                        F.concat(F.col("first"), F.lit(" "), F.col("last")).alias("full_name"))


def stale_email_status(spark: SparkSession, tables_dir: str,
                       as_of: dt.date = dt.date(2026, 4, 1), min_days: int = 45,
                       status: str = "Unverified") -> DataFrame:
    """E-mails in ``status`` for at least ``min_days`` whole days as of ``as_of``."""
    df = read_table(spark, tables_dir, "provider_report")
    aged = filters.filter_by_age(
        df.where(F.col("hcp_email_email").isNotNull()),
        "hcp_email_status_date", as_of, min_days, status_col="hcp_email_status",
        status=status, age_col="age_days")
    return (aged.groupBy("hcp_overview_npi", "hcp_email_email")
            .agg(F.max("age_days").cast("int").alias("age_days")))


# DuckDB SQL stating what each job returns, used by the tests.
_NULL_SUM = " + ".join(f"(CAST({c} IS NULL AS INTEGER))" for c in REPORT_COLUMNS)

REPORT_NULL_HISTOGRAM_SQL = f"""
SELECT CAST({_NULL_SUM} AS INTEGER) AS null_count, COUNT(*) AS rows
FROM provider_report GROUP BY 1
"""

REPORT_NULLS_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS null_count FROM provider_report "
    f"HAVING COUNT(*) - COUNT({c}) > 0" for c in REPORT_COLUMNS)

REPORT_NULLS_BY_ROW_SQL = f"""
SELECT {', '.join(REPORT_COLUMNS)}, CAST({_NULL_SUM} AS INTEGER) AS null_count
FROM provider_report
"""

REPORT_ROW_COUNT_SQL = """
SELECT COUNT(*) AS row_count, COUNT(hcp_email_email) AS email_count,
       COUNT(DISTINCT hcp_overview_npi) AS distinct_npi
FROM provider_report
"""

REPORT_DISTINCT_SQL = f"SELECT DISTINCT {', '.join(REPORT_COLUMNS)} FROM provider_report"

REPORT_EXPORT_SQL = f"SELECT {', '.join(REPORT_COLUMNS)} FROM provider_report"

REPORT_PAGES_SQL = f"""
SELECT (row_no - 1) // {PAGE_SIZE} + 1 AS page, row_no, hcp_overview_npi, hcp_pl_id,
       hcp_identifiers_id_value, hcp_email_email
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY
        {', '.join(c + ' ASC NULLS FIRST' for c in REPORT_COLUMNS)}) AS row_no
      FROM provider_report)
"""

PROVIDER_LOCATION_DUPLICATES_SQL = """
SELECT hcp_overview_npi, hcp_pl_id, COUNT(*) AS rows FROM provider_report
GROUP BY hcp_overview_npi, hcp_pl_id HAVING COUNT(*) > 1
"""

PROVIDER_LOOKUP_SQL = """
SELECT hcp_overview_npi, hcp_overview_last, hcp_overview_state, hcp_overview_gender,
       hcp_overview_years_in_practice
FROM provider_report
WHERE hcp_overview_state = 'NY' AND hcp_overview_gender = 'F'
  AND hcp_overview_years_in_practice = 0
"""

PROVIDER_NAME_SEARCH_SQL = """
SELECT DISTINCT hcp_overview_npi, hcp_overview_last, hcp_overview_last ILIKE '%an%' AS matched
FROM provider_report WHERE hcp_overview_last IS NOT NULL
"""

PROVIDER_FILTER_COMPARE_SQL = """
SELECT hcp_overview_npi, hcp_overview_years_in_practice, hcp_overview_state, hcp_overview_gender
FROM provider_report
WHERE (hcp_overview_years_in_practice < 5 AND hcp_overview_state <> 'CA')
   OR hcp_overview_gender = 'U'
"""

PROVIDER_LATEST_ROW_SQL = """
SELECT hcp_overview_npi, hcp_overview_last_updated_date, hcp_identifiers_id_value,
       hcp_email_email, hcp_languages_language_code
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY hcp_overview_npi ORDER BY
        hcp_overview_last_updated_date DESC NULLS LAST,
        hcp_identifiers_id_value ASC NULLS FIRST, hcp_email_email ASC NULLS FIRST,
        hcp_languages_language_code ASC NULLS FIRST) AS rn
      FROM provider_report)
WHERE rn = 1
"""

PROVIDER_FULL_NAMES_SQL = """
SELECT hcp_overview_npi, MIN(hcp_overview_first) || ' ' || MIN(hcp_overview_last) AS full_name
FROM provider_report GROUP BY hcp_overview_npi
"""

STALE_EMAIL_STATUS_SQL = """
SELECT hcp_overview_npi, hcp_email_email,
       CAST(MAX(DATE '2026-04-01' - hcp_email_status_date) AS INTEGER) AS age_days
FROM provider_report
WHERE hcp_email_status = 'Unverified' AND hcp_email_email IS NOT NULL
  AND hcp_email_status_date IS NOT NULL
  AND DATE '2026-04-01' - hcp_email_status_date >= 45
GROUP BY hcp_overview_npi, hcp_email_email
"""


def _known_sql(column: str, name: str) -> str:
    return f"coalesce(list_sort(list_distinct(list({column}))), []) AS {name}"


PROVIDER_PROFILES_SQL = f"""
WITH names AS (
  SELECT hcp_overview_npi, hcp_overview_first AS first_name, hcp_overview_last AS last_name FROM provider_report
  QUALIFY row_number() OVER (PARTITION BY hcp_overview_npi ORDER BY hcp_overview_last_updated_date DESC NULLS LAST,
                             hcp_overview_last NULLS FIRST, hcp_overview_first NULLS FIRST) = 1),
ids AS (
  SELECT hcp_overview_npi, list({{'id_type_code': t, 'id_value': v}} ORDER BY t NULLS FIRST, v) AS identifiers
  FROM (SELECT DISTINCT hcp_overview_npi, hcp_identifiers_id_type_code AS t, hcp_identifiers_id_value AS v
        FROM provider_report WHERE hcp_identifiers_id_value IS NOT NULL) GROUP BY 1),
lists AS (
  SELECT hcp_overview_npi, {_known_sql("hcp_languages_language_code", "languages")}, {_known_sql("hcp_email_email", "emails")},
         {_known_sql("hcp_online_presence_url", "urls")}, {_known_sql("hcp_pl_id", "locations")}
  FROM provider_report GROUP BY 1)
SELECT hcp_overview_npi, first_name, last_name, coalesce(identifiers, []) AS identifiers, languages, emails, urls, locations
FROM names JOIN lists USING (hcp_overview_npi) LEFT JOIN ids USING (hcp_overview_npi)
"""
