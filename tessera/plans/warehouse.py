"""Star-schema SQL jobs and wide-column cell scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.sql import register_tables, run_sql
from tessera.sources.tables import read_table

STAR_TABLES = ["lineitem", "orders", "customer", "part", "supplier", "nation", "region"]

# Revenue, orders and line counts per nation and order year within one region,
# for lines shipped on or after a date.
REGION_REVENUE_SQL = """
SELECT n.n_name AS nation, YEAR(o.o_orderdate) AS order_year,
       COUNT(DISTINCT o.o_orderkey) AS orders, COUNT(*) AS lines,
       SUM(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE r.r_name = :region AND l.l_shipdate >= :shipped_from
GROUP BY n.n_name, YEAR(o.o_orderdate)
"""

# A date parameter compares with the wall-clock ship date without any zone.
DEFAULT_PARAMS = {"region": "ASIA", "shipped_from": dt.date(1997, 1, 1)}


def sql_query(spark: SparkSession, tables_dir: str, query: str = REGION_REVENUE_SQL,
              params: dict | None = None) -> DataFrame:
    """Run parameterised SQL over the star-schema tables registered as views."""
    register_tables(spark, tables_dir, STAR_TABLES)
    return run_sql(spark, query, DEFAULT_PARAMS if params is None else params)


SQL_QUERY_SQL = (REGION_REVENUE_SQL.replace(":region", "'ASIA'")
                 .replace(":shipped_from", "TIMESTAMP '1997-01-01 00:00:00'"))


def to_cells(df: DataFrame, row_key: str) -> DataFrame:
    """Store rows as wide-column cells ``(row_key, column, value)``, values as text;
    NULL values are not stored (a missing cell is NULL)."""
    others = [c for c in df.columns if c != row_key]
    stacked = df.select(F.col(row_key).cast("string").alias("row_key"),
                        F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                                     F.col(c).cast("string").alias("value"))
                                            for c in others])).alias("cell"))
    return stacked.select("row_key", "cell.column", "cell.value").where(F.col("value").isNotNull())


def scan_cells(cells: DataFrame, prefix: str | None = None,
               keys: list[str] | None = None) -> DataFrame:
    """Rows by key prefix or key list, each as a map from column to value.
    A prefix becomes a pushed-down ``StringStartsWith`` filter on the cell table."""
    sel = cells
    if prefix is not None:
        sel = sel.where(F.col("row_key").startswith(prefix))
    if keys is not None:
        sel = sel.where(F.col("row_key").isin(keys))
    return sel.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("cells"))


def cell_scan(spark: SparkSession, tables_dir: str, prefix: str | None = "1",
              keys: list[str] | None = None) -> DataFrame:
    """Customer rows stored as cells, read back by key prefix (``1`` by default)."""
    return scan_cells(to_cells(read_table(spark, tables_dir, "customer"), "c_custkey"),
                      prefix, keys)


CELL_SCAN_SQL = """
WITH cells AS (
  SELECT CAST(c_custkey AS VARCHAR) AS row_key, k AS "column", v AS value
  FROM (SELECT c_custkey, unnest(['c_name', 'c_nationkey', 'c_acctbal', 'c_mktsegment']) AS k,
               unnest([c_name, CAST(c_nationkey AS VARCHAR), CAST(c_acctbal AS VARCHAR),
                       c_mktsegment]) AS v FROM customer)
  WHERE v IS NOT NULL)
SELECT row_key, map_from_entries(list({'k': "column", 'v': value})) AS cells
FROM cells WHERE starts_with(row_key, '1') GROUP BY row_key
"""
