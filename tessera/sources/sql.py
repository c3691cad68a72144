"""Parameterised SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table


def register_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    """Expose each Parquet table as a temporary view of the same name."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, query: str, params: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL with named ``:param`` markers bound as literals
    (never spliced into the text), planned by Catalyst like any DataFrame."""
    return spark.sql(query, args=params or {})
