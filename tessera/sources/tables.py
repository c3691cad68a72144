"""Named Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps column pruning and predicate pushdown available to every
    plan built on top of the returned DataFrame.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def table_stream_path(tables_dir: str, name: str) -> str:
    """Path for ``readStream`` over table ``name``.

    The streaming file source needs a directory or a glob, so the table path
    is given as a one-match glob: it matches a single ``<name>.parquet`` file
    as well as a folder of that name.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parq[u]et"
