"""Checks of comma-separated id files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import quality
from tessera.sources.tables import read_table


def id_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of all id files; those of a file delivered again count once."""
    return read_table(spark, tables_dir, "id_files").dropDuplicates(["file_name", "line_no"])


def id_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not exactly one lower-case UUID."""
    return quality.find_invalid_ids(id_lines(spark, tables_dir)).select("file_name", "line_no", "line")


def id_file_first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each file starts with a single UUID, another value, or not a single column."""
    return quality.check_id_files(id_lines(spark, tables_dir)).select("file_name", "result")


ID_FILE_FIRST_ROW_SQL = r"""
WITH f AS (SELECT file_name, arg_min(line, line_no) AS line FROM id_files GROUP BY file_name),
v AS (SELECT file_name, regexp_full_match(line, '([^",]*|"([^"]|"")*")') AND line <> '' AS single,
             CASE WHEN line LIKE '"%"' THEN replace(line[2:-2], '""', '"') ELSE line END AS value FROM f)
SELECT file_name, CASE WHEN NOT single THEN 'multiple columns'
                       WHEN regexp_full_match(value, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'match'
                       ELSE 'no match' END AS result
FROM v
"""
