"""Delimited files: plain reads with a schema, per-file feeds with line numbers, JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUS_REPORT_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("latitude", "double"), ("longitude", "double"), ("time_received", "timestamp_ntz"),
        ("vehicle_id", "long"), ("distance_along_trip", "double"),
        ("inferred_direction_id", "integer"), ("inferred_phase", "string"),
        ("inferred_route_id", "string"), ("inferred_trip_id", "string"),
        ("next_scheduled_stop_distance", "double"), ("next_scheduled_stop_id", "string")]]})


def read_delimited(spark: SparkSession, path: str, sep: str = ",", null_value: str | None = None,
                   schema: StructType | None = None, header: bool = True) -> DataFrame:
    """Delimited text with a header; the given schema, or inferred types when none.

    Inference costs an extra pass over the data, so production jobs pass a schema.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_feed(spark: SparkSession, folder: str, columns: list[str], sep: str = "\t",
              encoding: str = "ISO-8859-1", header: bool = True) -> DataFrame:
    """Every file of a folder as ``(file_name, line_no, <columns>...)``, all strings.

    Fields are taken by position; a field can be in double quotes, which don't
    belong to it and may enclose separators and line breaks.  Short lines leave
    trailing fields NULL, and so is an empty field.  ``line_no`` counts a file's
    records from 1 without the header.  Quoted line breaks keep files from being
    split, so a file is read by one task, record by record, and its records are
    numbered in the order of reading.
    """
    raw = (spark.read.schema(", ".join(f"`{c}` string" for c in columns))
           .options(sep=sep, encoding=encoding, header=header, multiLine=True, quote='"', escape='"',
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder))
    read = raw.select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("_read"), *columns)
    number = F.row_number().over(Window.partitionBy("file_name").orderBy("_read")).cast("long")
    return read.withColumn("line_no", number).select("file_name", "line_no", *columns)


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Result of a query run in a remote database, read in parallel ranges of
    ``partition_column`` when bounds are given (one connection per range)."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) q"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()
