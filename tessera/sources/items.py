"""Rows to key-value items (all attributes as text) and batched item writes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def rows_to_items(df: DataFrame, key: str, name: str = "item") -> DataFrame:
    """``(key, item)`` where ``item`` maps every other column name to its value
    cast to text; a NULL stays a NULL map value, its key present."""
    pairs = []
    for c in df.columns:
        if c != key:
            pairs += [F.lit(c), F.col(c).cast("string")]
    return df.select(F.col(key), F.create_map(*pairs).alias(name))


def parquet_to_items(spark, paths: list[str], key: str) -> DataFrame:
    """Read a list of Parquet files and turn each row into a keyed item of strings."""
    return rows_to_items(spark.read.parquet(*paths), key)


def write_items(items: DataFrame, path: str, batch_rows: int = 25) -> None:
    """Write items as JSON Lines, one line for each request of at most ``batch_rows`` items.

    That is the batch size a key-value store accepts.  A task packs its rows in the
    order it reads them into files of its own, which count only once it has ended;
    so a task that runs again sends nothing twice.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pa.array([*range(0, batch.num_rows, batch_rows), batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, batch.to_struct_array())], ["items"])

    requests = items.mapInArrow(pack, StructType([StructField("items", ArrayType(items.schema))])).where(F.size("items") > 0)
    requests.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_items(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Items of all requests that ``write_items`` wrote."""
    requests = spark.read.schema(StructType([StructField("items", ArrayType(schema))])).json(path)
    return requests.select(F.inline("items"))
