"""Streams equal their batch definitions across several micro-batches and a restart."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from tessera.plans import bus as B
from tessera.streaming import ordered
from tests.helpers import spark_rows


def split_table(src: str, dest: str, parts: int, first: int | None = None) -> None:
    """Write the table as ``parts`` files in row (arrival) order, oldest first."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    stop = parts if first is None else first
    for i in range(stop):
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def same(a, b):
    from collections import Counter
    return Counter(spark_rows(a)[1]) == Counter(spark_rows(b)[1])


def run_in_steps(job, src, tmp_path, parts, stops):
    """Feed the table in files, with a new job object after each stop, then close."""
    feed, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    for first in (*stops, None):
        split_table(src, feed, parts, first=first)
        job().run(feed, ck, max_files_per_trigger=1)
    job().close(feed, ck)
    return job().result()


def test_speed_excess_stream_equals_batch_after_restarts(spark, sf001, tmp_path):
    got = run_in_steps(lambda: ordered.SpeedExcessStream(spark, str(tmp_path / "out")),
                       f"{sf001}/bus_reports.parquet", tmp_path, 4, (1, 2))
    assert got.count() == got.select("vehicle_id", "window_start").distinct().count()
    assert same(got, B.bus_speed_excesses(spark, sf001))


def write_files(spark, feed, schema, *files):
    """One file of rows for each micro-batch, after those that are there."""
    for rows in files:
        n = len(os.listdir(feed)) if os.path.isdir(feed) else 0
        os.makedirs(feed, exist_ok=True)
        frame = spark.createDataFrame(rows, schema).toArrow()
        pq.write_table(frame, os.path.join(feed, f"{n:04d}.parquet"))
        os.utime(os.path.join(feed, f"{n:04d}.parquet"), (1_700_000_000 + n, 1_700_000_000 + n))
