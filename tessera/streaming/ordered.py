"""Streams whose result depends on the order of events, on Spark's watermark.

Events wait in windows of their key until the watermark says that nothing older
can arrive, and are then handed on once, with what was kept of the key's earlier
events.  Ticks, rows without a key in a folder of their own, are read as part of
the stream: one after the last event moves the watermark on, so ``end`` brings out
what is still held back.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import filters, telemetry
from tessera.plans import messages as Q
from tessera.plans.bus import SPEED_LIMIT_KMH
from tessera.streaming.jobs import BUS_SCHEMA, QUEUE_SCHEMA, _read_or_none, _run, _write_batch, read_stream

EVENT_SCHEMA = "key string, micros bigint, event_time timestamp, row string"
MICROS = 1_000_000


class OrderedStream:
    """A stream of events ``(key, micros, event_time, row)`` handed on per key in event-time order.

    Events are due once the watermark has passed the end of their window of
    ``window`` seconds.  Progress, waiting events and watermark live in the query's
    checkpoint, and what is kept of each key in a table for each batch; ``sink``
    gets every output row once.
    """

    def __init__(self, spark: SparkSession, out_dir: str, lateness: dt.timedelta, window: int = 60):
        self.spark, self.sink, self.kept, self.ticks = spark, f"{out_dir}/result", f"{out_dir}/kept", f"{out_dir}/ticks"
        self.lateness, self.window = lateness, window
        self._tick(0)

    def _tick(self, micros: int) -> None:
        """Add a row without a key at a time; the first one makes the folder."""
        row = self.spark.range(1).select(
            F.lit(None).cast("string").alias("key"), F.lit(micros).cast("bigint").alias("micros"),
            F.timestamp_micros(F.lit(micros).cast("bigint")).alias("event_time"), F.lit(None).cast("string").alias("row"))
        row.write.parquet(f"{self.ticks}/tick={uuid.uuid4().hex}")

    def _kept_before(self, spark: SparkSession, number: int) -> DataFrame:
        """What the last batch before ``number`` kept of each key."""
        tables = _read_or_none(spark, self.kept)
        last = tables.where(F.col("batch_id") < number).agg(F.max("batch_id")).first()[0] if tables else None
        if last is None:
            return spark.range(0).selectExpr("'' AS key", "id AS micros", "'' AS row")
        return tables.where(F.col("batch_id") == last).drop("batch_id")

    def process(self, events: DataFrame, advance: Callable[[DataFrame, DataFrame], DataFrame],
                keep: Callable[[DataFrame], DataFrame], sink: Callable[[DataFrame], DataFrame], checkpoint: str) -> None:
        """Read all events there are, and write what follows from those that have become final.

        ``advance`` gets these events and what was kept of earlier ones, both as
        ``(key, micros, row)``; from its result ``keep`` makes what is kept of every
        key, and ``sink`` the output rows.
        """
        ticks = (self.spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.ticks))
        stream = events.unionByName(ticks).withWatermark("event_time", f"{int(self.lateness.total_seconds())} seconds")
        final = (stream.groupBy("key", F.window("event_time", f"{self.window} seconds"))
                 .agg(F.collect_set(F.struct("micros", "row")).alias("events")))

        def write(batch: DataFrame, number: int) -> None:
            due = batch.where("key IS NOT NULL").select("key", F.inline("events"))
            found = advance(due, self._kept_before(batch.sparkSession, number)).persist()
            try:
                _write_batch(keep(found), self.kept, number)
                _write_batch(sink(found), self.sink, number)
            finally:
                found.unpersist()

        _run(final, write, checkpoint)

    def end(self, latest: int | None) -> None:
        """No event up to ``latest`` (microseconds) comes any more; the next run brings out all of them."""
        if latest is not None:
            self._tick(latest + int(self.lateness.total_seconds() + self.window + 1) * MICROS)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.sink).drop("batch_id")


def wall_clock_micros(column: str) -> Column:
    """Microseconds of a wall-clock time, whatever the session's zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})")


class SpeedExcessStream(OrderedStream):
    """Speed-excess windows over vehicle reports that arrive up to ``lateness`` late.

    A vehicle's reports are handed on window by window, led by the last report
    before them, so each window is computed once and by the batch operators.
    """

    REPORT = "vehicle_id bigint, t bigint, latitude double, longitude double"

    def __init__(self, spark: SparkSession, out_dir: str, limit_kmh: float = SPEED_LIMIT_KMH,
                 lateness: dt.timedelta = dt.timedelta(hours=6), minutes: int = 5):
        super().__init__(spark, out_dir, lateness, window=60 * minutes)
        self.limit, self.minutes = limit_kmh, minutes

    def run(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Read the reports that have arrived and append the windows they close."""
        reports = filters.filter_valid_coordinates(read_stream(self.spark, source, BUS_SCHEMA, max_files_per_trigger))
        reports = reports.where("time_received IS NOT NULL").withColumn("t", wall_clock_micros("time_received"))
        events = reports.select(F.col("vehicle_id").cast("string").alias("key"), F.col("t").alias("micros"),
                                F.timestamp_micros("t").alias("event_time"),
                                F.to_json(F.struct("vehicle_id", "t", "latitude", "longitude")).alias("row"))

        def latest(reports: DataFrame) -> DataFrame:
            r = F.from_json("row", self.REPORT)
            last = F.max_by(F.struct("micros", "row"), F.struct(r["t"], r["latitude"], r["longitude"]))
            return reports.groupBy("key").agg(last.alias("last")).select("key", "last.*")

        def windows(batch: DataFrame) -> DataFrame:
            since = F.expr("timestampadd(MICROSECOND, r.t, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
            chain = (batch.select(F.from_json("row", self.REPORT).alias("r"))
                     .select("r.vehicle_id", since.alias("time_received"), "r.latitude", "r.longitude"))
            return telemetry.speed_excess_windows(telemetry.vehicle_steps(chain), self.limit, self.minutes)

        self.process(events, DataFrame.unionByName, latest, windows, checkpoint)

    def close(self, source: str, checkpoint: str) -> None:
        """End of input: bring out the windows of all reports in ``source``."""
        reports = filters.filter_valid_coordinates(self.spark.read.schema(BUS_SCHEMA).parquet(source))
        self.end(reports.agg(F.max(wall_clock_micros("time_received"))).first()[0])
        self.run(source, checkpoint)


class LeasedCacheStream(OrderedStream):
    """Answers to cache lookups, with leases that start when a key is created.

    The state of a key is its value, its creation time and the ids of recent
    messages, so a message that is delivered again changes nothing.
    """

    def __init__(self, spark: SparkSession, out_dir: str, lateness: dt.timedelta, lease_seconds: int = Q.LEASE_SECONDS):
        super().__init__(spark, out_dir, lateness)
        self.lease = lease_seconds * MICROS

    def run(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Read the operations that have arrived and answer the lookups whose order is final."""
        ops = Q.cache_ops(read_stream(self.spark, source, QUEUE_SCHEMA, max_files_per_trigger))
        events = ops.select("key", F.unix_micros("published_at").alias("micros"), F.col("published_at").alias("event_time"),
                            F.to_json(F.struct("msg_id", "op", "key", "value")).alias("row"))
        lease, memory = self.lease, 2 * int(self.lateness.total_seconds() * MICROS)

        def fold(state: str | None, ready: list[tuple[int, str]]) -> tuple[str, list[str]]:
            created, value, seen = json.loads(state) if state else (None, None, {})
            answers = []
            for t, op in sorted(((t, json.loads(r)) for t, r in ready), key=lambda x: (x[0], x[1]["msg_id"])):
                if str(op["msg_id"]) in seen:
                    continue
                seen[str(op["msg_id"])] = t
                live = created is not None and t < created + lease
                if op["op"] == "insert":
                    created, value = created if live else t, op["value"]
                elif op["op"] == "delete":
                    created = value = None
                else:
                    answers.append(json.dumps({"msg_id": op["msg_id"], "key": op["key"], "found": live,
                                               "value": value if live else None}))
            seen = {m: t for m, t in seen.items() if t >= ready[-1][0] - memory}
            return json.dumps((created, value, seen)), answers

        def answer(key: tuple, due: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
            state, answers = kept["row"].iloc[0] if len(kept) else None, []
            if len(due):
                state, answers = fold(state, sorted(zip(due["micros"].tolist(), due["row"])))
            return pd.DataFrame({"key": [key[0]], "row": [state], "answers": [answers]})

        def advance(due: DataFrame, kept: DataFrame) -> DataFrame:
            return due.groupBy("key").cogroup(kept.groupBy("key")).applyInPandas(answer, "key string, row string, answers array<string>")

        self.process(events, advance, lambda found: found.select("key", F.lit(None).cast("bigint").alias("micros"), "row"),
                     lambda found: found.select(F.explode("answers").alias("a")).select(F.from_json("a", Q.LOOKUP_SCHEMA).alias("r")).select("r.*"),
                     checkpoint)

    def close(self, source: str, checkpoint: str) -> None:
        """End of input: answer all lookups in ``source``."""
        ops = Q.cache_ops(self.spark.read.schema(QUEUE_SCHEMA).parquet(source))
        self.end(ops.agg(F.unix_micros(F.max("published_at"))).first()[0])
        self.run(source, checkpoint)
