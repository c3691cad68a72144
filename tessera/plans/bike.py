"""Bike-share trip jobs: popular routes, total ride hours and purging impossible trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import aggregates, load
from tessera.operators.ordering import with_previous
from tessera.session import new_run_dir
from tessera.sources import sinks
from tessera.sources.tables import read_table


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bike_trips")


def popular_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (start, end) station pairs over distinct trips."""
    df = trips(spark, tables_dir).distinct().where(F.col("end_station_id").isNotNull())
    return aggregates.popular_pairs(df, "start_station_id", "start_station_name",
                                    "end_station_id", "end_station_name", k)


def bike_total_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct trips and their summed duration in hours."""
    df = trips(spark, tables_dir).distinct()
    return aggregates.map_sum(df, F.col("tripduration") / 3600.0, "total_hours",
                              count_name="trips").select("trips", "total_hours")


def bike_trips_purge_invalid(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write a new trips table without the trips that stop before they start (NULL stays)."""
    kept = load.delete_where(trips(spark, tables_dir), F.col("stoptime") < F.col("starttime"))
    return sinks.stored(kept, out or new_run_dir(spark, "bike_trips"))


def bike_station_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes that each station lost and gained a day, by trips and by staff who moved them.

    A bike was moved if its next trip starts at another station than its last one
    ended; that counts for the day of the next trip.  Trips without an end station
    tell nothing about moves.
    """
    order = ["starttime", "stoptime", "start_station_id", "end_station_id"]
    rides = with_previous(trips(spark, tables_dir).distinct().select("bikeid", *order), ["bikeid"], F.to_date("starttime"), order)
    left, came = F.to_date("starttime"), F.to_date("stoptime")
    before, start = F.col("previous.end_station_id"), F.col("start_station_id")
    moved = before != start

    def event(station: Column, day: Column, kind: str, counts: Column) -> Column:
        return F.when(counts, F.struct(station.alias("station_id"), day.alias("day"), F.lit(kind).alias("kind")))

    events = F.array_compact(F.array(
        event(start, left, "departures", F.lit(True)),
        event(F.col("end_station_id"), came, "arrivals", F.col("end_station_id").isNotNull() & came.isNotNull()),
        event(start, left, "moved_in", moved), event(before, left, "moved_out", moved)))
    kinds = ["departures", "arrivals", "moved_in", "moved_out"]
    days = rides.select(F.inline(events)).groupBy("station_id", "day").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    return days.withColumn("gained", F.expr("arrivals + moved_in - departures - moved_out"))


POPULAR_ROUTES_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE end_station_id IS NOT NULL),
g AS (SELECT start_station_id, MIN(start_station_name) AS start_station_name,
             end_station_id, MIN(end_station_name) AS end_station_name, COUNT(*) AS trips
      FROM t GROUP BY start_station_id, end_station_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER)
         AS rank, start_station_id, start_station_name, end_station_id, end_station_name, trips
FROM g ORDER BY trips DESC, start_station_id, end_station_id LIMIT 10
"""

BIKE_TOTAL_HOURS_SQL = """
SELECT COUNT(*) AS trips, SUM(tripduration / 3600.0) AS total_hours
FROM (SELECT DISTINCT * FROM bike_trips)
"""

BIKE_TRIPS_PURGE_INVALID_SQL = """
SELECT * FROM bike_trips WHERE NOT COALESCE(stoptime < starttime, false)
"""

BIKE_STATION_BALANCE_SQL = """
WITH rides AS (
  SELECT *, LAG(end_station_id) OVER (PARTITION BY bikeid ORDER BY starttime NULLS FIRST, stoptime NULLS FIRST,
    start_station_id NULLS FIRST, end_station_id NULLS FIRST) AS before FROM (SELECT DISTINCT * FROM bike_trips)),
events AS (
  SELECT start_station_id AS station_id, starttime::DATE AS day, 1 AS d, 0 AS a, 0 AS i, 0 AS o FROM rides
  UNION ALL SELECT end_station_id, stoptime::DATE, 0, 1, 0, 0 FROM rides WHERE end_station_id IS NOT NULL AND stoptime IS NOT NULL
  UNION ALL SELECT start_station_id, starttime::DATE, 0, 0, 1, 0 FROM rides WHERE before <> start_station_id
  UNION ALL SELECT before, starttime::DATE, 0, 0, 0, 1 FROM rides WHERE before <> start_station_id)
SELECT station_id, day, SUM(d)::BIGINT AS departures, SUM(a)::BIGINT AS arrivals, SUM(i)::BIGINT AS moved_in,
       SUM(o)::BIGINT AS moved_out, SUM(a + i - d - o)::BIGINT AS gained
FROM events GROUP BY ALL
"""
