"""Bus fleet telemetry jobs: report loading, steps, distances, speeds, daily
and hourly summaries, speed excesses and latest positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import extract, filters, joins, telemetry
from tessera.operators.ordering import with_previous
from tessera.session import new_run_dir
from tessera.sources import files, sinks
from tessera.sources.tables import read_table

SPEED_LIMIT_KMH = 80.0
REPORT_COLUMNS = ["latitude", "longitude", "time_received", "vehicle_id", "distance_along_trip",
                  "inferred_direction_id", "inferred_phase", "inferred_route_id",
                  "inferred_trip_id", "next_scheduled_stop_distance", "next_scheduled_stop_id"]


def load_reports(raw: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates and add text hour and date buckets."""
    kept = filters.filter_valid_coordinates(raw.select(*REPORT_COLUMNS))
    return extract.time_buckets(kept, "time_received")


def kept_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_valid_coordinates(read_table(spark, tables_dir, "bus_reports"))


def timed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_reports(spark, tables_dir).where(F.col("time_received").isNotNull())


def steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.vehicle_steps(timed_reports(spark, tables_dir))


def bus_report_load(spark: SparkSession, tables_dir: str, reports_table: str | None = None) -> DataFrame:
    """Append valid reports with ``report_hour`` and ``report_date`` to the reports table; return the table."""
    path = reports_table or new_run_dir(spark, "bus_reports")
    sinks.append_table(load_reports(read_table(spark, tables_dir, "bus_reports")), path)
    return spark.read.parquet(path)


def load_report_file(spark: SparkSession, report_file: str, reports_table: str | None = None) -> DataFrame:
    """Like :func:`bus_report_load`, from a tab-separated report file with a header and the text ``null`` as NULL."""
    path = reports_table or new_run_dir(spark, "bus_reports")
    raw = files.read_delimited(spark, report_file, sep="\t", null_value="null", schema=files.BUS_REPORT_SCHEMA)
    sinks.append_table(load_reports(raw), path)
    return spark.read.parquet(path)


def bus_vehicle_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance, elapsed time and speed between consecutive reports of each vehicle."""
    return steps(spark, tables_dir).select(*telemetry.STEP_COLUMNS)


def _written(df: DataFrame, name: str, out: str | None) -> DataFrame:
    """The table ``name``, written to ``out`` or a fresh folder and read again."""
    return sinks.stored(df, out or new_run_dir(df.sparkSession, name))


def bus_distance_traveled(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the table of the distance that each vehicle travelled."""
    return _written(telemetry.vehicle_distance(steps(spark, tables_dir)), "distance_traveled", out)


def bus_average_speed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the table of each vehicle's average speed."""
    return _written(telemetry.vehicle_average_speed(steps(spark, tables_dir)), "average_speed", out)


def bus_day_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write, per day, vehicles reporting, stops visited, distance and average speed."""
    reports = timed_reports(spark, tables_dir).withColumn(
        "report_date", F.to_date("time_received"))
    days = reports.groupBy("report_date").agg(
        F.count_distinct("vehicle_id").alias("vehicles_reporting"),
        F.count_distinct("next_scheduled_stop_id").alias("stops_visited"))
    moved = (steps(spark, tables_dir).withColumn("report_date", F.to_date("time_received"))
             .groupBy("report_date")
             .agg(F.sum("distance_km").alias("_d"), F.sum("elapsed_s").alias("_s")))
    summary = (days.join(moved, "report_date", "left")
               .select("report_date", "vehicles_reporting", "stops_visited",
                       (F.col("_d") / (F.col("_s") / 3600.0)).alias("avg_speed_kmh"),
                       F.coalesce(F.col("_d"), F.lit(0.0)).alias("distance_km")))
    return _written(summary, "day_summary", out)


def bus_speed_excesses(spark: SparkSession, tables_dir: str,
                       limit_kmh: float = SPEED_LIMIT_KMH, out: str | None = None) -> DataFrame:
    """Write, per vehicle and 5-minute window, the steps above ``limit_kmh`` and the top speed."""
    return _written(telemetry.speed_excess_windows(steps(spark, tables_dir), limit_kmh), "speed_excesses", out)


def bus_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid position per vehicle, by report time (arrival order does not matter)."""
    return telemetry.latest_positions(
        timed_reports(spark, tables_dir), "vehicle_id",
        order=["time_received", "latitude", "longitude", "inferred_trip_id"],
        columns=["time_received", "latitude", "longitude", "inferred_route_id",
                 "inferred_trip_id", "next_scheduled_stop_id"])


def bus_stop_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When buses passed each stop of a route, and the seconds since the bus before.

    A bus has passed a stop with its last report that names it before one for another
    stop or route.  Repeated and late reports change nothing.
    """
    heading = read_table(spark, tables_dir, "bus_reports").select(
        F.col("inferred_route_id").alias("route_id"), F.col("next_scheduled_stop_id").alias("stop_id"), "vehicle_id",
        F.col("time_received").alias("passed_at")).dropna().distinct()
    reports = with_previous(heading, ["vehicle_id"], F.date_trunc("hour", "passed_at"), ["passed_at", "route_id", "stop_id"])
    passed = (reports.where("previous.route_id <> route_id OR previous.stop_id <> stop_id")
              .select("previous.route_id", "previous.stop_id", "previous.passed_at", "vehicle_id"))
    ordered = with_previous(passed, ["route_id", "stop_id"], F.to_date("passed_at"), ["passed_at", "vehicle_id"])
    headway = F.expr("timestampdiff(MICROSECOND, previous.passed_at, passed_at)") / 1e6
    return ordered.select("route_id", "stop_id", "passed_at", "vehicle_id", headway.alias("headway_s"))


def bus_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report hour and route: valid reports and distinct vehicles."""
    df = extract.time_buckets(timed_reports(spark, tables_dir), "time_received")
    return df.groupBy("report_hour", "inferred_route_id").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("vehicle_id").alias("vehicles"))


def bus_reports_with_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid report with the period's first/last report time and fleet size."""
    kept = kept_reports(spark, tables_dir)
    context = kept.agg(F.min("time_received").alias("first_seen"),
                       F.max("time_received").alias("last_seen"),
                       F.count_distinct("vehicle_id").alias("fleet_size"))
    rows = kept.select("vehicle_id", "time_received", "latitude", "longitude")
    return joins.decorate_rows(rows, context)


def write_rollups(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the distance, average-speed, day-summary and speed-excess tables."""
    jobs = {"distance_traveled": bus_distance_traveled, "average_speed": bus_average_speed,
            "day_summary": bus_day_summary, "speed_excesses": bus_speed_excesses}
    paths = {}
    for name, job in jobs.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        job(spark, tables_dir, out=paths[name])
    return paths


# DuckDB SQL stating what each job returns, used by the tests.
_KEPT = """
kept AS (SELECT * FROM bus_reports WHERE latitude BETWEEN -90 AND 90
         AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0))
"""

_STEPS = f"""
{_KEPT},
pts AS (SELECT DISTINCT vehicle_id, time_received, latitude, longitude FROM kept
        WHERE time_received IS NOT NULL),
lagged AS (
  SELECT *, LAG(time_received) OVER w AS pt, LAG(latitude) OVER w AS pla,
         LAG(longitude) OVER w AS plo
  FROM pts WINDOW w AS (PARTITION BY vehicle_id ORDER BY time_received, latitude, longitude)),
steps AS (
  SELECT vehicle_id, time_received, pt AS prev_time_received,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(latitude - pla) / 2), 2)
           + cos(radians(pla)) * cos(radians(latitude)) * pow(sin(radians(longitude - plo) / 2), 2)))
           AS distance_km,
         (epoch_us(time_received) - epoch_us(pt)) / 1e6 AS elapsed_s
  FROM lagged WHERE pt IS NOT NULL AND time_received <> pt)
"""

BUS_REPORT_LOAD_SQL = f"""
WITH {_KEPT}
SELECT *, strftime(time_received, '%Y-%m-%d %H:00:00') AS report_hour,
       strftime(time_received, '%Y-%m-%d') AS report_date
FROM kept
"""

BUS_VEHICLE_STEPS_SQL = f"""
WITH {_STEPS}
SELECT *, distance_km / elapsed_s * 3600 AS speed_kmh FROM steps
"""

BUS_DISTANCE_TRAVELED_SQL = f"""
WITH {_STEPS}
SELECT vehicle_id, SUM(distance_km) AS distance_km FROM steps GROUP BY vehicle_id
"""

BUS_AVERAGE_SPEED_SQL = f"""
WITH {_STEPS}
SELECT vehicle_id, SUM(distance_km) / (SUM(elapsed_s) / 3600) AS avg_speed_kmh
FROM steps GROUP BY vehicle_id
"""

BUS_DAY_SUMMARY_SQL = f"""
WITH {_STEPS},
days AS (SELECT CAST(time_received AS DATE) AS report_date,
                COUNT(DISTINCT vehicle_id) AS vehicles_reporting,
                COUNT(DISTINCT next_scheduled_stop_id) AS stops_visited
         FROM kept WHERE time_received IS NOT NULL GROUP BY 1),
moved AS (SELECT CAST(time_received AS DATE) AS report_date, SUM(distance_km) AS d,
                 SUM(elapsed_s) AS s FROM steps GROUP BY 1)
SELECT days.report_date, vehicles_reporting, stops_visited, d / (s / 3600) AS avg_speed_kmh,
       COALESCE(d, 0.0) AS distance_km
FROM days LEFT JOIN moved USING (report_date)
"""

BUS_SPEED_EXCESSES_SQL = f"""
WITH {_STEPS},
fast AS (SELECT vehicle_id, time_bucket(INTERVAL 5 MINUTE, time_received) AS window_start,
                distance_km / elapsed_s * 3600 AS speed FROM steps
         WHERE distance_km / elapsed_s * 3600 > 80)
SELECT vehicle_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       COUNT(*) AS excess_count, MAX(speed) AS max_speed_kmh
FROM fast GROUP BY vehicle_id, window_start
"""

BUS_LATEST_POSITIONS_SQL = f"""
WITH {_KEPT}
SELECT vehicle_id, time_received, latitude, longitude, inferred_route_id, inferred_trip_id,
       next_scheduled_stop_id
FROM kept WHERE time_received IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY vehicle_id ORDER BY time_received DESC, latitude DESC,
                           longitude DESC, inferred_trip_id DESC NULLS LAST) = 1
"""

BUS_HOURLY_ACTIVITY_SQL = f"""
WITH {_KEPT}
SELECT strftime(time_received, '%Y-%m-%d %H:00:00') AS report_hour, inferred_route_id,
       COUNT(*) AS reports, COUNT(DISTINCT vehicle_id) AS vehicles
FROM kept WHERE time_received IS NOT NULL GROUP BY 1, 2
"""

BUS_REPORTS_WITH_CONTEXT_SQL = f"""
WITH {_KEPT}
SELECT vehicle_id, time_received, latitude, longitude,
       (SELECT MIN(time_received) FROM kept) AS first_seen,
       (SELECT MAX(time_received) FROM kept) AS last_seen,
       (SELECT COUNT(DISTINCT vehicle_id) FROM kept) AS fleet_size
FROM kept
"""

BUS_STOP_HEADWAYS_SQL = """
WITH heading AS (
  SELECT DISTINCT inferred_route_id AS route_id, next_scheduled_stop_id AS stop_id, vehicle_id, time_received AS passed_at
  FROM bus_reports WHERE inferred_route_id IS NOT NULL AND next_scheduled_stop_id IS NOT NULL AND time_received IS NOT NULL),
followed AS (
  SELECT *, LEAD(route_id) OVER w AS next_route, LEAD(stop_id) OVER w AS next_stop FROM heading
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY passed_at, route_id, stop_id))
SELECT route_id, stop_id, passed_at, vehicle_id,
       date_diff('microsecond', LAG(passed_at) OVER (PARTITION BY route_id, stop_id ORDER BY passed_at, vehicle_id), passed_at)
         / 1e6 AS headway_s
FROM followed WHERE next_route <> route_id OR next_stop <> stop_id
"""
