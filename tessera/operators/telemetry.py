"""Vehicle telemetry: steps between consecutive reports and their rollups.

Per-vehicle ordering is the expensive part: one tracker can send a large
share of all rows.  Steps are therefore computed per (vehicle, hour) bucket
(bounded by the clock resolution), and each bucket's first row takes its
predecessor from a one-row-per-bucket summary, so no vehicle's history is
ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geo import haversine_km

STEP_COLUMNS = ["vehicle_id", "time_received", "prev_time_received", "distance_km",
                "elapsed_s", "speed_kmh"]


def vehicle_steps(reports: DataFrame, vehicle: str = "vehicle_id", ts: str = "time_received",
                  lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Distance, elapsed seconds and speed since each vehicle's previous report.

    Reports are ordered by (time, latitude, longitude); steps with zero
    elapsed time are dropped, but their report still precedes the next one.
    """
    pts = (reports.where(F.col(ts).isNotNull())
           .select(vehicle, ts, lat, lon).distinct()
           .withColumn("_bucket", F.date_trunc("hour", F.col(ts))))
    pos = F.struct(F.col(ts).alias("t"), F.col(lat).alias("la"), F.col(lon).alias("lo"))
    summary = pts.groupBy(vehicle, "_bucket").agg(F.max(pos).alias("_last"))
    summary = summary.select(
        vehicle, "_bucket",
        F.lag("_last").over(Window.partitionBy(vehicle).orderBy("_bucket")).alias("_carry"))
    w = Window.partitionBy(vehicle, "_bucket").orderBy(ts, lat, lon)
    prev = F.lag(pos).over(w)
    steps = (pts.withColumn("_prev", prev)
             .join(summary, [vehicle, "_bucket"], "left")
             .withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_carry")))
             .where(F.col("_prev").isNotNull()))
    elapsed = F.expr(f"timestampdiff(MICROSECOND, _prev.t, {ts})") / F.lit(1e6)
    dist = haversine_km(F.col("_prev.la"), F.col("_prev.lo"), F.col(lat), F.col(lon))
    return (steps.select(F.col(vehicle), F.col(ts), F.col("_prev.t").alias("prev_time_received"),
                         dist.alias("distance_km"), elapsed.alias("elapsed_s"))
            .where(F.col("elapsed_s") != 0)
            .withColumn("speed_kmh", F.col("distance_km") / F.col("elapsed_s") * 3600.0))


def vehicle_distance(steps: DataFrame) -> DataFrame:
    return steps.groupBy("vehicle_id").agg(F.sum("distance_km").alias("distance_km"))


def vehicle_average_speed(steps: DataFrame) -> DataFrame:
    """Total distance over total time per vehicle (not the mean of step speeds)."""
    return steps.groupBy("vehicle_id").agg(
        (F.sum("distance_km") / (F.sum("elapsed_s") / 3600.0)).alias("avg_speed_kmh"))


def speed_excess_windows(steps: DataFrame, limit_kmh: float, minutes: int = 5) -> DataFrame:
    """Per vehicle and tumbling window of the step end time: excess count and max speed."""
    fast = steps.where(F.col("speed_kmh") > limit_kmh)
    win = F.window(F.col("time_received"), f"{minutes} minutes")
    return (fast.groupBy("vehicle_id", win.alias("w"))
            .agg(F.count(F.lit(1)).alias("excess_count"),
                 F.max("speed_kmh").alias("max_speed_kmh"))
            .select("vehicle_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "excess_count", "max_speed_kmh"))


def latest_positions(reports: DataFrame, vehicle: str, order: list[str],
                     columns: list[str]) -> DataFrame:
    """Latest report per vehicle under ``order`` (a max_by aggregate, skew safe)."""
    return (reports.groupBy(vehicle)
            .agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_r"))
            .select(vehicle, "_r.*"))
