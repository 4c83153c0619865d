"""Altitude, velocity and time-span statistics, whole-table or per object.

Every statistic here is an aggregation with map-side partial results, so a
busy object costs one partial row per task, not one task for all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EQUATOR_KM, NOMINAL_PERIOD_MIN, is_number
from ..functions.keys import hour_label, hour_start
from .track import trailing_window


def track_statistics(pos: DataFrame, by=()) -> DataFrame:
    """Count, altitude extremes and means, velocity mean, first and last event
    second, and population standard deviations (0 for one value, NULL for none).
    With ``by=()`` one row over the whole table, also when it is empty."""
    by = list(by)
    aggs = [
        F.count(F.lit(1)).alias("total_records"),
        F.min("altitude_km").alias("min_alt"),
        F.max("altitude_km").alias("max_alt"),
        F.avg("altitude_km").alias("avg_alt"),
        F.avg("velocity_kmh").alias("avg_vel"),
        F.min("ts_unix").alias("first_record"),
        F.max("ts_unix").alias("last_record"),
        F.stddev_pop("altitude_km").alias("stddev_alt"),
        F.stddev_pop("velocity_kmh").alias("stddev_vel"),
    ]
    return pos.groupBy(*by).agg(*aggs) if by else pos.agg(*aggs)


def hourly_stats(pos: DataFrame, as_of: int, window_s: int = 86400, by=()) -> DataFrame:
    """Last day's rows grouped by the ``HH:00`` UTC hour-of-day label (no date,
    so both days' parts of the current hour share a row), label descending.

    With ``by`` (for example ``["id"]``) the labels are per object, at most 24
    each, ordered by object then label descending.
    """
    by = list(by)
    recent = trailing_window(pos, as_of, window_s)
    agg = (recent.groupBy(*by, hour_label("ts_unix").alias("hour"))
           .agg(F.count(F.lit(1)).alias("record_count"),
                F.avg("altitude_km").alias("avg_altitude"),
                F.avg("velocity_kmh").alias("avg_velocity")))
    if by:
        # At most 24 labels per object exist, so this sort is over a small table.
        return agg.orderBy(*by, F.col("hour").desc())
    return agg.orderBy(F.col("hour").desc()).limit(24)


def hourly_summary(hourly: DataFrame) -> DataFrame:
    """Sum of the hourly counts, and their mean over the hours present (not over 24)."""
    return hourly.agg(F.coalesce(F.sum("record_count"), F.lit(0)).cast("long").alias("total_records"),
                      F.avg("record_count").alias("avg_per_hour"))


def hourly_rollup(pos: DataFrame, by=("id",)) -> DataFrame:
    """Per object and dated UTC hour: count, means, first and last second."""
    return (pos.groupBy(*by, hour_start("ts_unix").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.avg("altitude_km").alias("avg_altitude"),
                 F.avg("velocity_kmh").alias("avg_velocity"),
                 F.min("ts_unix").alias("min_ts"),
                 F.max("ts_unix").alias("max_ts")))


def orbit_progress_columns(first, last, period_min: float = NOMINAL_PERIOD_MIN):
    """uptime_min, orbits_completed and ground_track_km from the first and last second."""
    uptime = (last - first) / F.lit(60.0)
    orbits = uptime / F.lit(float(period_min))
    return [uptime.alias("uptime_min"), orbits.alias("orbits_completed"),
            (orbits * F.lit(EQUATOR_KM)).alias("ground_track_km")]


def orbit_progress(pos: DataFrame, period_min: float = NOMINAL_PERIOD_MIN, by=("id",)) -> DataFrame:
    """Time tracked, orbits completed at a nominal period and ground distance, per object."""
    span = pos.groupBy(*by).agg(F.min("ts_unix").alias("_first"), F.max("ts_unix").alias("_last"))
    return span.select(*by, *orbit_progress_columns(F.col("_first"), F.col("_last"), period_min))


def stability_labels(dev, limit) -> "F.Column":
    return F.when(dev < F.lit(float(limit)), F.lit("Stable")).otherwise(F.lit("Variable"))


def stability(pos: DataFrame, alt_km: float = 1.0, vel_kmh: float = 50.0, by=("id",)) -> DataFrame:
    """``Stable`` when the population deviation is below the limit, else ``Variable``
    (also when there is no value to measure)."""
    dev = pos.groupBy(*by).agg(F.stddev_pop("altitude_km").alias("stddev_alt"),
                               F.stddev_pop("velocity_kmh").alias("stddev_vel"))
    return dev.select(*by, "stddev_alt", "stddev_vel",
                      stability_labels(F.col("stddev_alt"), alt_km).alias("altitude_stability"),
                      stability_labels(F.col("stddev_vel"), vel_kmh).alias("velocity_stability"))


def daylight_share(pos: DataFrame, by=("id",)) -> DataFrame:
    """Share of each object's fixes reported as exactly ``daylight``."""
    day = F.col("visibility").eqNullSafe(F.lit("daylight"))
    agg = pos.groupBy(*by).agg(F.count(F.lit(1)).alias("fixes"), F.count_if(day).alias("day_fixes"))
    return agg.select(*by, "fixes", "day_fixes", (F.col("fixes") - F.col("day_fixes")).alias("night_fixes"),
                      (F.col("day_fixes") / F.col("fixes")).alias("day_share"))


def ingest_latency(pos: DataFrame, target_s: float = 15.0, by=("id",)) -> DataFrame:
    """Delay from event time to storage per object, with the count at or over the target."""
    rows = pos.filter(F.col("ts_utc").isNotNull() & F.col("ingested_at").isNotNull())
    lat = (F.unix_micros("ingested_at") - F.unix_micros("ts_utc")) / F.lit(1e6)
    rows = rows.select(*by, lat.alias("latency_s"))
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("latency_s").alias("avg_latency_s"),
        F.min("latency_s").alias("min_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
        F.count_if(F.col("latency_s") >= F.lit(float(target_s))).alias("late_rows"))


def approx_active_objects(pos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting objects per dated UTC hour (HyperLogLog++,
    mergeable across tasks) beside the exact fix count."""
    agg = (pos.groupBy(hour_start("ts_unix").alias("hour_start"))
           .agg(F.approx_count_distinct("id", rsd).cast("double").alias("active_objects_est"),
                F.count(F.lit(1)).alias("fixes"),
                F.count("id").alias("_with_id")))
    return agg.filter(F.col("_with_id") > 0).drop("_with_id")


def approx_altitude_percentiles(pos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 altitude per object from mergeable quantile
    summaries; each answer is an observed value within 1/accuracy of its rank."""
    rows = pos.filter(F.col("id").isNotNull() & is_number("altitude_km"))
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("altitude_km", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return agg.select("id", "n_values", F.col("_p")[0].alias("p50_alt"), F.col("_p")[1].alias("p90_alt"),
                      F.col("_p")[2].alias("p99_alt"))



TREND_ORIGIN_S = 1_700_000_000  # 2023-11-14 22:13:20 UTC


def altitude_trend(pos: DataFrame, decay_km_per_day: float = -0.05) -> DataFrame:
    """Least-squares altitude slope per object in km/day, with its r-squared.

    Uses fixes with an altitude and a plausible event second (after 1970,
    before 2100); objects with fewer than two such fixes are left out.
    ``decaying`` flags slopes at or below ``decay_km_per_day``.
    """
    rows = pos.filter(F.col("id").isNotNull() & is_number("altitude_km")
                      & (F.col("ts_unix") > 0) & (F.col("ts_unix") < 4102444800))
    # Time measured from a recent origin keeps the regression well-conditioned
    # when an object's fixes span seconds but epoch seconds are near 2e9.
    t = (F.col("ts_unix") - F.lit(TREND_ORIGIN_S)).cast("double")
    rows = rows.withColumn("_t", t)
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("ts_unix").alias("first_ts"), F.max("ts_unix").alias("last_ts"),
        F.regr_slope("altitude_km", "_t").alias("_slope"), F.regr_r2("altitude_km", "_t").alias("r2"))
    slope = F.col("_slope") * F.lit(86400.0)
    return agg.filter(F.col("n_points") >= 2).select(
        "id", "n_points", "first_ts", "last_ts", slope.alias("slope_km_per_day"), "r2",
        F.coalesce(slope <= F.lit(float(decay_km_per_day)), F.lit(False)).alias("decaying"))
