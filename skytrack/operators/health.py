"""Feed-health checks: size, freshness, activity, last-hour metrics, range
checks and retention backlog.

All checks of one report are conditional aggregates of a single scan under
one ``as_of`` reading of the clock (epoch seconds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import event_day, plausible_second
from ..schema import POSITIONS_SCHEMA
from ..sources.files import path_exists

NO_DATA_AGE = 999999          # age reported when there is no row at all
FRESH_S = 15                  # newest fix must be younger than this
ACTIVE_S = 60                 # activity window
METRICS_S = 3600              # window of the metrics
RETENTION_S = 86400           # retention period
# Expected ranges when an object has no catalog bounds: (low, high), both inclusive.
ALTITUDE_RANGE_KM = (400.0, 420.0)
VELOCITY_RANGE_KMH = (27000.0, 28500.0)


def freshness(pos: DataFrame, as_of: int, max_age_s: int = FRESH_S, by=("id",),
              zero_age_is_missing: bool = False) -> DataFrame:
    """Age of each object's newest fix and whether it is under ``max_age_s``.

    With ``zero_age_is_missing`` an age of exactly 0 counts as no data (the
    no-data age), as a check that tests the age for truth would read it.
    """
    agg = pos.groupBy(*by).agg(F.max("ts_unix").alias("latest_ts"))
    age = F.lit(int(as_of)) - F.col("latest_ts")
    if zero_age_is_missing:
        age = F.when(age == 0, F.lit(NO_DATA_AGE).cast("long")).otherwise(age)
    return agg.select(*by, "latest_ts", age.alias("age_seconds"), (age < max_age_s).alias("data_fresh"))


def feed_activity(pos: DataFrame, as_of: int, seconds: int = ACTIVE_S, by=("id",)) -> DataFrame:
    """Fixes in the last ``seconds`` per object; silent objects keep their row."""
    recent = F.count_if(F.col("ts_unix") > F.lit(int(as_of) - int(seconds)))
    agg = pos.groupBy(*by).agg(recent.alias("recent_records"))
    return agg.select(*by, "recent_records", (F.col("recent_records") > 0).alias("producer_active"))


def expired_count(pos: DataFrame, as_of: int, keep_s: int = RETENTION_S, by=()) -> DataFrame:
    """Rows the retention purge would delete: ``ts_unix < as_of - keep_s``
    (one row, or one per ``by`` group)."""
    expired = F.count_if(F.col("ts_unix") < F.lit(int(as_of) - int(keep_s))).alias("expired_rows")
    by = list(by)
    return pos.groupBy(*by).agg(expired) if by else pos.agg(expired)


def _window_aggs(as_of: int, seconds: int) -> list[Column]:
    inside = F.col("ts_unix") > F.lit(int(as_of) - int(seconds))

    def only(c):
        return F.when(inside, F.col(c))

    return [
        F.count_if(inside).alias("window_records"),
        F.avg(only("altitude_km")).alias("avg_altitude"),
        F.avg(only("velocity_kmh")).alias("avg_velocity"),
        F.min(only("altitude_km")).alias("min_altitude"),
        F.max(only("altitude_km")).alias("max_altitude"),
        F.min(only("ts_unix")).alias("oldest_ts"),
        F.max(only("ts_unix")).alias("newest_ts"),
    ]


def _duration_and_rate(count_col: str) -> list[Column]:
    oldest, newest = F.col("oldest_ts"), F.col("newest_ts")
    duration = F.when((oldest == 0) | (newest == 0), F.lit(1).cast("long")).otherwise(newest - oldest)
    rate = F.when(F.col("duration_s") == 0, F.lit(0.0)).otherwise(F.col(count_col) / F.col("duration_s"))
    return [duration.alias("duration_s"), rate.alias("records_per_second")]


def window_metrics(pos: DataFrame, as_of: int, seconds: int = METRICS_S, by=("id",)) -> DataFrame:
    """Per object over the last ``seconds``: count, means, extremes, span and rate.

    The rate divides by the observed span (1 when either end is epoch 0, rate
    0 for a zero span). Objects without a row in the window have no row.
    """
    recent = pos.filter(F.col("ts_unix") > F.lit(int(as_of) - int(seconds)))
    by = list(by)
    aggregated = recent.groupBy(*by).agg(*_window_aggs(as_of, seconds)) if by else \
        recent.agg(*_window_aggs(as_of, seconds)).filter(F.col("window_records") > 0)
    agg = aggregated.withColumnRenamed("window_records", "record_count")
    agg = agg.withColumn("duration_s", _duration_and_rate("record_count")[0])
    agg = agg.withColumn("records_per_second", _duration_and_rate("record_count")[1])
    return agg.select(*by, "record_count", "avg_altitude", "avg_velocity", "min_altitude", "max_altitude",
                      "oldest_ts", "newest_ts", "duration_s", "records_per_second")


def catalog_bounds(catalog: DataFrame) -> DataFrame:
    """One bounds row per listed object: the entry with the greatest ``listed_at``,
    then the smallest bounds. Missing bounds fall back to the default ranges."""
    newest_first = F.struct(
        F.coalesce(F.bitwise_not(F.unix_micros("listed_at")), F.lit(2 ** 63 - 1)),
        *[F.coalesce(F.col(c), F.lit(float("inf")))
          for c in ("alt_min_km", "alt_max_km", "vel_min_kmh", "vel_max_kmh")])
    best = F.min_by(F.struct("alt_min_km", "alt_max_km", "vel_min_kmh", "vel_max_kmh"), newest_first)
    return (catalog.groupBy(F.col("object_id").alias("id")).agg(best.alias("_b"))
            .select("id", "_b.*"))


def _effective_bounds(df: DataFrame) -> DataFrame:
    alt_ok = F.col("alt_min_km").isNotNull() & F.col("alt_max_km").isNotNull()
    vel_ok = F.col("vel_min_kmh").isNotNull() & F.col("vel_max_kmh").isNotNull()
    return (df
            .withColumn("alt_min_km", F.when(alt_ok, F.col("alt_min_km")).otherwise(F.lit(ALTITUDE_RANGE_KM[0])))
            .withColumn("alt_max_km", F.when(alt_ok, F.col("alt_max_km")).otherwise(F.lit(ALTITUDE_RANGE_KM[1])))
            .withColumn("vel_min_kmh", F.when(vel_ok, F.col("vel_min_kmh")).otherwise(F.lit(VELOCITY_RANGE_KMH[0])))
            .withColumn("vel_max_kmh", F.when(vel_ok, F.col("vel_max_kmh")).otherwise(F.lit(VELOCITY_RANGE_KMH[1]))))


def in_range(value: Column, lo: Column, hi: Column) -> Column:
    """Inclusive range check; false for a NULL value."""
    return F.coalesce(value.between(lo, hi), F.lit(False))


def range_checks(metrics: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Whether each object's mean altitude and velocity lie within its expected bounds."""
    if catalog is None:
        rows = metrics.select("id", "avg_altitude", "avg_velocity",
                              *[F.lit(None).cast("double").alias(c)
                                for c in ("alt_min_km", "alt_max_km", "vel_min_kmh", "vel_max_kmh")])
    else:
        bounds = catalog_bounds(catalog)
        rows = metrics.select("id", "avg_altitude", "avg_velocity").join(bounds, "id", "left")
    rows = _effective_bounds(rows)
    return rows.select(
        "id", "avg_altitude", "avg_velocity", "alt_min_km", "alt_max_km", "vel_min_kmh", "vel_max_kmh",
        in_range(F.col("avg_altitude"), F.col("alt_min_km"), F.col("alt_max_km")).alias("altitude_ok"),
        in_range(F.col("avg_velocity"), F.col("vel_min_kmh"), F.col("vel_max_kmh")).alias("velocity_ok"))


def _report_aggs(as_of: int) -> list[Column]:
    ts = F.col("ts_unix")
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.max("ts_unix").alias("latest_ts"),
        F.count_if(ts > F.lit(int(as_of) - ACTIVE_S)).alias("recent_records"),
        *_window_aggs(as_of, METRICS_S),
        F.count_if(ts < F.lit(int(as_of) - RETENTION_S)).alias("expired_rows"),
    ]


def _report_columns(df: DataFrame, as_of: int) -> DataFrame:
    age = F.coalesce(F.lit(int(as_of)) - F.col("latest_ts"), F.lit(NO_DATA_AGE).cast("long"))
    df = (df.withColumn("data_age", age)
          .withColumn("data_fresh", F.col("data_age") < FRESH_S)
          .withColumn("producer_active", F.col("recent_records") > 0))
    dur, rate = _duration_and_rate("window_records")
    df = df.withColumn("duration_s", dur).withColumn("records_per_second", rate)
    return df.withColumn("all_healthy",
                         F.col("producer_active") & F.col("data_fresh") & (F.col("total_records") > 0))


def health_report(pos: DataFrame, as_of: int) -> DataFrame:
    """One monitoring verdict over the whole table from a single scan.

    ``all_healthy`` needs an active producer, fresh data and at least one row;
    the range checks are reported beside it but do not decide it.
    """
    return _verdict(pos.agg(*_report_aggs(as_of)), as_of)


def _verdict(measured: DataFrame, as_of: int) -> DataFrame:
    df = _report_columns(measured, as_of)
    df = (df.withColumn("altitude_ok", in_range(F.col("avg_altitude"), F.lit(ALTITUDE_RANGE_KM[0]),
                                                 F.lit(ALTITUDE_RANGE_KM[1])))
          .withColumn("velocity_ok", in_range(F.col("avg_velocity"), F.lit(VELOCITY_RANGE_KMH[0]),
                                              F.lit(VELOCITY_RANGE_KMH[1]))))
    return df.select("total_records", "latest_ts", "data_age", "data_fresh", "recent_records", "producer_active",
                     "window_records", "avg_altitude", "avg_velocity", "min_altitude", "max_altitude",
                     "oldest_ts", "newest_ts", "duration_s", "records_per_second", "altitude_ok", "velocity_ok",
                     "expired_rows", "all_healthy")


def fleet_health_report(pos: DataFrame, catalog: DataFrame, as_of: int) -> DataFrame:
    """The monitoring verdict per object (NULL id one group), range checks
    against each object's catalog bounds."""
    return _fleet_verdict(pos.groupBy("id").agg(*_report_aggs(as_of)), catalog, as_of)


def _fleet_verdict(measured: DataFrame, catalog: DataFrame, as_of: int) -> DataFrame:
    per_id = _report_columns(measured, as_of)
    bounds = catalog_bounds(catalog)
    rows = _effective_bounds(per_id.join(bounds, "id", "left"))
    rows = (rows.withColumn("altitude_ok", in_range(F.col("avg_altitude"), F.col("alt_min_km"), F.col("alt_max_km")))
            .withColumn("velocity_ok", in_range(F.col("avg_velocity"), F.col("vel_min_kmh"), F.col("vel_max_kmh"))))
    return rows.select("id", "total_records", "latest_ts", "data_age", "data_fresh", "recent_records",
                       "producer_active", "window_records", "avg_altitude", "avg_velocity", "records_per_second",
                       "altitude_ok", "velocity_ok", "expired_rows", "all_healthy")


# Reports from summaries. A summary stands for any number of fixes of one
# object; a fix is a summary of one, so both can be added up together.

def fixes_as_summaries(pos: DataFrame) -> DataFrame:
    """Every fix as a summary of one fix, with its ``event_day``."""
    measures = [c for name, value in (("altitude", "altitude_km"), ("velocity", "velocity_kmh"))
                for c in (F.col(value).alias(f"{name}_sum"), F.col(value).isNotNull().cast("long").alias(f"{name}_count"))]
    return pos.select(event_day("ts_unix").alias("event_day"), "id", F.lit(1).cast("long").alias("fixes"), F.col("ts_unix").alias("first_ts"),
                      F.col("ts_unix").alias("last_ts"), *measures, F.col("altitude_km").alias("altitude_min"), F.col("altitude_km").alias("altitude_max"))


def summarise_days(pos: DataFrame) -> DataFrame:
    """One summary for each event day and object."""
    sums = [F.sum(c).alias(c) for c in ("altitude_sum", "altitude_count", "velocity_sum", "velocity_count")]
    return fixes_as_summaries(pos).groupBy("event_day", "id").agg(
        F.sum("fixes").alias("fixes"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), *sums,
        F.min("altitude_min").alias("altitude_min"), F.max("altitude_max").alias("altitude_max"))


def _summary_aggs(as_of: int) -> list[Column]:
    """The measures of :func:`_report_aggs`, from summaries."""
    def since(seconds, c):
        return F.when(F.col("first_ts") > F.lit(int(as_of) - seconds), F.col(c))

    def mean(name):
        return F.try_divide(F.sum(since(METRICS_S, f"{name}_sum")), F.sum(since(METRICS_S, f"{name}_count")))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    return [
        total("fixes").alias("total_records"),
        F.max("last_ts").alias("latest_ts"),
        total(since(ACTIVE_S, "fixes")).alias("recent_records"),
        total(since(METRICS_S, "fixes")).alias("window_records"),
        mean("altitude").alias("avg_altitude"),
        mean("velocity").alias("avg_velocity"),
        F.min(since(METRICS_S, "altitude_min")).alias("min_altitude"),
        F.max(since(METRICS_S, "altitude_max")).alias("max_altitude"),
        F.min(since(METRICS_S, "first_ts")).alias("oldest_ts"),
        F.max(since(METRICS_S, "last_ts")).alias("newest_ts"),
        total(F.when(F.col("last_ts") < F.lit(int(as_of) - RETENTION_S), F.col("fixes"))).alias("expired_rows"),
    ]


def days_to_scan(as_of: int) -> set[int]:
    """The event days that a report's windows cut through, of which it needs the single fixes."""
    return {(int(as_of) - seconds) // 86400 for seconds in (ACTIVE_S, METRICS_S, RETENTION_S)}


def health_report_from_summaries(summaries: DataFrame, as_of: int) -> DataFrame:
    """:func:`health_report` from summaries, with single fixes for :func:`days_to_scan`."""
    return _verdict(summaries.agg(*_summary_aggs(as_of)), as_of)


def fleet_health_from_summaries(summaries: DataFrame, catalog: DataFrame, as_of: int) -> DataFrame:
    """:func:`fleet_health_report` from summaries, with single fixes for :func:`days_to_scan`."""
    return _fleet_verdict(summaries.groupBy("id").agg(*_summary_aggs(as_of)), catalog, as_of)


def _ceil_to(x: Column, step: int) -> Column:
    return (F.ceil(x / F.lit(step)) * F.lit(step)).cast("long")


def health_timeline(pos: DataFrame, start: int, end: int, tick_s: int = 300) -> DataFrame:
    """What each ``tick_s`` monitoring run in [start, end] would have reported,
    purges of earlier runs included.

    A row is held from the first tick at or after its ``ingested_at`` (always,
    when NULL) until the first tick that finds it expired; that run counts it
    and purges it. Each row therefore adds one interval of ticks; the per-tick
    figures are running sums of interval starts and ends, and the newest held
    event is the running maximum unless every older row is already purged.
    No step pairs rows with ticks.
    """
    first = _ceil_to(F.lit(int(start)), tick_s)
    ing = F.unix_micros("ingested_at") / F.lit(1e6)
    t_in = F.when(F.col("ingested_at").isNull(), F.lit(None).cast("long")).otherwise(_ceil_to(ing, tick_s))
    # First tick that holds the row and finds it older than the retention period.
    t_out = _ceil_to(F.greatest(F.coalesce(ing, F.lit(float("-inf"))),
                                (F.col("ts_unix") + F.lit(RETENTION_S + 1)).cast("double")), tick_s)
    # Last tick at which the row is still recent (ts_unix > t - ACTIVE_S).
    t_recent = (F.floor((F.col("ts_unix") + F.lit(ACTIVE_S - 1)) / F.lit(tick_s)) * F.lit(tick_s)).cast("long")
    rows = pos.select(F.coalesce(t_in, first).alias("t_in"), t_out.alias("t_out"),
                      t_recent.alias("t_recent"), "ts_unix")
    rows = rows.withColumn("t_from", F.greatest("t_in", first))

    def event(t, held, recent, expired):
        return F.struct(t.alias("t"), F.lit(held).alias("held"), F.lit(recent).alias("recent"),
                        F.lit(expired).alias("expired"))

    enter = event(F.col("t_from"), 1, 0, 0)
    leave = event(F.col("t_out") + F.lit(tick_s), -1, 0, 0)
    expire = event(F.col("t_out"), 0, 0, 1)
    recent_on = event(F.col("t_from"), 0, 1, 0)
    recent_off = event(F.least("t_out", "t_recent") + F.lit(tick_s), 0, -1, 0)
    # Keep only intervals that reach a tick in range; a recent interval may be empty.
    live = rows.filter((F.col("t_out") >= F.col("t_from")) & (F.col("t_from") <= F.lit(int(end))))
    recent_ok = F.least("t_out", "t_recent") >= F.col("t_from")
    exploded = live.select(F.inline(F.when(recent_ok, F.array(enter, leave, expire, recent_on, recent_off))
                                    .otherwise(F.array(enter, leave, expire))))
    deltas = exploded.groupBy("t").agg(F.sum("held").alias("d_held"), F.sum("recent").alias("d_recent"),
                                       F.sum("expired").alias("expired_rows"))
    # Newest event second of the rows entering at each tick (ingested in the
    # tick's interval), and before the first tick.
    entering = (rows.filter(F.col("t_out") >= F.col("t_from"))
                .groupBy(F.col("t_from").alias("t")).agg(F.max("ts_unix").alias("max_in")))

    ticks = F.sequence(first, F.lit(int(end)), F.lit(tick_s))
    spine = pos.sparkSession.range(1).select(F.explode(ticks).alias("tick_ts"))
    tl = (spine.join(deltas, spine["tick_ts"] == deltas["t"], "left").drop("t")
          .join(entering, spine["tick_ts"] == entering["t"], "left").drop("t"))
    # One row per tick: the window's size depends only on [start, end].
    w = Window.orderBy("tick_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tl = (tl.withColumn("total_records", F.sum(F.coalesce("d_held", F.lit(0))).over(w).cast("long"))
          .withColumn("recent_records", F.sum(F.coalesce("d_recent", F.lit(0))).over(w).cast("long"))
          .withColumn("expired_rows", F.coalesce("expired_rows", F.lit(0)).cast("long"))
          .withColumn("_prefix_max", F.max("max_in").over(w)))
    newest_held = F.when(F.col("_prefix_max") >= F.col("tick_ts") - F.lit(RETENTION_S + tick_s),
                         F.col("_prefix_max")).otherwise(F.col("max_in"))
    age = F.coalesce(F.col("tick_ts") - newest_held, F.lit(NO_DATA_AGE).cast("long"))
    tl = (tl.withColumn("data_age", F.when(F.col("total_records") > 0, age).otherwise(F.lit(NO_DATA_AGE).cast("long")))
          .withColumn("data_fresh", F.col("data_age") < FRESH_S)
          .withColumn("producer_active", F.col("recent_records") > 0))
    tl = tl.withColumn("all_healthy", F.col("producer_active") & F.col("data_fresh") & (F.col("total_records") > 0))
    return tl.select("tick_ts", "total_records", "data_age", "data_fresh", "recent_records", "producer_active",
                     "expired_rows", "all_healthy")


def table_health(spark, path: str, as_of: int, reader=None, by=()) -> DataFrame:
    """Whether the positions table at ``path`` exists, its size, newest event and age.

    A missing table gives ``table_exists`` false, 0 rows and NULLs; an empty
    one gives NULL ``latest_ts`` and the no-data age. With ``by`` (for example
    ``["id"]``) there is one row per group instead, and none without groups.
    """
    from ..sources.tables import read_positions
    if not path_exists(spark, path):
        missing = spark.createDataFrame(
            [(False, 0, None, None)],
            "table_exists boolean, total_records bigint, latest_ts bigint, data_age bigint")
        groups = [F.lit(None).cast(POSITIONS_SCHEMA[c].dataType).alias(c) for c in by]
        return missing.filter(F.lit(not by)).select(*groups, "*")
    pos = (reader or read_positions)(spark, path)
    agg = pos.groupBy(*by).agg(F.count(F.lit(1)).alias("total_records"), F.max("ts_unix").alias("latest_ts"))
    age = F.coalesce(F.lit(int(as_of)) - F.col("latest_ts"), F.lit(NO_DATA_AGE).cast("long"))
    return agg.select(*by, F.lit(True).alias("table_exists"), "total_records", "latest_ts", age.alias("data_age"))


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One catalog row per object: the newest listing, ties to the smallest bounds."""
    order = F.struct(
        F.coalesce(F.bitwise_not(F.unix_micros("listed_at")), F.lit(2 ** 63 - 1)),
        *[F.coalesce(F.col(c), F.lit(float("inf"))) for c in ("alt_min_km", "alt_max_km", "vel_min_kmh", "vel_max_kmh")],
        F.coalesce(F.col("object_name"), F.lit("")))
    best = F.min_by(F.struct("object_name", "object_kind", "operator_code"), order)
    return catalog.groupBy(F.col("object_id").alias("id")).agg(best.alias("_e")).select("id", "_e.*")


def catalog_coverage(pos: DataFrame, catalog: DataFrame, as_of: int, silent_s: int = RETENTION_S) -> DataFrame:
    """The catalog against the feed: every listed or reporting object once.

    ``listed``: in the catalog; ``reporting``: has stored fixes; ``silent``:
    listed but without a fix in the last ``silent_s`` seconds (or none at all).
    ``last_ts`` is the newest plausible event second.
    """
    seen = (pos.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("fixes"), F.max(F.when(plausible_second(), F.col("ts_unix"))).alias("last_ts")))
    listed = catalog_entries(catalog).withColumn("listed", F.lit(True))
    both = listed.join(seen, "id", "full_outer")
    age = F.lit(int(as_of)) - F.col("last_ts")
    return both.select(
        "id", "object_name", "object_kind", "operator_code",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.col("fixes").isNotNull().alias("reporting"),
        F.coalesce("fixes", F.lit(0)).cast("long").alias("fixes"), "last_ts", age.alias("age_s"),
        (F.coalesce("listed", F.lit(False)) & F.coalesce(age > silent_s, F.lit(True))).alias("silent"))
