"""Jobs over the stored positions table: ``job(spark, tables_dir, ...)``.

Each job reads the tables it needs from ``tables_dir`` (one Parquet table per
name) and returns a lazy DataFrame. Jobs that take ``as_of`` default to the
table's replay clock (five seconds after its newest plausible event second).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import coverage, encounters, health, passes, regions, sequence, stats, status, track
from ..sources.tables import object_catalog_table, positions_table, region_boxes_table
from .clock import replay_as_of


def _pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions_table(spark, tables_dir)


def _clock(pos: DataFrame, as_of):
    return replay_as_of(pos) if as_of is None else int(as_of)


# Rows as stored and per-fix columns.

def read_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pos(spark, tables_dir)


def trailing_window(spark: SparkSession, tables_dir: str, as_of=None, seconds: int = 3600) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return track.trailing_window(pos, _clock(pos, as_of), seconds)


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..functions.keys import event_time as ev
    return _pos(spark, tables_dir).select("record_id", ev("ts_unix").alias("event_ts"))


def hour_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..functions.keys import hour_label as hl
    return _pos(spark, tables_dir).select("record_id", hl("ts_unix").alias("hour"))


def hemispheres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.hemispheres(_pos(spark, tables_dir))


def orbital_kinematics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.orbital_kinematics(_pos(spark, tables_dir))


def coverage_ring(spark: SparkSession, tables_dir: str, radius_km: float = 500.0, step_deg: int = 10) -> DataFrame:
    return status.coverage_ring(_pos(spark, tables_dir), radius_km, step_deg)


def sunlight_state(spark: SparkSession, tables_dir: str, limit_deg: float = 100.0) -> DataFrame:
    return status.sunlight_state(_pos(spark, tables_dir), limit_deg)


def visibility_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.visibility_flag(_pos(spark, tables_dir))


def fill_visibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.fill_visibility(_pos(spark, tables_dir))


def position_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.position_labels(_pos(spark, tables_dir))


def region_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    pos = _pos(spark, tables_dir).select("record_id", "latitude", "longitude")
    return regions.region_lookup(pos, region_boxes_table(spark, tables_dir)).select("record_id", "region")


def region_lookup_default_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    pos = _pos(spark, tables_dir).select("record_id", "latitude", "longitude")
    return regions.region_lookup_default_grid(pos).select("record_id", "region")


def region_traffic(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return regions.region_traffic(pos, region_boxes_table(spark, tables_dir), _clock(pos, as_of))


def location_passes(spark: SparkSession, tables_dir: str, gap_s: int = 60) -> DataFrame:
    return passes.location_passes(_pos(spark, tables_dir), region_boxes_table(spark, tables_dir), gap_s)


# Newest fixes and tracks.

def latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track.latest_position(_pos(spark, tables_dir))


def fleet_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track.fleet_latest_positions(_pos(spark, tables_dir))


def recent_positions(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return track.recent_positions(_pos(spark, tables_dir), n)


def fleet_recent_positions(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return track.fleet_recent_positions(_pos(spark, tables_dir), n)


def recent_series(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return track.recent_series(_pos(spark, tables_dir), n)


def dateline_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.dateline_crossings(_pos(spark, tables_dir))


def daily_dateline_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.daily_dateline_crossings(_pos(spark, tables_dir))


def orbital_period(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return sequence.orbital_period(_pos(spark, tables_dir), n)


def equator_crossing_period(spark: SparkSession, tables_dir: str, max_gap_s: int = 21600) -> DataFrame:
    return sequence.equator_crossing_period(_pos(spark, tables_dir), max_gap_s)


def feed_gaps(spark: SparkSession, tables_dir: str, gap_s: int = 60) -> DataFrame:
    return sequence.feed_gaps(_pos(spark, tables_dir), gap_s)


# Statistics.

def track_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.track_statistics(_pos(spark, tables_dir))


def fleet_track_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.track_statistics(_pos(spark, tables_dir), by=["id"])


def hourly_stats(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return stats.hourly_stats(pos, _clock(pos, as_of))


def hourly_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return stats.hourly_summary(stats.hourly_stats(pos, _clock(pos, as_of)))


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.hourly_rollup(_pos(spark, tables_dir))


def orbit_progress(spark: SparkSession, tables_dir: str, period_min: float = 92.68) -> DataFrame:
    return stats.orbit_progress(_pos(spark, tables_dir), period_min)


def stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stability(_pos(spark, tables_dir))


def daylight_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.daylight_share(_pos(spark, tables_dir))


def ingest_latency(spark: SparkSession, tables_dir: str, target_s: float = 15.0) -> DataFrame:
    return stats.ingest_latency(_pos(spark, tables_dir), target_s)


def approx_active_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_active_objects(_pos(spark, tables_dir))


def approx_altitude_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_altitude_percentiles(_pos(spark, tables_dir))


# Health.

def freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return health.freshness(pos, _clock(pos, as_of))


def feed_activity(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return health.feed_activity(pos, _clock(pos, as_of))


def expired_count(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return health.expired_count(pos, _clock(pos, as_of))


def window_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return health.window_metrics(pos, _clock(pos, as_of))


def range_checks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    metrics = health.window_metrics(pos, _clock(pos, as_of))
    return health.range_checks(metrics, object_catalog_table(spark, tables_dir))


def health_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return health.health_report(pos, _clock(pos, as_of))


def fleet_health_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return health.fleet_health_report(pos, object_catalog_table(spark, tables_dir), _clock(pos, as_of))


def health_timeline(spark: SparkSession, tables_dir: str, start=None, end=None, days: int = 7) -> DataFrame:
    """Monitoring runs every five minutes over ``days`` days ending at the replay clock."""
    pos = _pos(spark, tables_dir)
    end = _clock(pos, end)
    start = end - days * 86400 if start is None else int(start)
    return health.health_timeline(pos, start, end)


# Composite.

def current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.current_status(_pos(spark, tables_dir))


def fleet_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.fleet_current_status(_pos(spark, tables_dir), region_boxes_table(spark, tables_dir))


def fleet_coverage_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.fleet_coverage_footprints(_pos(spark, tables_dir))


def table_health(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    from ..sources.files import path_exists
    from ..sources.tables import table_path
    path = table_path(tables_dir, "positions")
    if as_of is None and path_exists(spark, path):
        as_of = replay_as_of(_pos(spark, tables_dir))
    return health.table_health(spark, path, 0 if as_of is None else as_of)


def altitude_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.altitude_trend(_pos(spark, tables_dir))


def catalog_coverage(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    pos = _pos(spark, tables_dir)
    return health.catalog_coverage(pos, object_catalog_table(spark, tables_dir), _clock(pos, as_of))


def closest_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounters.closest_approach(_pos(spark, tables_dir))


def coverage_revisit_map(spark: SparkSession, tables_dir: str, radius_km: float = 500) -> DataFrame:
    """How well the fleet covers the Earth: views, objects, last view and longest time unseen of every one-degree cell."""
    return coverage.coverage_revisit_map(_pos(spark, tables_dir), radius_km)
