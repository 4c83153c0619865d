import math

import pytest
from pyspark.sql import functions as F

from skytrack.functions import geo, keys


def one(spark, expr, schema="x long", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_record_key(spark):
    df = spark.createDataFrame([(7, 100), (None, 100), (7, None), (-12, 5)], "id long, ts long")
    assert [r[0] for r in df.select(keys.record_key("id", "ts")).collect()] == ["7_100", None, None, "-12_5"]


def test_event_time_is_utc_and_range_checked(spark):
    df = spark.createDataFrame([(0,), (1_756_331_600_000,), (10 ** 15,), (None,)], "ts long")
    out = df.select(F.unix_micros(keys.event_time("ts")).alias("us")).collect()
    assert out[0]["us"] == 0
    assert out[1]["us"] == 1_756_331_600_000 * 1_000_000   # milliseconds read as seconds: far future
    assert out[2]["us"] is None and out[3]["us"] is None


def test_hour_label_and_buckets(spark):
    df = spark.createDataFrame([(0,), (3599,), (86399,), (-1,), (1706617800,)], "ts long")
    rows = df.select(keys.hour_label("ts"), keys.hour_start("ts"), keys.event_day("ts")).collect()
    assert [r[0] for r in rows] == ["00:00", "00:00", "23:00", "23:00", "12:00"]
    assert rows[3][1] == -3600 and rows[3][2] == -1


@pytest.mark.parametrize("ts,lon,expected", [(0, 100.0, "daylight"), (0, 101.0, "eclipsed"),
                                            (79200, -170.0, "daylight"), (0, None, None),
                                            (0, float("nan"), None)])
def test_sunlight_state(spark, ts, lon, expected):
    df = spark.createDataFrame([(ts, lon)], "ts long, lon double")
    assert df.select(geo.sunlight_state("lon", "ts")).first()[0] == expected


def test_visibility_flag_is_exact(spark):
    vals = ["daylight", "Daylight", " daylight", "unknown", "eclipsed", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(geo.visibility_flag("v")).collect()] == [True] + [False] * 5


def test_hemispheres_zero_is_north_east_and_nan_is_null(spark):
    df = spark.createDataFrame([(0.0, 0.0), (-1.0, -2.0), (float("nan"), None)], "lat double, lon double")
    rows = df.select(geo.north_south("lat"), geo.east_west("lon"), geo.ns_letter("lat"), geo.abs_degrees("lon")).collect()
    assert tuple(rows[0]) == ("North", "East", "N", 0.0)
    assert tuple(rows[1]) == ("South", "West", "S", 2.0)
    assert tuple(rows[2]) == (None, None, None, None)


def test_kinematics(spark):
    df = spark.createDataFrame([(408.0, 27000.0), (None, None)], "alt double, vel double")
    rows = df.select(geo.radius_km("alt"), geo.speed_ms("vel")).collect()
    assert rows[0][0] == 6779.0 and math.isclose(rows[0][1], 7500.0)
    assert rows[1][0] is None and rows[1][1] is None


def test_coverage_ring_points(spark):
    df = spark.createDataFrame([(0.0, 0.0), (90.0, 0.0), (None, 1.0)], "lat double, lon double")
    rings = [r[0] for r in df.select(geo.ring_points("lat", "lon")).collect()]
    ring = rings[0]
    assert len(ring) == 37 and ring[0]["point_idx"] == 0 and ring[36]["point_idx"] == 36
    assert math.isclose(ring[0]["ring_lon"], 4.504505, abs_tol=1e-6) and abs(ring[0]["ring_lat"]) < 1e-12
    assert math.isclose(ring[9]["ring_lat"], 4.504505, abs_tol=1e-6) and abs(ring[9]["ring_lon"]) < 1e-9
    assert math.isclose(ring[36]["ring_lon"], ring[0]["ring_lon"])
    assert rings[1] is None and rings[2] is None


def test_lon_jump_needs_both_numbers(spark):
    df = spark.createDataFrame([(179.0, -179.0), (-90.0, 90.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    assert [r[0] for r in df.select(geo.lon_jump(F.col("b"), F.col("a"))).collect()] == [True, False, False, False]
