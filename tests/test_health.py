import random


from skytrack.operators import health, stats, track

from .rows import fix, positions_df

T = 1_750_000_000


def test_trailing_window_and_expiry_boundaries(spark):
    pos = positions_df(spark, [fix(ts=T - 86401), fix(ts=T - 86400), fix(ts=T - 86399), fix(ts=T + 10 ** 9)])
    kept = sorted(r["ts_unix"] for r in track.trailing_window(pos, T, 86400).collect())
    assert kept == [T - 86399, T + 10 ** 9]
    assert health.expired_count(pos, T).first()["expired_rows"] == 1
    assert health.expired_count(pos.limit(0), T).first()["expired_rows"] == 0


def test_feed_activity_strict_window(spark):
    pos = positions_df(spark, [fix(id=1, ts=T - 60), fix(id=2, ts=T - 59), fix(id=None, ts=T - 1000)])
    out = {r["id"]: (r["recent_records"], r["producer_active"]) for r in health.feed_activity(pos, T).collect()}
    assert out == {1: (0, False), 2: (1, True), None: (0, False)}


def test_freshness_ages(spark):
    pos = positions_df(spark, [fix(id=1, ts=T - 14), fix(id=2, ts=T - 15), fix(id=3, ts=T + 5), fix(id=4, ts=T)])
    out = {r["id"]: (r["age_seconds"], r["data_fresh"]) for r in health.freshness(pos, T).collect()}
    assert out == {1: (14, True), 2: (15, False), 3: (-5, True), 4: (0, True)}


def test_freshness_zero_age_as_missing(spark):
    pos = positions_df(spark, [fix(id=4, ts=T), fix(id=5, ts=T - 3)])
    out = {r["id"]: (r["age_seconds"], r["data_fresh"]) for r in health.freshness(pos, T, zero_age_is_missing=True).collect()}
    assert out == {4: (999999, False), 5: (3, True)}


def test_window_metrics_rates(spark):
    pos = positions_df(spark, [fix(id=1, ts=T - 2), fix(id=1, ts=T - 1), fix(id=1, ts=T), fix(id=2, ts=T - 5),
                               fix(id=3, ts=T - 5000), fix(id=4, ts=0, record_id="4_0")])
    out = {r["id"]: r for r in health.window_metrics(pos, T).collect()}
    assert out[1]["records_per_second"] == 1.5 and out[1]["duration_s"] == 2
    assert out[2]["records_per_second"] == 0.0 and out[2]["duration_s"] == 0
    assert 3 not in out and 4 not in out


def test_range_checks_inclusive(spark):
    metrics = spark.createDataFrame([(1, 400.0, 27000.0), (2, 420.0, 28500.0), (3, 420.01, None)],
                                    "id long, avg_altitude double, avg_velocity double")
    out = {r["id"]: (r["altitude_ok"], r["velocity_ok"]) for r in health.range_checks(metrics).collect()}
    assert out == {1: (True, True), 2: (True, True), 3: (False, False)}


def test_range_checks_use_newest_catalog_entry(spark):
    import datetime as dt
    cat = spark.createDataFrame(
        [(1, 500.0, 510.0, 1.0, 2.0, dt.datetime(2024, 1, 1)), (1, 400.0, 420.0, 27000.0, 28500.0, dt.datetime(2024, 6, 1)),
         (2, None, None, None, None, dt.datetime(2024, 1, 1))],
        "object_id long, alt_min_km double, alt_max_km double, vel_min_kmh double, vel_max_kmh double, listed_at timestamp")
    metrics = spark.createDataFrame([(1, 410.0, 27500.0), (2, 410.0, 27500.0), (3, 600.0, 27500.0)],
                                    "id long, avg_altitude double, avg_velocity double")
    out = {r["id"]: (r["alt_min_km"], r["altitude_ok"], r["velocity_ok"]) for r in health.range_checks(metrics, cat).collect()}
    assert out == {1: (400.0, True, True), 2: (400.0, True, True), 3: (400.0, False, True)}


def test_health_report_empty_and_full(spark):
    empty = health.health_report(positions_df(spark, []), T).first()
    assert empty["total_records"] == 0 and empty["data_age"] == 999999 and not empty["data_fresh"]
    assert empty["window_records"] == 0 and empty["avg_altitude"] is None and not empty["all_healthy"]
    pos = positions_df(spark, [fix(ts=T - 10, alt=410.0), fix(ts=T - 100000)])
    r = health.health_report(pos, T).first()
    assert (r["total_records"], r["data_age"], r["recent_records"], r["expired_rows"]) == (2, 10, 1, 1)
    assert r["altitude_ok"] and r["all_healthy"]


def test_stats_population_deviation(spark):
    pos = positions_df(spark, [fix(ts=1, alt=407.0), fix(ts=2, alt=409.0), fix(ts=3, alt=None)])
    r = stats.track_statistics(pos).first()
    assert r["stddev_alt"] == 1.0 and r["total_records"] == 3 and r["avg_alt"] == 408.0
    s = stats.stability(pos).first()
    assert s["altitude_stability"] == "Variable"
    assert stats.track_statistics(pos.limit(0)).first()["total_records"] == 0


def test_hourly_stats_share_hour_label(spark):
    as_of = 1706617800  # 12:30 UTC
    pos = positions_df(spark, [fix(ts=as_of - 86400 + 900), fix(ts=as_of - 900)])
    rows = stats.hourly_stats(pos, as_of).collect()
    assert [(r["hour"], r["record_count"]) for r in rows] == [("12:00", 2)]


def test_orbit_progress_example(spark):
    pos = positions_df(spark, [fix(ts=T), fix(ts=T + 27804)])
    r = stats.orbit_progress(pos).first()
    assert round(r["uptime_min"], 6) == 463.4 and round(r["orbits_completed"], 6) == 5.0
    assert round(r["ground_track_km"], 3) == 200375.0


def brute_timeline(rows, start, end, tick=300):
    out = {}
    for t in range(-(-start // tick) * tick, end + 1, tick):
        held = [r for r in rows
                if (r["ing"] is None or r["ing"] <= t)
                and not ((r["ing"] is None or r["ing"] <= t - 300) and r["ts"] < t - 86700)]
        newest = max((r["ts"] for r in held), default=None)
        age = t - newest if newest is not None else 999999
        recent = sum(1 for r in held if r["ts"] > t - 60)
        out[t] = (len(held), age, age < 15, recent, recent > 0, sum(1 for r in held if r["ts"] < t - 86400),
                  recent > 0 and age < 15 and len(held) > 0)
    return out


def test_health_timeline_matches_brute_force(spark):
    import datetime as dt
    rng = random.Random(7)
    start, end = T, T + 3 * 86400
    raw = []
    for i in range(300):
        ts = rng.randint(T - 2 * 86400, end)
        lag = rng.choice([None, 0.5, 3.0, 4000.0, -20.0, 200000.0])
        ing = None if lag is None else ts + lag
        raw.append({"ts": ts, "ing": ing})
    rows = [fix(record_id=f"r{i}", ts=r["ts"],
                ingested=(dt.datetime.fromtimestamp(r["ing"], dt.timezone.utc).replace(tzinfo=None)
                          if r["ing"] is not None else None)) for i, r in enumerate(raw)]
    df = positions_df(spark, rows)
    got = {r["tick_ts"]: tuple(r)[1:] for r in health.health_timeline(df, start, end).collect()}
    want = brute_timeline(raw, start, end)
    assert got.keys() == want.keys()
    bad = [(t, got[t], want[t]) for t in want if got[t] != want[t]]
    assert not bad, bad[:3]


def test_table_health_by_object(spark, tmp_path):
    path = str(tmp_path / "positions")
    positions_df(spark, [fix(id=1, ts=T - 5), fix(id=1, ts=T - 9), fix(id=None, ts=T - 7)]).write.parquet(path)
    found = health.table_health(spark, path, T, by=["id"]).collect()
    assert sorted(map(tuple, found), key=str) == [(1, True, 2, T - 5, 5), (None, True, 1, T - 7, 7)]
    assert health.table_health(spark, str(tmp_path / "no-such-table"), T, by=["id"]).collect() == []


def test_table_health_missing_and_empty(spark, tmp_path):
    missing = health.table_health(spark, str(tmp_path / "no-such-table"), T).first()
    assert tuple(missing) == (False, 0, None, None)
    empty_path = str(tmp_path / "empty")
    positions_df(spark, []).write.parquet(empty_path)
    empty = health.table_health(spark, empty_path, T).first()
    assert tuple(empty) == (True, 0, None, 999999)


def test_per_object_options(spark):
    as_of = 1706617800
    pos = positions_df(spark, [fix(id=1, ts=as_of - 900), fix(id=2, ts=as_of - 900), fix(id=2, ts=as_of - 90000)])
    hourly = [(r["id"], r["hour"], r["record_count"]) for r in stats.hourly_stats(pos, as_of, by=["id"]).collect()]
    assert hourly == [(1, "12:00", 1), (2, "12:00", 1)]
    expired = {r["id"]: r["expired_rows"] for r in health.expired_count(pos, as_of, by=["id"]).collect()}
    assert expired == {1: 0, 2: 1}
