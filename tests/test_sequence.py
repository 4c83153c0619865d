import random
import statistics

from skytrack.operators import sequence

from .rows import fix, positions_df


def random_track(seed=3, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        oid = rng.choice([1, 2, 3, None])
        ts = 1_750_000_000 + rng.randint(0, 5 * 86400)
        lon = rng.choice([None, rng.uniform(-180, 180), 179.5, -179.5])
        lat = rng.choice([None, rng.uniform(-60, 60)])
        rows.append(fix(record_id=f"r{i:04d}", id=oid, ts=ts, lat=lat, lon=lon))
    # Repeated seconds within the NULL-id group, tied by record_id.
    rows.append(fix(record_id="z1", id=None, ts=1_750_000_000, lon=170.0))
    rows.append(fix(record_id="z0", id=None, ts=1_750_000_000, lon=-170.0))
    return rows


def ordered_groups(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[2], r[0]))
    return groups


def test_dateline_crossings_equal_whole_history_scan(spark):
    rows = random_track()
    want = {}
    for g in ordered_groups(rows).values():
        prev = None
        for i, r in enumerate(g):
            crossed = i > 0 and r[5] is not None and prev is not None and abs(r[5] - prev) > 180
            want[r[0]] = crossed
            prev = r[5]
    got = {r["record_id"]: r["crossed"] for r in sequence.dateline_crossings(positions_df(spark, rows)).collect()}
    assert got == want


def test_daily_crossings_carry_over_days(spark):
    rows = random_track(seed=5)
    flags = {r["record_id"]: r["crossed"] for r in sequence.dateline_crossings(positions_df(spark, rows)).collect()}
    want = {}
    for r in rows:
        key = (r[1], r[2] - r[2] % 86400)
        f, c = want.get(key, (0, 0))
        want[key] = (f + 1, c + int(flags[r[0]]))
    got = {(r["id"], r["day_start"]): (r["fixes"], r["crossings"])
           for r in sequence.daily_dateline_crossings(positions_df(spark, rows)).collect()}
    assert got == want


def test_feed_gaps(spark):
    rows = [fix(id=1, ts=t) for t in (0, 30, 100, 100, 161, 500)] + [fix(id=None, ts=0), fix(id=None, ts=1000)]
    rows[3] = ("dup", *rows[3][1:])  # the same second twice never forms a gap
    got = sorted(tuple(r) for r in sequence.feed_gaps(positions_df(spark, rows)).collect())
    assert got == [(1, 30, 100, 70), (1, 100, 161, 61), (1, 161, 500, 339)]


def test_orbital_period_examples(spark):
    base = 1_750_000_000
    nine = [fix(id=1, ts=base + 60 * i, lon=179.0 if i % 2 else -179.0) for i in range(9)]
    ten_flat = [fix(id=2, ts=base + 60 * i, lon=10.0) for i in range(10)]
    ten_cross = [fix(id=3, ts=base + 60 * i, lon=170.0 + i if i < 5 else -180.0 + i) for i in range(10)]
    out = {r["id"]: (r["sample_rows"], r["crossings"], r["period_min"])
           for r in sequence.orbital_period(positions_df(spark, nine + ten_flat + ten_cross)).collect()}
    assert out[1][2] == 92.68 and out[2] == (10, 0, 92.68) and out[3] == (10, 1, 9.0)


def test_equator_crossing_period_against_brute_force(spark):
    rows = []
    for oid, period in ((1, 5400), (2, 6000)):
        for k in range(200):
            t = 1_750_000_000 + k * 300 + (oid * 17)
            phase = (t % period) / period
            lat = 50.0 if 0 <= phase < 0.5 else -50.0
            rows.append(fix(id=oid, ts=t, lat=lat))
    rows.append(fix(id=3, ts=1, lat=None))
    got = {r["id"]: (r["crossings"], r["gaps"], r["period_min"])
           for r in sequence.equator_crossing_period(positions_df(spark, rows)).collect()}
    for oid, g in ordered_groups([r for r in rows if r[4] is not None]).items():
        times = [b[2] for a, b in zip(g, g[1:]) if b[4] >= 0 > a[4]]
        gaps = [b - a for a, b in zip(times, times[1:]) if b - a <= 21600]
        assert got[oid] == (len(times), len(gaps), statistics.median(gaps) / 60 if gaps else None)
    assert got[3] == (0, 0, None)
