import numpy as np

from skytrack.operators.api import api_outages, normalize_api_payload
from skytrack.operators.encounters import closest_approach
from skytrack.operators.passes import location_passes
from skytrack.schema import REGION_BOXES_SCHEMA

from .rows import fix, positions_df
from .test_api import payloads

T = 1_750_000_000


def place(lat, lon, alt):
    la, lo = np.radians(lat), np.radians(lon)
    return (6371 + alt) * np.array([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)])


def test_closest_approach_of_a_dense_fleet_equals_all_pairs(spark):
    random = np.random.default_rng(3)
    rows = [fix(id=i, ts=T + s, lat=float(random.uniform(-60, 60)), lon=float(random.uniform(-180, 180)), alt=float(random.uniform(300, 900)))
            for s in range(6) for i in range(60) if random.random() < 0.8]
    rows += [rows[0], fix(id=500, ts=T + 900), fix(id=1, ts=T + 1, lat=None), fix(id=None, ts=T + 2)]
    got = {r["id"]: (r["other_id"], r["ts_unix"], round(r["distance_km"], 6)) for r in closest_approach(positions_df(spark, rows)).collect()}
    known = [(r[1], r[2], place(r[4], r[5], r[6])) for r in rows if r[1] is not None and r[4] is not None]
    want = {}
    for a, s, p in known:
        near = [(float(np.linalg.norm(p - q)), s, b) for b, t, q in known if t == s and b != a]
        if near:
            want[a] = min([want[a], *near]) if a in want else min(near)
    assert got == {a: (b, s, round(d, 6)) for a, (d, s, b) in want.items()}
    assert 500 not in got


def test_a_pass_goes_on_over_midnight_and_ends_at_gaps_and_edges(spark):
    boxes = spark.createDataFrame([(1, "band", 0.0, 20.0, None, None), (2, "box", 5.0, 15.0, 10.0, 30.0)], REGION_BOXES_SCHEMA)
    midnight = T - T % 86400 + 86400
    rows = [fix(ts=midnight + s, lat=lat) for s, lat in ((-60, 10.0), (-20, 10.0), (20, 10.0), (60, 18.0), (90, 10.0), (200, 10.0), (230, -1.0))]
    rows += [fix(ts=midnight + 20, record_id="later", lat=-50.0), fix(ts=midnight + 40, lat=None)]
    found = location_passes(positions_df(spark, rows), boxes).collect()
    got = sorted((r["region_id"], r["entered_ts"] - midnight, r["left_ts"] - midnight, r["duration_s"], r["fixes"]) for r in found)
    assert got == [(1, -60, 90, 150, 5), (1, 200, 200, 0, 1), (2, -60, 20, 80, 3), (2, 90, 90, 0, 1), (2, 200, 200, 0, 1)]


def test_outages_hold_every_failed_poll(spark):
    polls = normalize_api_payload(payloads(spark))
    outages = api_outages(polls).collect()
    assert sum(r["failed_polls"] for r in outages) == polls.filter("NOT accepted").count() > 0
    assert api_outages(polls.limit(0)).count() == 0
