"""Per-object results equal the whole-table result on that object's rows alone."""

import random

from pyspark.sql import functions as F

from skytrack.operators import health, sequence, stats, track

from .rows import fix, positions_df

T = 1_750_000_000


def fleet(seed=9, n=240):
    rng = random.Random(seed)
    return [fix(record_id=f"f{i}", id=rng.choice([1, 2, 3, None]), ts=T + rng.randint(-90000, 4000),
                lat=rng.choice([None, rng.uniform(-80, 80)]), lon=rng.uniform(-180, 180),
                alt=rng.choice([None, 400 + rng.random() * 20]), vel=27000 + rng.random() * 900)
            for i in range(n)]


def rows_of(df, key="id"):
    return {r[key]: tuple(r) for r in df.collect()}


def test_per_object_equals_each_object_alone(spark):
    pos = positions_df(spark, fleet())
    ids = [1, 2, 3, None]
    checks = [
        (lambda d: stats.track_statistics(d, by=["id"]), lambda d: stats.track_statistics(d)),
        (lambda d: health.window_metrics(d, T), lambda d: health.window_metrics(d, T, by=[])),
        (lambda d: track.fleet_latest_positions(d), lambda d: track.latest_position(d)),
    ]
    for per_object, whole in checks:
        got = {r["id"]: r for r in per_object(pos).collect()}
        for oid in ids:
            alone = pos.filter(F.col("id").isNull() if oid is None else F.col("id") == oid)
            want = whole(alone).collect()
            if not want:
                assert oid not in got
                continue
            w = want[0].asDict()
            g = got[oid].asDict()
            for k, v in w.items():
                if k in g:
                    assert g[k] == v or (isinstance(v, float) and abs(g[k] - v) < 1e-9), (oid, k, g[k], v)


def test_flags_per_object_equal_each_object_alone(spark):
    pos = positions_df(spark, fleet(seed=4))
    together = rows_of(sequence.dateline_crossings(pos), "record_id")
    for oid in (1, 2, 3):
        alone = rows_of(sequence.dateline_crossings(pos.filter(F.col("id") == oid)), "record_id")
        assert all(together[k] == v for k, v in alone.items())
