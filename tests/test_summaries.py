import os
import random
import uuid

import pytest

from skytrack.operators import health
from skytrack.session import checkpoint_root
from skytrack.sources.store import PositionStore
from skytrack.sources.summaries import DaySummaries

from .frames import assert_same
from .rows import fix, positions_df

T = 1_750_000_000
CATALOG = ("object_id long, object_name string, object_kind string, operator_code string, launch_date date, alt_min_km double, "
           "alt_max_km double, vel_min_kmh double, vel_max_kmh double, listed_at timestamp")


def made_up_fixes(n, seed, days=6):
    """Fixes over some days up to T, a few of them in the far future, with gaps in their measures."""
    rng = random.Random(seed)
    some = lambda value: None if rng.random() < 0.2 else value
    when = lambda: rng.choice([T - rng.randrange(days * 86400), T - rng.randrange(4000), T * 1000 + rng.randrange(10 ** 9)])
    return [fix(id=some(rng.randrange(4)), ts=when(), record_id=f"{seed}-{i}", alt=some(rng.uniform(390, 430)), vel=some(rng.uniform(26000, 29000)))
            for i in range(n)]


@pytest.fixture
def store(spark):
    return PositionStore(spark, os.path.join(checkpoint_root(spark), f"store-{uuid.uuid4().hex[:8]}"))


def check(spark, store, summaries, as_of):
    catalog = spark.createDataFrame([(1, "One", None, None, None, 300.0, 500.0, None, None, None)], CATALOG)
    parts = summaries.read(as_of)
    for got, want in ((health.health_report_from_summaries(parts, as_of), health.health_report(store.read(), as_of)),
                      (health.fleet_health_from_summaries(parts, catalog, as_of), health.fleet_health_report(store.read(), catalog, as_of))):
        assert got.dtypes == want.dtypes
        assert_same(got, [tuple(r) for r in want.collect()], want.columns)


def test_reports_equal_a_full_scan_whatever_happens_to_the_store(spark, store):
    summaries = DaySummaries(store)
    store.append(positions_df(spark, made_up_fixes(300, 1)))
    check(spark, store, summaries, T)
    assert summaries.refresh(T) > 5 and summaries.refresh(T) == 0
    check(spark, store, summaries, T)
    # A late fix makes its day's summary untrue until the next refresh.
    store.append(positions_df(spark, [fix(ts=T - 4 * 86400, record_id="late")]))
    check(spark, store, summaries, T)
    assert summaries.refresh(T) == 1
    store.purge(T, 3 * 86400)
    store.append(positions_df(spark, [fix(ts=T - 3 * 86400 - 1, record_id="gone"), fix(ts=T - 3 * 86400, record_id="kept")]))
    check(spark, store, summaries, T)
    store.compact()
    summaries.refresh(T)
    for as_of in (T + 5, T - 86400, T + 40 * 86400):
        check(spark, store, summaries, as_of)


def test_settled_days_are_not_read(spark, store):
    store.append(positions_df(spark, [fix(ts=T - 86400 * i, id=i % 3) for i in range(30)]))
    summaries = DaySummaries(store)
    assert summaries.refresh(T) == 29
    parts = summaries.read(T)
    assert parts.filter("fixes = 1").count() == 30
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert str(T // 86400 - 5) not in plan and str(T // 86400) in plan


def test_an_unfinished_table_of_summaries_is_not_read(spark, store):
    store.append(positions_df(spark, made_up_fixes(50, 2)))
    summaries = DaySummaries(store)
    summaries.refresh(T)
    # What a run leaves behind that stopped while it wrote.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{summaries.root}/00000002-stopped")
    check(spark, store, summaries, T)
