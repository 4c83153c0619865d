import os
import uuid

import pytest
from pyspark.sql import functions as F

from skytrack.operators.track import latest_position, recent_positions
from skytrack.session import checkpoint_root
from skytrack.sources.store import PositionStore

from .rows import fix, positions_df

T = 1_750_000_000


@pytest.fixture
def store(spark):
    return PositionStore(spark, os.path.join(checkpoint_root(spark), f"store-{uuid.uuid4().hex[:8]}"))


def test_store_round_trip_and_day_layout(spark, store):
    rows = [fix(ts=T), fix(ts=T + 86400), fix(ts=0, record_id="7_0"), fix(ts=1_756_331_600_000, record_id="ms"),
            fix(ts=-5, record_id="neg", lat=None, lon=None, alt=None, vel=None, vis=None)]
    store.append(positions_df(spark, rows))
    back = store.read(with_day=True).collect()
    assert sorted(r["record_id"] for r in back) == sorted(r[0] for r in rows)
    for r in back:
        assert r["event_day"] == r["ts_unix"] // 86400
    assert store.read_days([T // 86400]).count() == 1


def test_purge_keeps_boundary_and_is_idempotent(spark, store):
    rows = [fix(ts=T - 86401), fix(ts=T - 86400), fix(ts=T - 86399), fix(ts=T + 10 ** 12, record_id="future")]
    store.append(positions_df(spark, rows))
    first = store.purge(T)
    assert first == {"deleted_rows": 1, "remaining_rows": 3}
    assert sorted(r["ts_unix"] for r in store.read().collect()) == [T - 86400, T - 86399, T + 10 ** 12]
    assert store.purge(T) == {"deleted_rows": 0, "remaining_rows": 3}
    assert len(store.superseded()) == 1


def test_purge_rewrites_only_files_with_expired_rows(spark, store):
    day = T - T % 86400
    for ts in (day - 5, day + 10, day + 4000, day + 90000):
        store.append(positions_df(spark, [fix(ts=ts), fix(ts=ts + 1)]))
    before = set(store.read().inputFiles())
    assert store.purge(day + 11, 0) == {"deleted_rows": 3, "remaining_rows": 5}
    untouched = {f for f in before if f"event_day={day // 86400 + 1}" in f}
    assert untouched <= set(store.read().inputFiles()) and len(store.superseded()) == 2
    assert sorted(r["ts_unix"] for r in store.read().collect()) == [day + 11, day + 4000, day + 4001, day + 90000, day + 90001]
    assert store.read_days([day // 86400]).count() == 3


def test_newest_fixes_are_found_without_reading_old_days(spark, store):
    rows = [fix(ts=T - 86400 * i - k) for i in range(9) for k in range(2)]
    store.append(positions_df(spark, rows))
    newest = store.read_newest()
    assert latest_position(newest).first() == latest_position(store.read()).first()
    assert {f.split("event_day=")[1].split("/")[0] for f in newest.inputFiles()} == {str(T // 86400)}
    some = store.read_newest(5)
    assert recent_positions(some, 5).collect() == recent_positions(store.read(), 5).collect()
    assert some.count() == 8 and store.read_newest(100).count() == 18


@pytest.mark.parametrize("job", ["purge", "compact"])
def test_rows_appended_during_maintenance_stay(spark, store, monkeypatch, job):
    for i in range(4):
        store.append(positions_df(spark, [fix(ts=T + i), fix(ts=T - 90000 + i)]))
    commit = PositionStore._commit

    def append_then_commit(self, number, state):
        self.append(positions_df(spark, [fix(ts=T + 50 + number)]))
        return commit(self, number, state)

    monkeypatch.setattr(PositionStore, "_commit", append_then_commit)
    store.purge(T) if job == "purge" else store.compact()
    kept = [T + i for i in range(4)] + [T + 50]
    assert sorted(r["ts_unix"] for r in store.read().collect()) == ([] if job == "purge" else [T - 90000 + i for i in range(4)]) + kept


def test_two_runs_at_once_both_take_effect(spark, store, monkeypatch):
    for i in range(4):
        store.append(positions_df(spark, [fix(ts=T + i), fix(ts=T - 90000 + i)]))
    commit, other = PositionStore._commit, PositionStore(spark, store.root)

    def after_a_purge(self, number, state):
        monkeypatch.setattr(PositionStore, "_commit", commit)
        assert other.purge(T + 86402)["deleted_rows"] == 6
        return commit(self, number, state)

    monkeypatch.setattr(PositionStore, "_commit", after_a_purge)
    assert [tuple(r)[1:] for r in store.compact().collect()] == [(2, 2, 1)]
    assert sorted(r["ts_unix"] for r in store.read().collect()) == [T + 2, T + 3]


def test_compaction_merges_small_files_once(spark, store):
    rows = [fix(ts=T + i, vis=None if i % 2 else "daylight") for i in range(12)] + [fix(ts=T + 10 ** 12, record_id="future")]
    for i in range(0, 13, 3):
        store.append(positions_df(spark, rows[i:i + 3]))
    before = sorted(map(str, store.read(with_day=True).collect()))
    found = {r["event_day"]: tuple(r)[1:] for r in store.compact().collect()}
    assert found == {T // 86400: (12, 4, 1), (T + 10 ** 12) // 86400: (1, 1, 1)}
    assert sorted(map(str, store.read(with_day=True).collect())) == before
    files = store.read().inputFiles()
    assert {r["files_after"] for r in store.compact().collect()} == {1} and store.read().inputFiles() == files
    assert store.purge(T + 5, 0)["deleted_rows"] == 5 and store.read().count() == 8


def test_far_days_share_a_folder(spark):
    # Made-up times in milliseconds, each of which is a day of its own.
    far = [fix(ts=(T + 1000 * i) * 1000) for i in range(40)]
    rows = positions_df(spark, [fix(ts=T), *far])
    store, apart = (PositionStore(spark, f"{checkpoint_root(spark)}/far-{uuid.uuid4().hex}", far_days_together=t) for t in (True, False))
    for s in (store, apart):
        s.append(rows)
    folders = [len({f.split("/")[-2] for f in s.read().inputFiles()}) for s in (store, apart)]
    assert folders == [2, 41]
    day = far[7][2] // 86400
    for s in (store, apart):
        assert sorted(s.read(with_day=True).collect()) == sorted(apart.read(with_day=True).collect())
        assert s.read_days([day]).filter(F.col("event_day") == day).count() == 1
        assert s.purge(T + 86401) == {"deleted_rows": 1, "remaining_rows": 40}
        assert s.read().count() == 40
