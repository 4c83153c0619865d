import os
import time
import uuid

import pytest
from skytrack.session import checkpoint_root
from skytrack.schema import POSITIONS_SCHEMA
from skytrack.streaming.views import FleetView, HourlyView, fleet_statistics

from .rows import fix, fix_message, log_df, message, positions_df

T = 1_750_000_000


def made_up_log():
    # Made-up log with repeats, a changed re-send, rejects and a stored key.
    return [fix_message(0, ts=T), fix_message(1, ts=T + 10), fix_message(2, ts=T, altitude=999.0),
            message(3, "{oops"), message(4, ""), fix_message(5, ts=None), fix_message(6, id=None),
            fix_message(7, ts=T + 20, visibility="x" * 60), fix_message(8, ts=T + 30), fix_message(9, ts=T + 10),
            fix_message(10, id=8, ts=T + 5), fix_message(11, ts=T - 100)]


def new_root(spark, name):
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:8]}")


def write_log_files(spark, rows, folder, per_file):
    # One file per chunk, written in order so a file stream reads them in arrival order.
    for i in range(0, len(rows), per_file):
        log_df(spark, rows[i:i + per_file]).coalesce(1).write.mode("append").parquet(folder)


def content(df):
    return sorted(tuple(r) for r in df.drop("ingested_at").collect())


def stream_of(spark, batches):
    """A stream that delivers each list of rows as one micro-batch."""
    folder = new_root(spark, "rows")
    for rows in batches:
        positions_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(POSITIONS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_view_equals_batch_statistics(spark):
    rows = [fix(id=i % 3, ts=T + 37 * i, alt=400.0 + (i * 7) % 11, vel=None if i % 5 == 0 else 27000.0 + i)
            for i in range(60)]
    view = FleetView(spark, new_root(spark, "view"))
    stream = stream_of(spark, [rows[40:], rows[:20], rows[20:40]])
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        view.start(stream, {"availableNow": True}).awaitTermination()
    got = {r["id"]: r for r in view.current().collect()}
    want = {r["id"]: r for r in fleet_statistics(positions_df(spark, rows)).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k]["latest"] == w["latest"] and got[k]["total_records"] == w["total_records"] == 20
        for c in ("min_alt", "max_alt", "avg_alt", "avg_vel", "stddev_alt", "stddev_vel"):
            assert abs(got[k][c] - w[c]) < 1e-9


def test_hourly_view_closes_hours_and_drops_late_rows(spark):
    h = T - T % 3600
    # Rows are late once the watermark of the batch before last has passed their hour.
    stream = stream_of(spark, [[fix(ts=h + 10), fix(ts=h + 20)], [fix(ts=h + 7300)], [fix(ts=h + 7350)], [fix(ts=h + 30), fix(ts=h + 7400)]])
    view = HourlyView(spark, new_root(spark, "hourly"))
    view.start(stream, trigger={"availableNow": True}).awaitTermination()
    assert [(r["hour_start"], r["record_count"]) for r in view.closed().collect()] == [(h, 2)]
    got = {(r["id"], r["hour_start"]): r["record_count"] for r in view.current().collect()}
    assert got == {(7, h): 2, (7, h + 7200): 3}
