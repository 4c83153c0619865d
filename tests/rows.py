"""Small position and message rows built by the tests."""

from __future__ import annotations

import datetime as dt
import json

from skytrack.schema import LOG_SCHEMA, POSITIONS_SCHEMA

BASE_TS = 1_750_000_000


_DEFAULT = object()


def fix(record_id=None, id=7, ts=BASE_TS, lat=10.0, lon=20.0, alt=408.0, vel=27600.0, vis="daylight",
        ingested=_DEFAULT):
    """One positions row; ``record_id`` defaults to ``<id>_<ts>``."""
    if record_id is None:
        record_id = f"{id}_{ts}" if id is not None else f"null_{ts}"
    ts_utc = dt.datetime.fromtimestamp(ts, dt.timezone.utc).replace(tzinfo=None) if 0 <= ts < 4102444800 else None
    if ingested is _DEFAULT:
        ing = ts_utc + dt.timedelta(seconds=2) if ts_utc else None
    else:
        ing = ingested
    return (record_id, id, ts, ts_utc, lat, lon, alt, vel, vis, ing)


def positions_df(spark, rows):
    return spark.createDataFrame(rows, POSITIONS_SCHEMA)


def message(offset, value, partition=0, ts=None, key=None):
    """One log row. ``value`` is a dict (encoded as JSON), text or None."""
    if isinstance(value, dict):
        value = json.dumps(value)
    raw = value.encode("utf-8") if isinstance(value, str) else value
    log_ts = ts or dt.datetime(2025, 1, 1) + dt.timedelta(seconds=offset)
    return (offset, partition, log_ts, key.encode() if key else None, raw)


def log_df(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def fix_message(offset, id=7, ts=BASE_TS, **fields):
    body = {"name": "sat-7", "id": id, "latitude": 10.0, "longitude": 20.0, "altitude": 408.0,
            "velocity": 27600.0, "timestamp": ts, "visibility": "daylight"}
    body.update(fields)
    return message(offset, body, key=str(id))
