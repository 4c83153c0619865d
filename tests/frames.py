"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("store_snapshots", "snapshot_files", "positions", "fix_messages", "api_payloads", "object_catalog", "region_boxes")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    if isinstance(v, int):
        return v
    return v


def normalized(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def micros_for_timestamps(df):
    """Timestamp columns as epoch microseconds, computed in Spark, so instants
    beyond year 9999 can be collected."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    return df.select([F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
                      else F.col(f.name) for f in df.schema.fields])


def assert_same(spark_df, duck_rel_rows, duck_cols, places=6, ordered=False):
    """Spark rows equal DuckDB rows as multisets (floats rounded to ``places``)."""
    spark_df = micros_for_timestamps(spark_df)
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in duck_cols], (cols, duck_cols)
    s_rows = [tuple(r) for r in spark_df.collect()]
    if ordered:
        a = [tuple(_norm(v, places) for v in r) for r in s_rows]
        b = [tuple(_norm(v, places) for v in r) for r in duck_rel_rows]
    else:
        a, b = normalized(s_rows, places), normalized(duck_rel_rows, places)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(x, y):
    if x == y:
        return True
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u == v:
            continue
        if isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=1e-9, abs_tol=2e-6):
            continue
        return False
    return True
