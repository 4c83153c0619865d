"""Approximate answers stay within their stated error of the exact ones."""

import math
import os

import pytest

from skytrack.plans import analytics

from .frames import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_objects_within_five_percent(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = dict(duck(tables).sql(
        "SELECT ts_unix - ((ts_unix % 3600 + 3600) % 3600) AS h, count(DISTINCT id) FROM positions "
        "WHERE id IS NOT NULL GROUP BY 1").fetchall())
    fixes = dict(duck(tables).sql(
        "SELECT ts_unix - ((ts_unix % 3600 + 3600) % 3600) AS h, count(*) FROM positions GROUP BY 1").fetchall())
    got = {r["hour_start"]: r for r in analytics.approx_active_objects(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for h, n in exact.items():
        assert abs(got[h]["active_objects_est"] - n) <= 0.05 * n
        assert got[h]["fixes"] == fixes[h]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_altitude_percentiles_within_rank_error(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    values = {}
    for oid, alt in duck(tables).sql(
            "SELECT id, altitude_km FROM positions WHERE id IS NOT NULL AND altitude_km IS NOT NULL "
            "AND NOT isnan(altitude_km)").fetchall():
        values.setdefault(oid, []).append(alt)
    got = {r["id"]: r for r in analytics.approx_altitude_percentiles(spark, tables).collect()}
    assert got.keys() == values.keys()
    for oid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[oid]["n_values"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50_alt"), (0.9, "p90_alt"), (0.99, "p99_alt")):
            rank = math.ceil(q * n)
            allowed = set(vals[max(0, rank - 1 - slack):min(n, rank + slack)])
            assert got[oid][col] in allowed, (oid, q)
