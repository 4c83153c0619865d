"""Every job that has a reference SQL file equals that SQL run in DuckDB."""

import glob
import os

import pytest

import skytrack.plans as plans_pkg
from skytrack.plans import registry

from .frames import assert_same, duck

SQL_DIR = os.path.dirname(plans_pkg.__file__)
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))
ORDERED = {"hourly_stats", "recent_positions"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    job = registry.JOBS[name]
    sql = open(os.path.join(SQL_DIR, f"{name}.sql")).read()
    con = duck(tables)
    rel = con.sql(sql)
    # Timestamps as epoch microseconds on both sides: instants beyond year 9999 are valid results.
    cols = [f'epoch_us("{c}") AS "{c}"' if str(t).startswith("TIMESTAMP") else f'"{c}"'
            for c, t in zip(rel.columns, rel.types)]
    rows = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    assert_same(job(spark, tables), rows, rel.columns, ordered=name in ORDERED)
