from skytrack.operators.faults import track_faults

from .rows import fix, positions_df
from .test_models import T, circular_orbit


def moved(row, degrees):
    return (*row[:4], row[4] + degrees, *row[5:])


def test_only_fixes_off_the_track_are_faults(spark):
    # Forty minutes on either side of midnight, a fix a minute, for a low and a high orbit.
    start = (T // 86400 + 1) * 86400 - 2400
    first = (start - T) // 60
    rows = [r for oid, period in ((1, 5556), (2, 86164)) for r in circular_orbit(oid, 51.6, period, first + 80, 60)[first:]]
    bad = {10, 39, 42, 79, 80, 130}  # corrupted on purpose, among them the last and the first of a track
    rows = [moved(r, -3.0 if r[4] > 0 else 3.0) if k in bad else r for k, r in enumerate(rows)]
    odd = [fix(id=None, ts=start), fix(id=1, ts=start + 30, lat=None), fix(id=1, ts=start + 31, lat=95.0), fix(id=3, ts=start), fix(id=1, ts=start * 1000)]
    got = {r["record_id"]: r["is_fault"] for r in track_faults(positions_df(spark, rows + odd)).collect()}
    assert len(got) == len(rows) + len(odd)
    assert {k for k, fault in got.items() if fault} == {rows[k][0] for k in bad} | {odd[2][0]}


def test_an_empty_table_has_no_faults(spark):
    assert track_faults(positions_df(spark, [])).count() == 0
