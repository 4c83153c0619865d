"""The coverage map at the poles and the dateline."""

from skytrack.operators.coverage import coverage_revisit_map

from .rows import fix, positions_df

T = 1_750_000_000


def seen(spark, rows):
    cells = coverage_revisit_map(positions_df(spark, rows)).collect()
    assert len(cells) == 64_800
    return {(c["cell_lat"], c["cell_lon"]): tuple(c)[2:] for c in cells if c["fixes"]}


def test_view_reaches_over_pole_and_dateline(spark):
    polar = seen(spark, [fix(lat=90.0, lon=12.0)])
    assert polar.keys() == {(lat, lon) for lat in range(85, 90) for lon in range(-180, 180)}
    edge = seen(spark, [fix(lat=0.0, lon=180.0)])
    assert edge == seen(spark, [fix(lat=0.0, lon=-180.0)]) and {(0, 179), (0, -180), (3, 178)} <= edge.keys() and (0, 174) not in edge


def test_counts_and_gaps(spark):
    rows = [fix(id=1, ts=T), fix(id=1, ts=T, record_id="again"), fix(id=2, ts=T + 50), fix(id=2, ts=T + 200_000), fix(id=3, ts=T + 200_010),
            fix(id=None, ts=T + 5), fix(id=4, lat=None, ts=T + 6), fix(id=5, ts=0), fix(id=6, lat=91.0, ts=T + 7)]
    assert seen(spark, rows)[10, 20] == (5, 3, T + 200_010, 199_950)
    assert seen(spark, rows[:2])[10, 20] == (2, 1, T, None)


def test_objects_and_gaps_across_ranges(spark):
    # Object 1 has nearly all fixes, so that several ranges share it, and a second has many objects.
    rows = [fix(id=1, ts=T + 3 * i, record_id=f"a{i}") for i in range(3000)] + [fix(id=i, ts=T + 20_000, record_id=f"b{i}") for i in range(500)]
    assert seen(spark, rows)[10, 20] == (3500, 500, T + 20_000, 20_000 - 3 * 2999)


def test_only_fixes_are_shuffled(spark):
    # A fix at the pole has 1,800 cells in view.
    plan = coverage_revisit_map(positions_df(spark, [fix(lat=90.0)]))._jdf.queryExecution().optimizedPlan().toString()
    exchanged = [i for i, line in enumerate(plan.splitlines()) if "RepartitionByExpression" in line]
    exploded = [i for i, line in enumerate(plan.splitlines()) if "Generate explode" in line]
    summarised = [i for i, line in enumerate(plan.splitlines()) if "MapInArrow" in line]
    assert len(exchanged) == len(exploded) == len(summarised) == 2
    assert all(m < e < x for m, e, x in zip(summarised, exploded, exchanged))
