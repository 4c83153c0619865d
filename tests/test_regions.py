import random

import pytest

from skytrack.operators import regions

from .rows import fix, positions_df

BOXES = [  # made-up grid: a whole-band box, split bands with gaps, one overlapping box
    (1, "Cap", 60.0, 90.0, None, None),
    (2, "West", 0.0, 30.0, -180.0, -60.0),
    (3, "East", 0.0, 30.0, 0.0, 120.0),
    (5, "Overlap", 10.0, 30.0, 100.0, 150.0),
    (4, "South", -30.0, 0.0, -180.0, 180.0),
]


def brute(lat, lon, boxes):
    import math
    if lat is None or math.isnan(lat):
        return "Unknown"
    lon_ok = lon is not None and not math.isnan(lon)
    for b in sorted(boxes):
        if b[2] <= lat < b[3] and ((b[4] is None and b[5] is None) or (lon_ok and b[4] <= lon < b[5])):
            return b[1]
    return "Ocean" if any(b[2] <= lat < b[3] for b in boxes) else "Unknown"


def made_up_grid(n):
    """Boxes of any size, some beyond the poles, some whole bands."""
    rng = random.Random(n)
    out = []
    for i in range(n):
        lat, lon = rng.uniform(-110, 100), rng.uniform(-190, 150)
        bounds = (None, None) if i % 50 == 7 else (lon, lon + rng.uniform(1, 40))
        out.append((i, f"Box {i}", lat, lat + rng.uniform(0.1, 4), *bounds))
    return out


@pytest.mark.parametrize("grid", [BOXES, made_up_grid(21), made_up_grid(1000), [(1, "Polar", 90.0, 100.0, None, None)]])
def test_region_lookup_matches_brute_force(spark, grid):
    rng = random.Random(11)
    pts = [(rng.uniform(-95, 95), rng.uniform(-185, 185)) for _ in range(300)]
    pts += [(rng.uniform(-120, 120), rng.uniform(-185, 185)) for _ in range(200)]
    pts += [(None, 1.0), (float("nan"), 1.0), (15.0, None), (15.0, float("nan")), (70.0, None), (90.0, 0.0),
            (15.0, 110.0), (29.9999, -60.0), (0.0, -60.0), (-30.0, 180.0)]
    rows = [fix(record_id=f"p{i}", lat=a, lon=b) for i, (a, b) in enumerate(pts)]
    boxes = spark.createDataFrame(grid, "region_id int, region_name string, lat_lo double, lat_hi double, "
                                        "lon_lo double, lon_hi double")
    got = {r["record_id"]: r["region"] for r in regions.region_lookup(positions_df(spark, rows), boxes).collect()}
    want = {f"p{i}": brute(a, b, grid) for i, (a, b) in enumerate(pts)}
    assert got == want


def test_a_fix_meets_only_the_boxes_of_its_cell(spark):
    # 40,000 boxes of a tenth of a degree, under two layers that cover them all.
    tile = "id div 200 / 10D as lat_lo, (id div 200 + 1) / 10D as lat_hi, id % 200 / 10D as lon_lo, (id % 200 + 1) / 10D as lon_hi"
    tiles = spark.range(40_000).selectExpr("cast(id as int) as region_id", "concat('Tile ', id) as region_name", *tile.split(", "))
    layers = spark.createDataFrame([(50_000 + i, f"Layer {i}", -10.0, 30.0, None, None) for i in range(300)], tiles.schema)
    cells = regions.boxes_by_cell(tiles.union(layers)).selectExpr("max(size(_boxes)) as most", "count(*) as cells").first()
    assert (cells["most"], cells["cells"]) == (101, 40 * 363)
    bands = regions.bands_by_degree(tiles.union(layers)).selectExpr("max(size(_bands)) as most").first()
    assert bands["most"] == 1


def test_region_traffic_counts(spark):
    boxes = spark.createDataFrame(BOXES, "region_id int, region_name string, lat_lo double, lat_hi double, "
                                         "lon_lo double, lon_hi double")
    t = 1_750_000_000
    rows = [fix(id=1, ts=t - 10, lat=70.0), fix(id=2, ts=t - 20, lat=70.0), fix(id=2, ts=t - 30, lat=70.0),
            fix(id=None, ts=t - 40, lat=70.0), fix(id=3, ts=t - 90000, lat=70.0), fix(id=3, ts=t, lat=95.0)]
    got = {r["region"]: (r["fixes"], r["objects"]) for r in regions.region_traffic(positions_df(spark, rows), boxes, t).collect()}
    assert got == {"Cap": (4, 2), "Unknown": (1, 1)}
