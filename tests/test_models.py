import math

from pyspark.sql import functions as F

from skytrack.operators import models

from .rows import fix, positions_df

T = 1_750_000_000
OMEGA_E = models.EARTH_ROTATION_RAD_S


def circular_orbit(oid, incl_deg, period_s, n, step, raan=0.3, u0=0.1):
    """Ground track of a circular orbit on a rotating Earth."""
    rows = []
    i = math.radians(incl_deg)
    for k in range(n):
        t = T + k * step
        u = u0 + 2 * math.pi * (t - T) / period_s
        x = math.cos(raan) * math.cos(u) - math.sin(raan) * math.sin(u) * math.cos(i)
        y = math.sin(raan) * math.cos(u) + math.cos(raan) * math.sin(u) * math.cos(i)
        z = math.sin(u) * math.sin(i)
        g = -(OMEGA_E * t % (2 * math.pi))
        xe, ye = x * math.cos(g) - y * math.sin(g), x * math.sin(g) + y * math.cos(g)
        lat, lon = math.degrees(math.asin(z)), math.degrees(math.atan2(ye, xe))
        rows.append(fix(id=oid, ts=t, lat=lat, lon=lon, alt=420.0))
    return rows


def test_orbit_fit_recovers_inclination_and_period(spark):
    rows = circular_orbit(1, 51.6, 5556, 400, 60)
    r = models.orbit_element_fit(positions_df(spark, rows)).first()
    assert abs(r["inclination_deg"] - 51.6) < 0.01
    assert abs(r["period_min"] - 5556 / 60) < 0.01
    assert abs(r["phase_deg"] - (math.degrees(0.1) + 360 * 399 * 60 / 5556) % 360) < 0.01
    assert abs(r["kepler_period_min"] - 92.8) < 1.0


def test_orbits_of_the_table_agree_with_kepler(spark, sf001):
    from skytrack.sources.tables import positions_table
    pos = positions_table(spark, sf001)
    fits = [r for r in models.orbit_element_fit(pos).collect() if r["pairs"]]
    errors = sorted(abs(r["period_min"] / r["kepler_period_min"] - 1) for r in fits if r["kepler_period_min"])
    assert len(fits) >= 0.95 * pos.select("id").distinct().count()
    assert errors[len(errors) // 2] < 0.01 and errors[int(0.95 * len(errors))] < 0.05
    forecast = models.position_forecast(pos)
    assert forecast.count() == pos.filter("id is not null and latitude is not null and ts_unix between 1 and 4102444799").select("id").distinct().count()
    assert forecast.filter("from_ts >= 4102444800").count() == 0


def test_forecast_over_a_gap_of_several_orbits(spark):
    rows = circular_orbit(1, 51.6, 5573, 6, 9000)
    f = models.position_forecast(positions_df(spark, rows[:5] + [fix(id=1, ts=T * 1000)]), horizon_s=9000).first()
    assert _great_circle_deg(f["latitude"], f["longitude"], rows[5][4], rows[5][5]) < 0.01


def test_forecast_follows_a_circular_orbit(spark):
    rows = circular_orbit(1, 51.6, 5556, 30, 30)
    held_out = rows[-1]
    known = positions_df(spark, rows[:-1])
    f = models.position_forecast(known, horizon_s=held_out[2] - rows[-2][2]).first()
    assert f["target_ts"] == held_out[2]
    assert abs(f["latitude"] - held_out[4]) < 1e-6
    d_lon = (f["longitude"] - held_out[5] + 180) % 360 - 180
    assert abs(d_lon) < 1e-6


def test_visibility_classifier_learns_terminator(spark):
    import random
    rng = random.Random(2)
    rows = []
    for k in range(3000):
        ts = T + rng.randint(0, 86400 * 3)
        lat, lon = rng.uniform(-70, 70), rng.uniform(-180, 180)
        sun_lon = 180 - (ts % 86400) / 86400 * 360
        cos_angle = math.cos(math.radians(lat)) * math.cos(math.radians(lon - sun_lon))
        vis = ("daylight" if cos_angle > -0.2 else "eclipsed") if k % 10 else None
        rows.append(fix(record_id=f"v{k}", ts=ts, lat=lat, lon=lon, vis=vis))
    rows += [fix(record_id="ms", ts=T * 1000, vis=None), fix(record_id="nowhere", lat=None, lon=None, vis=None),
             fix(record_id="odd text", vis=" Daylight?")]
    out = models.visibility_classifier(positions_df(spark, rows))
    acc = out.first()["held_out_accuracy"]
    assert acc > 0.95
    filled = out.filter(F.col("source") == "predicted").count()
    assert filled == 300 and out.count() == len(rows)
    odd = {r["record_id"]: (r["visibility_filled"], r["source"]) for r in out.filter("record_id not like 'v%'").collect()}
    assert odd == {"ms": (None, "unknown"), "nowhere": (None, "unknown"), "odd text": (" Daylight?", "reported")}


def _great_circle_deg(a_lat, a_lon, b_lat, b_lon):
    la1, lo1, la2, lo2 = map(math.radians, (a_lat, a_lon, b_lat, b_lon))
    c = math.sin(la1) * math.sin(la2) + math.cos(la1) * math.cos(la2) * math.cos(lo1 - lo2)
    return math.degrees(math.acos(max(-1.0, min(1.0, c))))


def test_forecast_predicts_held_out_newest_fixes(spark, sf001):
    from pyspark.sql import Window
    from skytrack.sources.tables import positions_table
    pos = positions_table(spark, sf001)
    usable = "id IS NOT NULL AND latitude IS NOT NULL AND ts_unix > 0 AND ts_unix < 4102444800"
    odd = pos.filter(f"NOT coalesce({usable}, false)")
    ranked = pos.filter(usable).withColumn("_r", F.row_number().over(Window.partitionBy("id").orderBy(F.col("ts_unix").desc())))
    hidden = {r["id"]: r for r in ranked.filter("_r = 1").collect()}
    known = ranked.filter("_r > 1").drop("_r")
    newest_known = {r[0]: r[1] for r in known.groupBy("id").agg(F.max("ts_unix")).collect()}
    by_gap = {}
    for oid, t in newest_known.items():
        gap = hidden[oid]["ts_unix"] - t
        if 0 < gap <= 600:
            by_gap.setdefault(gap, []).append(oid)
    errors = []
    for gap, ids in by_gap.items():
        for r in models.position_forecast(known.unionByName(odd).filter(F.col("id").isin(ids)), horizon_s=gap).collect():
            h = hidden[r["id"]]
            errors.append(_great_circle_deg(r["latitude"], r["longitude"], h["latitude"], h["longitude"]))
    errors.sort()
    assert len(errors) >= 10
    assert errors[int(0.9 * (len(errors) - 1))] < 0.05


def test_visibility_classifier_held_out_accuracy_on_the_table(spark, sf001):
    from skytrack.sources.tables import positions_table
    _, accuracy = models.train_visibility_model(positions_table(spark, sf001))
    assert accuracy > 0.95
