"""Fitted models of the fleet's motion and lighting.

* ``orbit_element_fit``: inclination, period and phase per object.
* ``visibility_classifier``: day/eclipse from position and time, learned from
  reported labels with Spark ML, used to fill missing visibility.
* ``position_forecast``: each object's position at a future instant by
  propagating a circular orbit through its two newest fixes.

All of it is Column arithmetic, aggregations and Spark ML; no per-row Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, is_number
from ..functions.keys import plausible_second, second_of_day
from .sequence import with_previous

EARTH_MU_KM3_S2 = 398600.4418        # Earth's gravitational parameter
EARTH_ROTATION_RAD_S = 7.2921159e-5  # sidereal rotation rate
SECONDS_PER_DAY = 86400.0


# Orbit elements.

def _unit(lat: Column, lon: Column):
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _rotate_z(v, angle: Column):
    x, y, z = v
    c, s = F.cos(angle), F.sin(angle)
    return x * c - y * s, x * s + y * c, z


def _cross(a, b):
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def _dot(a, b):
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _earth_angle(ts: Column) -> Column:
    return F.lit(EARTH_ROTATION_RAD_S) * ts % (2 * math.pi)


def _kepler_rate(altitude_km: Column) -> Column:
    """Radians a second on a circular orbit at this altitude."""
    a = F.lit(EARTH_RADIUS_KM) + altitude_km
    return F.sqrt(F.lit(EARTH_MU_KM3_S2) / (a * a * a))


def _columns(*names: str):
    return tuple(F.col(n) for n in names)


def _with_orbit(pairs: DataFrame, a, b) -> DataFrame:
    """Add the circular orbit through two fixes of one object, ``b`` the later one.

    New columns: the inertial unit vector of ``b`` (``_bx``, ``_by``, ``_bz``),
    the orbit's unit normal (``_nx``, ``_ny``, ``_nz``), its length before
    scaling (``_length``) and the angular rate (``_rate``). Two fixes leave
    open which way round and how many times the object went between them; of
    all possible angles the one closest to what Kepler's law gives for the
    altitude is taken. Without an altitude it is the shortest way. All are NULL
    for fixes of the same second or place.

    Each step is a projection of its own, so that no term is written out again
    in all terms that use it.
    """
    ra = _rotate_z(_unit(a["latitude"], a["longitude"]), _earth_angle(a["ts_unix"]))
    rb = _rotate_z(_unit(b["latitude"], b["longitude"]), _earth_angle(b["ts_unix"]))
    seconds = F.when(b["ts_unix"] > a["ts_unix"], b["ts_unix"] - a["ts_unix"])
    pairs = pairs.withColumns(dict(zip(("_ax", "_ay", "_az", "_bx", "_by", "_bz"), ra + rb))
                              | {"_seconds": seconds, "_kepler": _kepler_rate(b["altitude_km"]) * seconds})
    ra, rb, normal = _columns("_ax", "_ay", "_az"), _columns("_bx", "_by", "_bz"), _columns("_nx", "_ny", "_nz")
    pairs = pairs.withColumns(dict(zip(("_nx", "_ny", "_nz"), _cross(ra, rb))) | {"_dot": _dot(ra, rb)})
    pairs = pairs.withColumn("_squared", _dot(normal, normal))
    pairs = pairs.withColumn("_length", F.when(F.col("_squared") > 1e-20, F.sqrt("_squared")))
    pairs = pairs.withColumn("_angle", F.atan2("_length", "_dot"))
    pairs = pairs.withColumn("_likely", F.coalesce("_kepler", "_angle"))
    angle, likely, turn = F.col("_angle"), F.col("_likely"), F.lit(2 * math.pi)
    pairs = pairs.withColumns({
        "_onward": angle + turn * F.greatest(F.round((likely - angle) / turn), F.lit(0.0)),
        "_around": -angle + turn * F.greatest(F.round((likely + angle) / turn), F.lit(1.0))})
    pairs = pairs.withColumn("_forward", F.abs(F.col("_onward") - likely) <= F.abs(F.col("_around") - likely))
    scale = F.when(F.col("_forward"), F.col("_length")).otherwise(-F.col("_length"))
    swept = F.when(F.col("_forward"), F.col("_onward")).otherwise(F.col("_around"))
    return pairs.withColumns({n: F.col(n) / scale for n in ("_nx", "_ny", "_nz")} | {"_rate": swept / F.col("_seconds")})


def _fixes(pos: DataFrame) -> DataFrame:
    """Fixes with an object, a plausible second and a place on Earth."""
    return pos.filter(F.col("id").isNotNull() & plausible_second() & is_number("latitude") & is_number("longitude")
                      & (F.abs("latitude") <= 90))


def orbit_element_fit(pos: DataFrame) -> DataFrame:
    """Per object: inclination, period and the newest fix's phase on its orbit.

    Every two consecutive fixes give an orbit plane and an angular rate; an
    object's elements are the medians over its pairs, so single bad fixes do
    not matter. ``phase_deg`` is the argument of latitude (the angle from the
    northbound equator crossing) at ``epoch_ts``, the newest fix. Beside them
    stands the Kepler period of a circular orbit at the mean altitude. Objects
    with a single usable fix have no elements.
    """
    rows = _fixes(pos).select("id", "record_id", "ts_unix", "latitude", "longitude", "altitude_km")
    pairs = with_previous(rows, ["ts_unix", "latitude", "longitude"])
    a = {c: F.col(f"prev_{c}") for c in ("ts_unix", "latitude", "longitude")}
    b = {c: F.col(c) for c in ("ts_unix", "latitude", "longitude", "altitude_km")}
    pairs = _with_orbit(pairs, a, b)
    incl = F.acos(F.least(F.greatest(F.col("_nz"), F.lit(-1.0)), F.lit(1.0)))
    # From the ascending node (z x normal) to the fix, around the normal.
    phase = F.atan2(F.col("_bz"), F.col("_nx") * F.col("_by") - F.col("_ny") * F.col("_bx"))
    fit = pairs.select("id", "ts_unix", "altitude_km", F.when(F.col("_rate").isNotNull(), incl).alias("incl"),
                       F.col("_rate").alias("rate"), phase.alias("phase"))
    out = fit.groupBy("id").agg(
        F.count(F.lit(1)).alias("fixes"), F.count("rate").alias("pairs"),
        F.degrees(F.percentile_approx("incl", 0.5, 1000)).alias("inclination_deg"),
        (F.lit(2 * math.pi / 60) / F.percentile_approx("rate", 0.5, 1000)).alias("period_min"),
        F.avg("altitude_km").alias("mean_altitude_km"), F.max("ts_unix").alias("epoch_ts"),
        F.degrees(F.max_by("phase", "ts_unix")).alias("phase_deg"))
    kepler = F.lit(2 * math.pi / 60) / _kepler_rate(F.col("mean_altitude_km"))
    return out.select("id", "fixes", "pairs", "inclination_deg", "period_min", kepler.alias("kepler_period_min"),
                      "mean_altitude_km", "epoch_ts", F.pmod("phase_deg", F.lit(360.0)).alias("phase_deg"))


# Visibility model.

LABELS = ("daylight", "eclipsed")


def normalized_visibility(col="visibility") -> Column:
    """``daylight``/``eclipsed`` from reported text in any case or padding; NULL otherwise."""
    v = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(v.isin(*LABELS), v)


def lighting_features(lat="latitude", lon="longitude", ts="ts_unix") -> Column:
    """Solar-geometry features: the terms of cos(angle to the sub-solar point)
    for any sun declination, so a linear model can place the terminator."""
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    t = second_of_day(ts) / F.lit(SECONDS_PER_DAY) * F.lit(2 * math.pi)
    day_of_year = F.pmod(F.col(ts), F.lit(int(365.25 * 86400))) / F.lit(365.25 * 86400) * F.lit(2 * math.pi)
    terms = [
        F.sin(la), F.cos(la) * F.cos(lo) * F.cos(t), F.cos(la) * F.cos(lo) * F.sin(t),
        F.cos(la) * F.sin(lo) * F.cos(t), F.cos(la) * F.sin(lo) * F.sin(t),
        F.sin(la) * F.cos(day_of_year), F.sin(la) * F.sin(day_of_year),
    ]
    return F.array(*[x.cast("double") for x in terms])


def _with_features(df: DataFrame) -> DataFrame:
    """``df`` with ``usable`` (it has a place and a plausible second) and the model's ``features``."""
    from pyspark.ml.functions import array_to_vector
    usable = is_number("latitude") & is_number("longitude") & F.coalesce(plausible_second(), F.lit(False))
    zeros = F.array(*[F.lit(0.0)] * 7)
    features = F.when(F.col("usable"), lighting_features()).otherwise(zeros)
    return df.withColumn("usable", usable).withColumn("features", array_to_vector(features))


def held_out(record_id: Column, share: float) -> Column:
    """A deterministic ``share`` of rows, chosen by key hash, kept out of training."""
    return F.pmod(F.xxhash64(record_id), F.lit(10000)) < F.lit(int(share * 10000))


def train_visibility_model(pos: DataFrame, test_share: float = 0.2, max_iter: int = 50):
    """Fit a logistic model on rows with a recognisable reported label.

    Returns ``(model, held_out_accuracy)``; the held-out rows never enter
    training.
    """
    from pyspark import StorageLevel
    from pyspark.ml.classification import LogisticRegression
    labelled = (_with_features(pos).withColumn("label_text", normalized_visibility())
                .filter(F.col("usable") & F.col("label_text").isNotNull())
                .withColumn("label", (F.col("label_text") == "daylight").cast("double"))
                .select("record_id", "features", "label"))
    # The optimiser passes over the training rows many times: keep them
    # (memory first, spilling to disk) instead of re-reading the table.
    train = labelled.filter(~held_out(F.col("record_id"), test_share)).persist(StorageLevel.MEMORY_AND_DISK)
    test = labelled.filter(held_out(F.col("record_id"), test_share))
    try:
        model = LogisticRegression(maxIter=max_iter, regParam=0.0).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return model, acc


def visibility_classifier(pos: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Every row's reported visibility, or the model's call where none was reported.

    Columns: record_id, visibility_filled, source (``reported``, ``predicted``,
    or ``unknown`` for a missing value without a place or time to judge by),
    p_daylight (the model's probability where there is a place and time) and
    the held-out accuracy of the model that made the call.
    """
    from pyspark.ml.functions import vector_to_array
    model, acc = train_visibility_model(pos, test_share)
    scored = model.transform(_with_features(pos.select("record_id", "latitude", "longitude", "ts_unix",
                                                       "visibility")))
    predicted = F.when(F.col("usable"), F.when(F.col("prediction") == 1.0, F.lit("daylight")).otherwise(F.lit("eclipsed")))
    source = F.when(F.col("visibility").isNotNull(), F.lit("reported")).when(F.col("usable"), F.lit("predicted"))
    return scored.select(
        "record_id",
        F.coalesce("visibility", predicted).alias("visibility_filled"),
        F.coalesce(source, F.lit("unknown")).alias("source"),
        F.when(F.col("usable"), vector_to_array("probability")[1]).alias("p_daylight"),
        F.lit(acc).cast("double").alias("held_out_accuracy"))


# Forecast.

def position_forecast(pos: DataFrame, horizon_s: int = 600) -> DataFrame:
    """Each object's position ``horizon_s`` seconds after its newest fix.

    The two newest fixes of different seconds give the orbit plane and the
    angular rate. The newest one is moved on along the orbit, then Earth's
    rotation is taken back out to give latitude and longitude. An object with
    fixes of a single second, or that did not move, stays where it is.
    """
    usable = _fixes(pos)
    w = Window.partitionBy("id").orderBy(F.col("ts_unix").desc())
    # Keeps the rows of two seconds per object inside every task before the shuffle.
    newest = usable.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= 2)
    fix = F.struct("ts_unix", "latitude", "longitude", "altitude_km")
    pair = newest.groupBy("id").agg(F.max(fix).alias("b"), F.min(fix).alias("a"))
    pair = _with_orbit(pair, F.col("a"), F.col("b"))
    rb, normal = _columns("_bx", "_by", "_bz"), _columns("_nx", "_ny", "_nz")
    moved = F.col("_rate").isNotNull()
    # Rodrigues rotation of rb about the plane normal.
    theta = F.col("_rate") * F.lit(float(horizon_s))
    turned, along = _cross(normal, rb), _dot(normal, rb)
    ahead = tuple(rb[i] * F.cos(theta) + turned[i] * F.sin(theta) + normal[i] * along * (1 - F.cos(theta)) for i in range(3))
    pair = pair.withColumns(dict(zip(("_x", "_y", "_z"), ahead)))
    target = F.col("b.ts_unix") + F.lit(int(horizon_s))
    place = _rotate_z(_columns("_x", "_y", "_z"), -_earth_angle(target))
    lat = F.degrees(F.asin(F.least(F.greatest(place[2], F.lit(-1.0)), F.lit(1.0))))
    lon = F.degrees(F.atan2(place[1], place[0]))
    return pair.select(
        "id", F.col("b.ts_unix").alias("from_ts"), target.alias("target_ts"),
        F.when(moved, lat).otherwise(F.col("b.latitude")).alias("latitude"),
        F.when(moved, lon).otherwise(F.col("b.longitude")).alias("longitude"), F.col("b.altitude_km").alias("altitude_km"),
        (F.col("_rate") * F.lit(86400.0 / (2 * math.pi))).alias("revs_per_day"))
