"""Per-fix geometry and day/night expressions; every one is a plain Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .keys import second_of_day

EARTH_RADIUS_KM = 6371.0          # mean Earth radius added to altitude
KM_PER_DEGREE = 111.0             # degrees of arc per km used for the footprint ring
NOMINAL_PERIOD_MIN = 92.68        # nominal orbital period in minutes
EQUATOR_KM = 40075.0              # ground distance of one orbit


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(col) -> Column:
    """True for a non-NULL, non-NaN double."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def north_south(lat="latitude") -> Column:
    c = _c(lat)
    return F.when(is_number(c), F.when(c >= 0, F.lit("North")).otherwise(F.lit("South")))


def east_west(lon="longitude") -> Column:
    c = _c(lon)
    return F.when(is_number(c), F.when(c >= 0, F.lit("East")).otherwise(F.lit("West")))


def ns_letter(lat="latitude") -> Column:
    c = _c(lat)
    return F.when(is_number(c), F.when(c >= 0, F.lit("N")).otherwise(F.lit("S")))


def ew_letter(lon="longitude") -> Column:
    c = _c(lon)
    return F.when(is_number(c), F.when(c >= 0, F.lit("E")).otherwise(F.lit("W")))


def abs_degrees(col) -> Column:
    c = _c(col)
    return F.when(is_number(c), F.abs(c))


def radius_km(alt="altitude_km") -> Column:
    """Distance from Earth's centre."""
    return F.lit(EARTH_RADIUS_KM) + _c(alt)


def speed_ms(vel="velocity_kmh") -> Column:
    """km/h to m/s."""
    return _c(vel) / F.lit(3.6)


def sunlight_state(lon="longitude", ts="ts_unix", limit_deg: float = 100.0) -> Column:
    """Rough day/night from longitude and time of day.

    The sub-solar longitude moves 360 degrees a day from 0 at midnight UTC;
    a fix more than ``limit_deg`` away from it is eclipsed. The fold to the
    short way round is applied once, so differences beyond 540 degrees stay
    negative and read as daylight.
    """
    lon_c = _c(lon)
    sun = second_of_day(ts) / F.lit(86400) * F.lit(360)
    d = F.abs(lon_c - sun)
    d = F.when(d > 180, F.lit(360) - d).otherwise(d)
    return F.when(is_number(lon_c),
                  F.when(d > F.lit(limit_deg), F.lit("eclipsed")).otherwise(F.lit("daylight")))


def visibility_flag(vis="visibility") -> Column:
    """Day for display only when the reported text is exactly ``daylight``."""
    return _c(vis).eqNullSafe(F.lit("daylight"))


def ring_points(lat="latitude", lon="longitude", radius=500.0, step_deg=10) -> Column:
    """Array of ``(point_idx, ring_lat, ring_lon)`` structs: a closed footprint ring.

    Points run from 0 to 360 degrees in ``step_deg`` steps, so the first and
    last coincide. Nothing is wrapped or clamped. NULL for rows without a
    usable position or at a pole.
    """
    lat_c, lon_c = _c(lat), _c(lon)
    r = float(radius) / KM_PER_DEGREE
    n_points = int(round(360 / step_deg)) + 1

    def point(i):
        theta = F.radians(i * F.lit(step_deg))
        return F.struct(
            i.cast("int").alias("point_idx"),
            (lat_c + F.lit(r) * F.sin(theta)).alias("ring_lat"),
            (lon_c + F.lit(r) * F.cos(theta) / F.cos(F.radians(lat_c))).alias("ring_lon"),
        )

    usable = is_number(lat_c) & is_number(lon_c) & (F.abs(lat_c) < 90)
    return F.when(usable, F.transform(F.sequence(F.lit(0), F.lit(n_points - 1)), point))


def lon_jump(lon: Column, prev_lon: Column) -> Column:
    """True when consecutive longitudes differ by more than 180 degrees (a dateline jump)."""
    return F.when(is_number(lon) & is_number(prev_lon), F.abs(lon - prev_lon) > 180).otherwise(F.lit(False))
