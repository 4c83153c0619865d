"""Keys and time columns derived from an object id and an event second."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch seconds Spark's microsecond timestamps can hold.
MAX_TIMESTAMP_SECONDS = 9223372036854


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def record_key(id_col="id", ts_col="timestamp") -> Column:
    """Natural key ``<id>_<epoch second>``; NULL when either part is NULL, never partial."""
    return F.concat(_c(id_col).cast("string"), F.lit("_"), _c(ts_col).cast("string"))


def event_time(ts_col="ts_unix") -> Column:
    """Epoch seconds to a UTC instant; NULL when NULL or outside the representable range."""
    ts = _c(ts_col)
    return F.when(ts.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), F.timestamp_seconds(ts))


def second_of_day(ts_col="ts_unix") -> Column:
    """Seconds since UTC midnight, 0..86399, also for negative epoch values."""
    return F.pmod(_c(ts_col), F.lit(86400))


def hour_start(ts_col="ts_unix") -> Column:
    """Start of the dated UTC hour holding the event second."""
    ts = _c(ts_col)
    return ts - F.pmod(ts, F.lit(3600))


def day_start(ts_col="ts_unix") -> Column:
    """Start of the UTC day holding the event second."""
    ts = _c(ts_col)
    return ts - F.pmod(ts, F.lit(86400))


def event_day(ts_col="ts_unix") -> Column:
    """UTC day number, floor(ts / 86400), also for negative and far-future values."""
    return (day_start(ts_col) / F.lit(86400)).cast("long")


def hour_label(ts_col="ts_unix") -> Column:
    """Hour of day as ``HH:00`` text in UTC, without the date."""
    hour = (second_of_day(ts_col) / F.lit(3600)).cast("int")
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def plausible_second(ts="ts_unix") -> Column:
    """Whether an event time is a second from 1970 to 2099, and not 0 or a millisecond value."""
    return (F.col(ts) > 0) & (F.col(ts) < 4102444800)
