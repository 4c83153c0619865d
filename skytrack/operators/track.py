"""Where objects are: newest fixes, recent tracks and time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import POSITIONS_COLUMNS

TRACK_COLUMNS = ["record_id", "id", "latitude", "longitude", "altitude_km", "velocity_kmh", "ts_unix"]


def trailing_window(pos: DataFrame, as_of: int, seconds: int) -> DataFrame:
    """Rows with ``ts_unix > as_of - seconds``; no upper bound, so future rows stay.

    ``as_of`` is a literal, so the bound is constant-folded and pushed into
    the Parquet scan.
    """
    return pos.filter(F.col("ts_unix") > F.lit(int(as_of) - int(seconds)))


def _newest_first():
    return [F.col("ts_unix").desc(), F.col("id").asc_nulls_last(), F.col("record_id").asc()]


def latest_position(pos: DataFrame) -> DataFrame:
    """The one newest row: greatest ``ts_unix``, ties to the smallest id (NULL last).

    A top-1 sort: every task keeps only its own best row before the merge.
    """
    return pos.orderBy(*_newest_first()).limit(1).select(*pos.columns)


def newest_row_key():
    """Ordering key whose minimum is the newest row: greatest ts, then smallest record_id.

    ``bitwise_not`` reverses the order of a long without overflow.
    """
    return F.struct(F.bitwise_not(F.col("ts_unix")), F.col("record_id"))


def fleet_latest_positions(pos: DataFrame, by=("id",)) -> DataFrame:
    """Per object (NULL id one group) its newest row, all columns.

    One aggregation with map-side partial results, so even an object holding
    a third of all rows is reduced to one row per task before the shuffle.
    """
    by = list(by)
    cols = [c for c in pos.columns if c not in by]
    row = F.min_by(F.struct(*[F.col(c) for c in cols]), newest_row_key())
    return (pos.groupBy(*by).agg(row.alias("_r"))
            .select(*by, *[F.col(f"_r.{c}").alias(c) for c in cols])
            .select(*pos.columns))


def recent_positions(pos: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` rows of the whole table with a 1-based ``recency_rank``."""
    top = pos.select(*TRACK_COLUMNS).orderBy(*_newest_first()).limit(int(n))
    # The window runs over at most n rows.
    rank = F.row_number().over(Window.orderBy(*_newest_first()))
    return top.withColumn("recency_rank", rank.cast("int"))


def _per_object_newest(pos: DataFrame, n: int, by) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.col("ts_unix").desc(), F.col("record_id").asc())
    # A rank filter lets Spark cut each group to n rows inside every map task
    # (WindowGroupLimit) before the shuffle.
    return pos.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= int(n))


def fleet_recent_positions(pos: DataFrame, n: int = 100, by=("id",)) -> DataFrame:
    """The newest ``n`` rows of every object with a 1-based ``recency_rank``."""
    ranked = _per_object_newest(pos.select(*TRACK_COLUMNS), n, list(by))
    return ranked.select(*TRACK_COLUMNS, F.col("_rank").cast("int").alias("recency_rank"))


def recent_series(pos: DataFrame, n: int = 100, by=("id",)) -> DataFrame:
    """Altitude and velocity of each object's newest ``n`` fixes; ``idx`` 0 is the newest."""
    ranked = _per_object_newest(pos.select("id", "record_id", "altitude_km", "velocity_kmh", "ts_unix"),
                                n, list(by))
    return ranked.select("id", (F.col("_rank") - 1).cast("int").alias("idx"),
                         "altitude_km", "velocity_kmh", "ts_unix")


def positions_columns(df: DataFrame) -> DataFrame:
    """The ten stored columns in their fixed order."""
    return df.select(*POSITIONS_COLUMNS)
