"""Operations over each object's fixes in time order.

An object may hold a large share of all rows, so no step sorts one object's
whole history in one task. Rows are windowed per object and UTC day (a day
holds at most 86,400 distinct seconds of one object), and the first row of
each day takes its predecessor from the last row of the object's previous
day, found in a small per-day summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import lon_jump
from ..functions.keys import event_day


def with_previous(df: DataFrame, cols, key: str = "id", order=("ts_unix", "record_id"),
                  bucket: Column | None = None) -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the value on the previous row of
    the same ``key`` in ``order`` (NULL on an object's first row).

    ``bucket`` splits each object's rows into ordered chunks (default: the UTC
    event day of ``ts_unix``); it must be non-decreasing along ``order``.

    One scan and one shuffle of the rows: they are windowed per (key, bucket);
    the last row of each bucket (found with ``lead`` in the same window) is
    shifted to the object's next bucket in a small per-bucket table, which is
    joined back on the same (key, bucket) partitioning, so the rows are not
    shuffled again. A NULL key is one group, carried by a non-NULL surrogate.
    """
    cols = list(cols)
    order_cols = [F.col(c) for c in order]
    b = bucket if bucket is not None else event_day(order[0])
    base = (df.withColumn("_bucket", b)
            .withColumn("_k", F.coalesce(F.col(key), F.lit(0).cast(df.schema[key].dataType)))
            .withColumn("_knull", F.col(key).isNull()))
    parts = ["_k", "_knull", "_bucket"]
    w = Window.partitionBy(*parts).orderBy(*order_cols)
    inner = base.withColumn("_first", F.lag(F.lit(1)).over(w).isNull()) \
        .withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    for c in cols:
        inner = inner.withColumn(f"prev_{c}", F.lag(c).over(w))

    # One row per (key, bucket): its last values, moved to the next bucket.
    # The struct keeps every input column, so this branch reads exactly what
    # the main branch reads and Spark reuses one shuffle of the rows for both.
    last = inner.filter("_last").select(*parts, F.struct(*[F.col(c) for c in df.columns]).alias("_vals"))
    carry_w = Window.partitionBy("_k", "_knull").orderBy("_bucket")
    carry = last.select(*parts, F.lag("_vals").over(carry_w).alias("_carry"))

    out = inner.join(carry, parts, "left")
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop("_k", "_knull", "_carry", "_first", "_last")


def _flag_crossings(pos: DataFrame) -> DataFrame:
    prev = with_previous(pos.select("record_id", "id", "ts_unix", "longitude"), ["longitude"])
    return prev.select("record_id", "id", "ts_unix", "longitude",
                       lon_jump(F.col("longitude"), F.col("prev_longitude")).alias("crossed"),
                       "_bucket")


def dateline_crossings(pos: DataFrame) -> DataFrame:
    """Flag each fix whose longitude jumped more than 180 degrees from the
    object's previous fix (time order, ties by record_id; NULL id one group).
    A fix with a NULL longitude is never flagged but still counts as the
    previous fix of its successor."""
    return _flag_crossings(pos).drop("_bucket")


def daily_dateline_crossings(pos: DataFrame) -> DataFrame:
    """Per object and UTC day: fixes and dateline crossings, comparing each
    day's first fix with the previous day's last."""
    flagged = _flag_crossings(pos)
    return (flagged.groupBy("id", "_bucket")
            .agg(F.count(F.lit(1)).alias("fixes"), F.count_if("crossed").alias("crossings"))
            .select("id", (F.col("_bucket") * F.lit(86400)).cast("long").alias("day_start"),
                    "fixes", "crossings"))


def equator_crossing_period(pos: DataFrame, max_gap_s: int = 21600) -> DataFrame:
    """Per object: northbound equator crossings and the median time between
    consecutive ones (gaps longer than ``max_gap_s`` are reporting pauses and
    are skipped), in minutes."""
    rows = pos.filter(F.col("latitude").isNotNull()).select("id", "record_id", "ts_unix", "latitude")
    prev = with_previous(rows, ["latitude"])
    north = prev.filter((F.col("latitude") >= 0) & (F.col("prev_latitude") < 0)).select("id", "ts_unix")
    # One row per crossing: a few per orbit, so this window stays small.
    w = Window.partitionBy("id").orderBy("ts_unix")
    gaps = north.withColumn("gap", F.col("ts_unix") - F.lag("ts_unix").over(w))
    per_id = (gaps.groupBy("id")
              .agg(F.count(F.lit(1)).alias("crossings"),
                   F.count_if(F.col("gap") <= max_gap_s).alias("gaps"),
                   F.median(F.when(F.col("gap") <= max_gap_s, F.col("gap"))).alias("_median")))
    ids = pos.select("id").distinct()
    return (ids.join(per_id, ids["id"].eqNullSafe(per_id["id"]), "left")
            .select(ids["id"],
                    F.coalesce(per_id["crossings"], F.lit(0)).cast("long").alias("crossings"),
                    F.coalesce(per_id["gaps"], F.lit(0)).cast("long").alias("gaps"),
                    (per_id["_median"] / F.lit(60.0)).alias("period_min")))


def feed_gaps(pos: DataFrame, gap_s: int = 60) -> DataFrame:
    """Silences longer than ``gap_s`` between consecutive distinct event
    seconds of each object (NULL ids ignored)."""
    rows = pos.filter(F.col("id").isNotNull()).select("id", "record_id", "ts_unix")
    prev = with_previous(rows, ["ts_unix"], order=("ts_unix", "record_id"))
    gaps = prev.filter(F.col("ts_unix") - F.col("prev_ts_unix") > gap_s)
    return gaps.select("id", F.col("prev_ts_unix").alias("gap_start"), F.col("ts_unix").alias("gap_end"),
                       (F.col("ts_unix") - F.col("prev_ts_unix")).alias("gap_seconds"))


def orbital_period(pos: DataFrame, n: int = 100, min_rows: int = 10, default_min: float = 92.68) -> DataFrame:
    """A quick period estimate per object for display: over its newest ``n`` fixes,
    the sample's time span in minutes if it has at least ``min_rows`` rows and
    crosses the dateline, else ``default_min``."""
    w_new = Window.partitionBy("id").orderBy(F.col("ts_unix").desc(), F.col("record_id").asc())
    sample = (pos.select("id", "record_id", "ts_unix", "longitude")
              .withColumn("_rank", F.row_number().over(w_new)).filter(F.col("_rank") <= int(n)))
    # At most n rows per object from here on.
    w_old = Window.partitionBy("id").orderBy(F.col("ts_unix").asc(), F.col("record_id").asc())
    flagged = sample.withColumn("_crossed", lon_jump(F.col("longitude"), F.lag("longitude").over(w_old)))
    agg = flagged.groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("sample_rows"),
        F.count_if("_crossed").cast("int").alias("crossings"),
        F.min("ts_unix").alias("_first"), F.max("ts_unix").alias("_last"))
    period = F.when((F.col("sample_rows") >= min_rows) & (F.col("crossings") >= 1),
                    (F.col("_last") - F.col("_first")) / F.lit(60.0)).otherwise(F.lit(float(default_min)))
    return agg.select("id", "sample_rows", "crossings", period.alias("period_min"))
