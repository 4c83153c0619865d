"""Passes of objects over the locations of a grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import is_number
from .regions import cells_of_boxes, in_box, with_cell
from .sequence import with_previous


def location_passes(pos: DataFrame, boxes: DataFrame, gap_s: int = 60) -> DataFrame:
    """One row for each pass of an object over a box: when it entered and left, and its fixes there.

    A pass is a run of an object's consecutive fixes inside the box, none more
    than ``gap_s`` seconds after the one before. Overlapping boxes count each on
    their own. Fixes without an id or a place are left out; of several in one
    second the one with the least record_id counts.

    Fixes are put in order per object, box and UTC day. What then runs over an
    object's whole history has one row for each pass and day.
    """
    usable = pos.filter(F.col("id").isNotNull() & is_number("latitude") & is_number("longitude"))
    place = F.min_by(F.struct("latitude", "longitude"), "record_id").alias("_place")
    fixes = usable.groupBy("id", "ts_unix").agg(place).select("id", "ts_unix", "_place.*")
    fixes = with_previous(fixes, ["ts_unix", "latitude", "longitude"], order=("ts_unix",))

    near = with_cell(fixes).join(cells_of_boxes(boxes), ["_lat", "_lon"])
    inside = near.filter(in_box(F.col("_box"), F.col("latitude"), F.col("longitude")))
    goes_on = (in_box(F.col("_box"), F.col("prev_latitude"), F.col("prev_longitude"))
               & (F.col("ts_unix") - F.col("prev_ts_unix") <= int(gap_s)))
    inside = inside.select("id", "_box.region_id", "_box.region_name", "_bucket", "ts_unix",
                           F.when(~F.coalesce(goes_on, F.lit(False)), F.col("ts_unix")).alias("_start"))

    # NULL where the pass began on an earlier day.
    day = Window.partitionBy("id", "region_id", "_bucket").orderBy("ts_unix")
    inside = inside.withColumn("_entered", F.last("_start", ignorenulls=True).over(day))
    parts = inside.groupBy("id", "region_id", "_bucket", "_entered").agg(
        F.first("region_name").alias("region_name"), F.max("ts_unix").alias("left_ts"), F.count(F.lit(1)).alias("fixes"))
    history = Window.partitionBy("id", "region_id").orderBy("left_ts")
    parts = parts.withColumn("entered_ts", F.last("_entered", ignorenulls=True).over(history))
    passes = parts.groupBy("id", "region_id", "entered_ts").agg(
        F.first("region_name").alias("region_name"), F.max("left_ts").alias("left_ts"), F.sum("fixes").alias("fixes"))
    return passes.select("id", "region_id", "region_name", "entered_ts", "left_ts",
                         (F.col("left_ts") - F.col("entered_ts")).alias("duration_s"), "fixes")
