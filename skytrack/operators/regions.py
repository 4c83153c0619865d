"""Region labels for fixes: the built-in grid, or a caller's table of boxes.

A box holds a fix when ``lat_lo <= latitude < lat_hi`` and either both of its
longitude bounds are NULL (the whole band) or ``lon_lo <= longitude < lon_hi``.
The label is the containing box with the smallest ``region_id``; ``Ocean``
when only a box's latitude band holds the fix; else ``Unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import is_number
from ..functions.regions import OCEAN, UNKNOWN, default_region
from .track import trailing_window

NO_LONGITUDE = 999           # the cell of fixes without a longitude


def region_lookup_default_grid(pos: DataFrame, out: str = "region") -> DataFrame:
    """Add the built-in grid's label as ``out``."""
    return pos.withColumn(out, default_region("latitude", "longitude"))


def latitude_degree(lat: Column) -> Column:
    """The whole degree of a latitude; all beyond the poles share one on each side."""
    return F.greatest(F.least(F.floor(lat), F.lit(90)), F.lit(-91)).cast("int")


def longitude_degree(lon: Column) -> Column:
    """The whole degree of a longitude; all beyond the date line share one on each side."""
    return F.greatest(F.least(F.floor(lon), F.lit(180)), F.lit(-181)).cast("int")


def last_degree(end: Column) -> Column:
    """The last whole degree that reaches below ``end``."""
    return F.ceil(end) - 1


def cells_of_boxes(boxes: DataFrame) -> DataFrame:
    """``_lat``, ``_lon`` and ``_box`` for every cell of a degree each way that a box reaches into.

    Boxes over the whole band are also in the cells of fixes without a longitude.
    """
    whole = F.col("lon_lo").isNull() & F.col("lon_hi").isNull()
    named = boxes.filter((F.col("lat_lo") < F.col("lat_hi")) & (whole | (F.col("lon_lo") < F.col("lon_hi"))))
    box = F.struct("region_id", "region_name", "lat_lo", "lat_hi", "lon_lo", "lon_hi").alias("_box")
    lats = F.sequence(latitude_degree(F.col("lat_lo")), latitude_degree(last_degree(F.col("lat_hi"))))
    everywhere = F.concat(F.sequence(F.lit(-181), F.lit(180)), F.array(F.lit(NO_LONGITUDE)))
    lons = F.when(whole, everywhere).otherwise(F.sequence(longitude_degree(F.col("lon_lo")), longitude_degree(last_degree(F.col("lon_hi")))))
    return named.select(F.explode(lats).alias("_lat"), lons.alias("_lons"), box).select("_lat", F.explode("_lons").alias("_lon"), "_box")


def with_cell(pos: DataFrame) -> DataFrame:
    """Add the cell of each fix; ``_lat`` is NULL without a latitude."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (pos.withColumn("_lat", F.when(is_number(lat), latitude_degree(lat)))
            .withColumn("_lon", F.when(is_number(lon), longitude_degree(lon)).otherwise(NO_LONGITUDE)))


def in_box(box: Column, lat: Column, lon: Column) -> Column:
    """Whether a box of :func:`cells_of_boxes` holds a place."""
    return (lat >= box["lat_lo"]) & (lat < box["lat_hi"]) & (box["lon_lo"].isNull() | ((lon >= box["lon_lo"]) & (lon < box["lon_hi"])))


def boxes_by_cell(boxes: DataFrame) -> DataFrame:
    """One row per cell with the boxes that can name a fix there, by region_id.

    A box that fills its cell names every fix in it that no earlier box holds,
    so the boxes after it are left out.
    """
    cells = cells_of_boxes(boxes)
    lat, lon, b = F.col("_lat"), F.col("_lon"), F.col("_box")
    wide = b["lon_lo"].isNull() | (lon.between(-180, 179) & (b["lon_lo"] <= lon) & (b["lon_hi"] >= lon + 1))
    fills = lat.between(-90, 89) & (b["lat_lo"] <= lat) & (b["lat_hi"] >= lat + 1) & wide
    filling = F.min(F.when(fills, b)).over(Window.partitionBy("_lat", "_lon"))
    cells = cells.withColumn("_filling", filling).filter(F.col("_filling").isNull() | (b <= F.col("_filling")))
    return cells.groupBy("_lat", "_lon").agg(F.array_sort(F.collect_list("_box")).alias("_boxes"))


def bands_by_degree(boxes: DataFrame) -> DataFrame:
    """One row per latitude degree with the latitudes that boxes cover there, as ranges that do not meet."""
    bands = boxes.filter("lat_lo < lat_hi").groupBy("lat_lo").agg(F.max("lat_hi").alias("lat_hi"))
    touched = F.sequence(latitude_degree(F.col("lat_lo")), latitude_degree(last_degree(F.col("lat_hi"))))
    bands = bands.select(F.explode(touched).alias("_lat"), "lat_lo", "lat_hi")
    upwards = Window.partitionBy("_lat").orderBy("lat_lo")
    covered = F.max("lat_hi").over(upwards.rowsBetween(Window.unboundedPreceding, -1))
    bands = bands.withColumn("_gap", F.coalesce(F.col("lat_lo") > covered, F.lit(True)).cast("int"))
    bands = bands.withColumn("_range", F.sum("_gap").over(upwards))
    ranges = bands.groupBy("_lat", "_range").agg(F.min("lat_lo").alias("lo"), F.max("lat_hi").alias("hi"))
    return ranges.groupBy("_lat").agg(F.collect_list(F.struct("lo", "hi")).alias("_bands"))


def region_lookup(pos: DataFrame, boxes: DataFrame, out: str = "region") -> DataFrame:
    """Add the label of a caller's grid as ``out``.

    A fix only meets the boxes of its own cell, a degree each way, so a grid
    may hold millions of small boxes. Spark sends the table of cells to every
    task if it is small, and joins it by cell if not.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    joined = with_cell(pos).join(bands_by_degree(boxes), "_lat", "left").join(boxes_by_cell(boxes), ["_lat", "_lon"], "left")
    held = F.filter("_boxes", lambda b: in_box(b, lat, lon))
    in_band = F.exists("_bands", lambda r: (lat >= r["lo"]) & (lat < r["hi"]))
    label = F.coalesce(F.get(held, F.lit(0))["region_name"], F.when(in_band, F.lit(OCEAN)), F.lit(UNKNOWN))
    return joined.withColumn(out, label).drop("_lat", "_lon", "_boxes", "_bands")


def region_traffic(pos: DataFrame, boxes: DataFrame, as_of: int, window_s: int = 86400) -> DataFrame:
    """Fixes and distinct objects per region over the last ``window_s`` seconds."""
    recent = trailing_window(pos.select("id", "ts_unix", "latitude", "longitude"), as_of, window_s)
    labelled = region_lookup(recent, boxes)
    return labelled.groupBy("region").agg(F.count(F.lit(1)).alias("fixes"),
                                          F.count_distinct("id").alias("objects"))
