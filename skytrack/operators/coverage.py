"""How often each part of the Earth was in view."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KM_PER_DEGREE = 111
LAST_SECOND = (1 << 31) - 1
CELLS = 180 * 360
# Spans whose cells are held at once; near a pole a span has 360 cells.
SPANS_TOGETHER = 4000


def spans_in_view(fixes: DataFrame, radius_km: float = 500) -> DataFrame:
    """One row for each fix and row of one-degree cells with centres within ``radius_km`` of it, in the order of ``fixes``.

    ``west`` and ``east`` are the first and last cell in view, and may lie beyond
    the dateline. For each row of cells near the fix's latitude, the spherical law of
    cosines gives how far east and west the view reaches; near a pole that is all round.
    """
    angle = F.radians(F.lit(radius_km / KM_PER_DEGREE))
    reach = F.degrees(angle)
    first = F.greatest(F.ceil(F.col("latitude") - reach - 0.5), F.lit(-90)).cast("int")
    last = F.least(F.floor(F.col("latitude") + reach - 0.5), F.lit(89)).cast("int")
    rows = fixes.select("id", "ts_unix", "latitude", "longitude", first.alias("_first"), last.alias("_last")).filter("_first <= _last")
    rows = rows.select("id", "ts_unix", "latitude", "longitude", F.explode(F.sequence("_first", "_last")).alias("cell_lat"))
    own, other = F.radians("latitude"), F.radians(F.col("cell_lat") + 0.5)
    height, width = F.cos(angle) - F.sin(own) * F.sin(other), F.cos(own) * F.cos(other)
    east = F.when(height <= -width, 180.0).when(height <= width, F.degrees(F.acos(height / width)))
    rows = rows.withColumn("_east", east).filter("_east IS NOT NULL")
    start = F.ceil(F.col("longitude") - F.col("_east") - 0.5).cast("int")
    # A view all round has each of the 360 cells once.
    end = F.least(F.floor(F.col("longitude") + F.col("_east") - 0.5), start + 359).cast("int")
    return rows.select("id", "ts_unix", "cell_lat", start.alias("west"), end.alias("east")).filter("west <= east")


def summarise_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each cell in view its fixes, distinct keys, first and last key, and widest step from one key to the next.

    Spans come as key, cell_lat, west and east, in the order of their keys.
    """
    fixes, keys, first, last, widest = np.zeros((5, CELLS), np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, SPANS_TOGETHER):
            key, row, west, east = (c.to_numpy().astype(np.int64) for c in batch.slice(at, SPANS_TOGETHER).columns)
            width = east - west + 1
            lon = np.arange(width.sum()) + np.repeat(west - (np.cumsum(width) - width), width)
            cell = (np.repeat((row + 90) * 360, width) + (lon + 180) % 360).astype(np.uint16)
            order = np.argsort(cell, kind="stable")
            cell, key = cell[order], np.repeat(key, width)[order]
            heads = np.flatnonzero(np.diff(cell, prepend=cell[0] + np.uint16(1)))
            ends = np.append(heads[1:], len(cell)) - 1
            seen = cell[heads]
            fresh = fixes[seen] == 0
            before = np.roll(key, 1)
            before[heads] = np.where(fresh, key[heads], last[seen])
            first[seen] = np.where(fresh, key[heads], first[seen])
            last[seen] = key[ends]
            fixes[seen] += ends - heads + 1
            keys[seen] += fresh + np.add.reduceat(key != before, heads, dtype=np.int64)
            widest[seen] = np.maximum(widest[seen], np.maximum.reduceat(key - before, heads))
    found = np.flatnonzero(fixes)
    columns = [found, *(c[found] for c in (fixes, keys, first, last, widest))]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "fixes", "keys", "first", "last", "widest"])


def _cells_along(fixes: DataFrame, key: str, then: str, radius_km: float) -> DataFrame:
    """The summaries of ``summarise_cells`` for consecutive ranges of ``key``, with the ``before`` of each: the last key of the range before."""
    ordered = fixes.repartitionByRange(key, then).sortWithinPartitions(key, then)
    spans = spans_in_view(ordered, radius_km).select(key, "cell_lat", "west", "east")
    parts = spans.mapInArrow(summarise_cells, "cell long, fixes long, keys long, first long, last long, widest long")
    return parts.withColumn("before", F.lag("last").over(Window.partitionBy("cell").orderBy("first", "last")))


def coverage_revisit_map(pos: DataFrame, radius_km: float = 500) -> DataFrame:
    """Every one-degree cell with the fixes and objects that had it in view, the last time, and the longest time unseen.

    A fix has about a hundred cells in view, so only fixes are shuffled, never
    their cells. Each task takes a range of the fixes, once by time and once by
    object, and gives one row for each cell; neighbouring ranges then join up by
    their first and last second or object. An object or a second with very many
    fixes is spread over several ranges.
    """
    usable = (F.col("id").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
              & F.col("ts_unix").between(1, LAST_SECOND))
    fixes = pos.filter(usable).select("id", "ts_unix", "latitude", "longitude")
    gap = F.greatest("widest", F.col("first") - F.col("before"))
    times = _cells_along(fixes, "ts_unix", "id", radius_km).groupBy("cell").agg(
        F.sum("fixes").alias("fixes"), F.max("last").alias("last_ts"), F.nullif(F.max(gap), F.lit(0)).alias("longest_gap_s"))
    shared = F.coalesce(F.col("first") == F.col("before"), F.lit(False)).cast("int")
    objects = _cells_along(fixes, "id", "ts_unix", radius_km).groupBy("cell").agg(F.sum(F.col("keys") - shared).alias("objects"))
    number = F.col("cell")
    cells = pos.sparkSession.range(CELLS).withColumnRenamed("id", "cell").join(times, "cell", "left").join(objects, "cell", "left")
    return cells.select((F.floor(number / 360) - 90).cast("int").alias("cell_lat"), (number % 360 - 180).cast("int").alias("cell_lon"),
                        F.coalesce("fixes", F.lit(0)).alias("fixes"), F.coalesce("objects", F.lit(0)).alias("objects"), "last_ts", "longest_gap_s")
