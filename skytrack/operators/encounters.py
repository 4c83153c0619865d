"""How close the objects of a fleet come to each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import is_number, radius_km
from .groups import whole_groups

LAST_SECOND = 2 ** 31


def nearest_others(second: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fix, the distance to the nearest fix of another id in the same second, and that id.

    Rows are sorted by second, then by the first coordinate. From each fix the
    search goes outwards in both directions, and ends where that coordinate
    alone is further away than the nearest fix so far. The distance is infinite
    where the second has no other id; the least id wins among equals.
    """
    best, other = np.full(len(ids), np.inf), np.zeros(len(ids), np.int64)
    for direction in (1, -1):
        at, step = np.arange(len(ids)), 0
        while len(at):
            step += direction
            at = at[(at + step >= 0) & (at + step < len(ids))]
            at = at[(second[at + step] == second[at]) & (np.abs(places[at + step, 0] - places[at, 0]) <= best[at])]
            gap = places[at + step] - places[at]
            distance = np.sqrt((gap * gap).sum(1))
            nearer = (distance < best[at]) | ((distance == best[at]) & (ids[at + step] < other[at]))
            nearer &= ids[at + step] != ids[at]
            found = at[nearer]
            best[found], other[found] = distance[nearer], ids[found + step]
    return best, other


def closest_approach(pos: DataFrame) -> DataFrame:
    """Each object's closest recorded encounter with any other: ``other_id``, ``ts_unix`` and ``distance_km``.

    Two objects meet when both have a fix in the same second; the distance is
    the straight line between them. Among equal distances the earliest counts,
    then the least other id. Objects that are never seen together with another
    have no row. Fixes without an id, a place on Earth, an altitude or a
    plausible second are not used.

    Only the fixes of one second are compared, at most one for each object.
    """
    la, lo, r = F.radians("latitude"), F.radians("longitude"), radius_km()
    usable = (F.col("id").isNotNull() & is_number("altitude_km") & F.col("latitude").between(-90, 90)
              & F.col("longitude").between(-180, 180) & (F.col("ts_unix") >= 1) & (F.col("ts_unix") < LAST_SECOND))
    rows = pos.filter(usable).select("id", "ts_unix", (r * F.cos(la) * F.cos(lo)).alias("x"),
                                     (r * F.cos(la) * F.sin(lo)).alias("y"), (r * F.sin(la)).alias("z"))
    rows = rows.repartition("ts_unix").sortWithinPartitions("ts_unix", "x")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ["ts_unix"]):
            ids, second, x, y, z = (c.to_numpy() for c in batch.columns)
            distance, other = nearest_others(second, ids, np.column_stack([x, y, z]))
            met = np.isfinite(distance)
            columns = [ids[met], second[met], other[met], distance[met]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "ts_unix", "other_id", "distance_km"])

    met = rows.mapInArrow(search, "id long, ts_unix long, other_id long, distance_km double")
    closest = met.groupBy("id").agg(F.min(F.struct("distance_km", "ts_unix", "other_id")).alias("_c"))
    return closest.select("id", "_c.other_id", "_c.ts_unix", "_c.distance_km")
