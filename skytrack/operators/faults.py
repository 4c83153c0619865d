"""Fixes whose reported place does not fit their object's track."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import is_number
from ..functions.keys import event_day, plausible_second, second_of_day
from .groups import whole_groups
from .models import EARTH_ROTATION_RAD_S

NEIGHBOURS = (-3, -2, -1, 1, 2, 3)
REACH_S = 600


def track_misses(group: np.ndarray, second: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """How many degrees each fix lies off the best orbit through two of its neighbours.

    Rows are sorted by group, then by second. Any two of the three fixes before
    and the three after, within ``REACH_S`` seconds, give a circular orbit and a
    place on it at the fix's second. The least miss counts, so that a bad
    neighbour does not make a good fix look bad. NaN where no two neighbours exist.
    """
    # Earth's turn is taken out, so that an orbit is a plane.
    la, lo = np.radians(lat), np.radians(lon) + EARTH_ROTATION_RAD_S * second
    places = np.column_stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)])
    rows, last = np.arange(len(second)), len(second) - 1
    near = {}
    for step in NEIGHBOURS:
        at = np.clip(rows + step, 0, last)
        near[step] = at, (at == rows + step) & (group[at] == group) & (np.abs(second[at] - second) <= REACH_S)
    best = np.full(len(second), np.nan)
    for i, j in combinations(NEIGHBOURS, 2):
        (a, has_a), (b, has_b) = near[i], near[j]
        k = np.flatnonzero(has_a & has_b & (second[a] < second[b]))
        p, q = places[a[k]], places[b[k]]
        angle = np.arctan2(np.linalg.norm(np.cross(p, q), axis=1), (p * q).sum(1))
        share = (second[k] - second[a[k]]) / (second[b[k]] - second[a[k]])
        still = np.sin(angle) < 1e-9
        scale = np.where(still, 1.0, np.sin(angle))
        ahead = np.where(still, 0.0, np.sin(share * angle) / scale)
        behind = np.where(still, 1.0, np.sin((1 - share) * angle) / scale)
        there = behind[:, None] * p + ahead[:, None] * q
        miss = np.degrees(np.arctan2(np.linalg.norm(np.cross(there, places[k]), axis=1), (there * places[k]).sum(1)))
        best[k] = np.fmin(best[k], miss)
    return best


def track_faults(pos: DataFrame, limit_deg: float = 1.0) -> DataFrame:
    """Every fix's ``record_id``, ``miss_deg`` and ``is_fault``.

    ``miss_deg`` is how far the fix lies off the orbit that its object's
    neighbouring fixes follow (see ``track_misses``); more than ``limit_deg`` is
    a fault, and so is a latitude or longitude that no place has. Fixes without
    an id, a place or a plausible second, and those with fewer than two
    neighbours, have no ``miss_deg`` and are no faults.

    An object's track is cut by UTC day. Fixes near midnight also go to the
    neighbouring day, as context for the fixes there.
    """
    known = F.col("id").isNotNull() & is_number("latitude") & is_number("longitude")
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    usable = F.coalesce(known & on_earth & plausible_second(), F.lit(False))
    day, second = event_day("ts_unix"), second_of_day("ts_unix")
    days = F.array_compact(F.array(day, F.when(second < REACH_S, day - 1), F.when(second >= 86400 - REACH_S, day + 1)))
    rows = pos.filter(usable).select("record_id", "id", "ts_unix", "latitude", "longitude", day.alias("own_day"), F.explode(days).alias("day"))
    rows = rows.repartition("id", "day").sortWithinPartitions("id", "day", "ts_unix")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ["id", "day"]):
            ids, second, lat, lon, own, day = (c.to_numpy() for c in batch.columns[1:])
            group = np.cumsum(np.append(False, (np.diff(ids) != 0) | (np.diff(day) != 0)))
            miss = pa.array(track_misses(group, second, lat, lon), from_pandas=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), miss], ["record_id", "miss_deg"]).filter(pa.array(own == day))

    judged = rows.mapInArrow(measure, "record_id string, miss_deg double")
    judged = judged.withColumn("is_fault", F.coalesce(F.col("miss_deg") > limit_deg, F.lit(False)))
    others = pos.filter(~usable).select("record_id", F.lit(None).cast("double").alias("miss_deg"), F.coalesce(known & ~on_earth, F.lit(False)).alias("is_fault"))
    return judged.union(others)
