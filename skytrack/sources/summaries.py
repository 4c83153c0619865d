"""Summaries of the positions store by event day and object.

A health report over years of fixes reads one small row for each day and
object, and single fixes only of the days that its windows cut through or whose
files have changed. Each summary carries the digest of the files that it was
made from. It counts only while the day still lies in those files, so appends,
purges and compactions need not know about summaries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.health import days_to_scan, fixes_as_summaries, summarise_days
from .files import folder_names, path_exists
from .store import FAR_DAY, PositionStore


class DaySummaries:
    """The summaries of one store, kept in a folder of their own under its root."""

    def __init__(self, store: PositionStore):
        self.store, self.spark = store, store.spark
        self.root = f"{store.root}/day-summaries"

    def _saved(self) -> tuple[DataFrame | None, int]:
        """The newest table of summaries that was written to its end, and its number."""
        for name in sorted(folder_names(self.spark, self.root), reverse=True):
            if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                return self.spark.read.parquet(f"{self.root}/{name}"), int(name[:8])
        return None, 0

    def _split(self, versions: dict[int, str]) -> tuple[DataFrame | None, dict[int, str]]:
        """The summaries that are still true, and the days that have none."""
        saved, _ = self._saved()
        if saved is None:
            return None, versions
        known = {r[0] for r in saved.select("version").distinct().collect()} & set(versions.values())
        return saved.filter(F.col("version").isin(known)), {day: v for day, v in versions.items() if v not in known}

    def refresh(self, as_of: int) -> int:
        """Summarise the days that have no true summary, but for the day of ``as_of``, which still grows,
        and the folder of far days, which holds more than one.

        Returns how many days were read. Summaries that are still true are
        carried over into the new table; a run that stops early changes nothing.
        """
        rows, versions = self.store.read_with_versions()
        true, missing = self._split(versions)
        missing.pop(int(as_of) // 86400, None)
        missing.pop(FAR_DAY, None)
        if missing:
            named = self.spark.createDataFrame(list(missing.items()), "event_day long, version string")
            new = summarise_days(rows.filter(F.col("event_day").isin(list(missing)))).join(named, "event_day")
            both = new if true is None else new.unionByName(true)
            both.hint("rebalance").write.parquet(f"{self.root}/{self._saved()[1] + 1:08d}-{uuid.uuid4().hex[:8]}")
        return len(missing)

    def read(self, as_of: int) -> DataFrame:
        """What a health report at ``as_of`` needs: true summaries, and single fixes of all other days."""
        rows, versions = self.store.read_with_versions()
        cut = days_to_scan(as_of)
        true, missing = self._split({day: v for day, v in versions.items() if day not in cut})
        fixes = fixes_as_summaries(rows.filter(F.col("event_day").isin([*missing, *(cut & set(versions))])))
        return fixes if true is None else fixes.unionByName(true.drop("version"))
