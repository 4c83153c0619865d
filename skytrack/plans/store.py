"""Jobs that write the positions table in its date-partitioned layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.snapshots import superseded_snapshots
from ..session import configure, work_dir
from ..sources.store import PositionStore
from ..sources.tables import positions_table, table_path
from .clock import replay_as_of


def store_positions_by_date(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write positions to a folder partitioned by UTC event day and read it back.

    ``target`` defaults to a new folder under the session's checkpoint root.
    """
    store = PositionStore(spark, target or work_dir(spark, "positions-by-date"))
    rows = positions_table(spark, tables_dir)
    # A Parquet row count reads only file footers; it picks the write layout.
    store.append(rows, rows.count())
    return store.read(with_day=True)


def store_snapshot_cleanup(spark: SparkSession, tables_dir: str, as_of: int | None = None, keep_s: int = 86400) -> DataFrame:
    """Superseded store snapshots past the retention period, with the space each frees.

    ``as_of`` defaults to the positions table's replay clock.
    """
    configure(spark)
    clock = replay_as_of(positions_table(spark, tables_dir)) if as_of is None else as_of
    snapshots, files = (spark.read.parquet(table_path(tables_dir, t)) for t in ("store_snapshots", "snapshot_files"))
    return superseded_snapshots(snapshots, files, clock, keep_s)
