"""Which old snapshots of stored tables can go, and what space that frees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def superseded_snapshots(snapshots: DataFrame, files: DataFrame, as_of: int, keep_s: int = 86400) -> DataFrame:
    """Snapshots with a later one of their store that are older than ``keep_s`` seconds.

    Snapshots share files. A file is freed when only listed snapshots use it;
    it counts for the latest of them, at its greatest known size. Nothing is
    deleted, and every store keeps its last snapshot.
    """
    place = F.struct("committed_at", "snapshot_id")
    newest = snapshots.groupBy("store_name").agg(F.max(place).alias("_newest"))
    old = (place < F.col("_newest")) & (F.col("committed_at") < F.timestamp_seconds(F.lit(int(as_of) - int(keep_s))))
    marked = snapshots.join(newest, "store_name").withColumn("_listed", old)
    used = files.join(marked.select("snapshot_id", "committed_at", "_listed"), "snapshot_id")
    freed = used.groupBy("file_path").agg(
        F.min("_listed").alias("_free"), F.max(place)["snapshot_id"].alias("snapshot_id"),
        F.coalesce(F.max("file_bytes"), F.lit(0)).alias("_bytes"))
    space = freed.filter("_free").groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("freed_files"), F.sum("_bytes").alias("freed_bytes"))
    listed = marked.filter("_listed").join(space, "snapshot_id", "left")
    return listed.select("snapshot_id", "store_name", "committed_at", F.coalesce("freed_files", F.lit(0)).alias("freed_files"),
                         F.coalesce("freed_bytes", F.lit(0)).alias("freed_bytes"))
