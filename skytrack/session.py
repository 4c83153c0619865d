"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators depend on for correct results: all time arithmetic is
# UTC, and the adaptive planner may coalesce, split skewed partitions and
# switch joins at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Settings recommended for large clusters; apply them when building the
# session (some, like the state store provider, cannot change later).
CLUSTER_CONF = {
    # Let adaptive execution size shuffle partitions from the data: start
    # high and coalesce toward ~256 MB per partition.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    # Parquet splits of about one row group set per task.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (per-object views) in RocksDB rather than the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Keep two batches of stream metadata for restarts.
    "spark.sql.streaming.minBatchesToRetain": "2",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``REQUIRED_CONF`` to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. A local
    session without it (tests, a laptop) gets a fresh temporary folder, which
    is then registered as the checkpoint folder; a cluster session without it
    is an error, because a machine-local folder would lose data when an
    executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="skytrack-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder path of the checkpoint root for one job run.

    The path is only named here; the job that writes there creates it.
    """
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
