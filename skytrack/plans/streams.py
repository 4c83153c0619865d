"""Streaming jobs over the tables: ``job(spark, tables_dir)``.

Each job starts Structured Streaming queries that drain their source
(``availableNow``), keeps state and side tables in a new folder under the
session's checkpoint root, and returns the view's current rows. In production
the same views run with a processing-time trigger beside a live ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import POSITIONS_SCHEMA
from ..session import configure, work_dir
from ..sources.message_log import read_log_stream, streamable
from ..sources.store import PositionStore
from ..sources.tables import table_path
from ..streaming.ingest import IngestSink, start_ingest
from ..streaming.views import FleetView, HourlyView, SilenceView

# Event seconds that take part in hourly rollups: after 1970 and before 2100.
ROLLUP_TS_RANGE = (0, 4102444800)
DRAIN = {"availableNow": True}


def accepted_fixes(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Drain the message log into a new store, and stream the rows appended there."""
    configure(spark)
    store = PositionStore(spark, f"{root}/store")
    sink = IngestSink(spark, store, f"{root}/quarantine", f"{root}/audit")
    log = read_log_stream(spark, table_path(tables_dir, "fix_messages"))
    start_ingest(spark, log, sink, f"{root}/checkpoint", DRAIN).awaitTermination()
    return store.stream_appends()


def _message_statistics(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    root = work_dir(spark, name)
    view = FleetView(spark, f"{root}/view")
    view.start(accepted_fixes(spark, tables_dir, root), DRAIN).awaitTermination()
    return view.current()


def stream_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object's latest accepted fix, maintained from the message stream."""
    return _message_statistics(spark, tables_dir, "stream-latest").select(
        "id", F.col("latest.ts_unix").alias("timestamp"), "latest.latitude", "latest.longitude",
        F.col("latest.altitude_km").alias("altitude"), F.col("latest.velocity_kmh").alias("velocity"), "latest.visibility")


def stream_track_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-object running statistics computed straight from the message stream."""
    return _message_statistics(spark, tables_dir, "stream-stats").drop("latest")


def stream_hourly_rollup(spark: SparkSession, tables_dir: str, delay_s: int = 600) -> DataFrame:
    """Per-object hourly counts and means from the message stream, each hour
    closed once the event-time watermark passes its end."""
    root = work_dir(spark, "stream-hourly")
    lo, hi = ROLLUP_TS_RANGE
    rows = accepted_fixes(spark, tables_dir, root).filter((F.col("ts_unix") > lo) & (F.col("ts_unix") < hi))
    view = HourlyView(spark, f"{root}/view")
    view.start(rows, delay_s, DRAIN).awaitTermination()
    return view.current()


def stream_live_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest fix and running statistics per object as the positions table grows."""
    configure(spark)
    root = work_dir(spark, "live-view")
    rows = spark.readStream.schema(POSITIONS_SCHEMA).parquet(streamable(spark, table_path(tables_dir, "positions")))
    view = FleetView(spark, root)
    view.start(rows, DRAIN).awaitTermination()
    return view.current().select(
        "id", F.col("latest.ts_unix").alias("latest_ts"), F.col("latest.latitude").alias("latest_latitude"),
        F.col("latest.longitude").alias("latest_longitude"), "total_records", "min_alt", "max_alt", "avg_alt",
        "avg_vel", "stddev_alt", "stddev_vel", "first_record")


def stream_silence_alerts(spark: SparkSession, tables_dir: str, silence_s: int = 60) -> DataFrame:
    """Every silence of an object in the message stream, with the last message before it and the next one."""
    configure(spark)
    view = SilenceView(spark, work_dir(spark, "silences"), silence_s)
    view.start(read_log_stream(spark, table_path(tables_dir, "fix_messages")), trigger=DRAIN).awaitTermination()
    return view.alerts()


def archive_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as it arrived, in Parquet files laid out by UTC arrival day.

    Spark's file sink lists what each micro-batch added, so a restart neither
    loses nor repeats a message.
    """
    configure(spark)
    root = work_dir(spark, "message-archive")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("log_ts") / 86400).cast("int"))
    log = read_log_stream(spark, table_path(tables_dir, "fix_messages")).withColumn("arrival_day", day)
    writer = log.writeStream.partitionBy("arrival_day").option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(**DRAIN).start(f"{root}/archive", format="parquet").awaitTermination()
    return spark.read.schema(log.schema).parquet(f"{root}/archive").select(
        "log_offset", "log_partition", "log_ts", "msg_key", "msg_value", "arrival_day")
