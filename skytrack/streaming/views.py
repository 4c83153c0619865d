"""Per-object views kept current by Structured Streaming aggregations.

A view reads a stream of rows that hold each fix once: the stored positions, or
the rows that an ingest appends to them. Spark's state store holds one
aggregation buffer per object (and open hour), and a view is read from there, so
that reading it costs the same however long it has been running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ingest import classify
from ..sources.files import path_exists

FIX = "struct<ts_unix: bigint, latitude: double, longitude: double, altitude_km: double, velocity_kmh: double, visibility: string>"
# The aggregation buffers of ``fleet_statistics``, in the order of its columns.
FLEET_STATE = (f"struct<latest: {FIX}, ordering: bigint, total_records: bigint, min_alt: double, max_alt: double, "
               "alt_sum: double, alt_count: bigint, vel_sum: double, vel_count: bigint, alt_n: double, alt_mean: double, alt_squares: double, "
               "vel_n: double, vel_mean: double, vel_squares: double, first_record: bigint, last_record: bigint>")
HOURLY_STATE = "struct<record_count: bigint, alt_sum: double, alt_count: bigint, vel_sum: double, vel_count: bigint>"


def fleet_statistics(rows: DataFrame) -> DataFrame:
    """Per object its latest fix and running statistics; works on a stream or a batch."""
    fix = F.struct("ts_unix", "latitude", "longitude", "altitude_km", "velocity_kmh", "visibility")
    return rows.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(fix, F.col("ts_unix")).alias("latest"), F.count(F.lit(1)).alias("total_records"),
        F.min("altitude_km").alias("min_alt"), F.max("altitude_km").alias("max_alt"),
        F.avg("altitude_km").alias("avg_alt"), F.avg("velocity_kmh").alias("avg_vel"),
        F.stddev_pop("altitude_km").alias("stddev_alt"), F.stddev_pop("velocity_kmh").alias("stddev_vel"),
        F.min("ts_unix").alias("first_record"), F.max("ts_unix").alias("last_record"))


def hourly_statistics(rows: DataFrame, delay_s: int = 600) -> DataFrame:
    """Per object and hour the number of fixes and mean altitude and velocity.

    On a stream an hour is closed, and its state dropped, once the newest event
    of earlier batches is ``delay_s`` past its end; later rows for it are left out.
    """
    timed = rows.withColumn("_at", F.timestamp_seconds("ts_unix")).withWatermark("_at", f"{int(delay_s)} seconds")
    hours = timed.groupBy("id", F.window("_at", "1 hour").alias("_hour")).agg(
        F.count(F.lit(1)).alias("record_count"), F.avg("altitude_km").alias("avg_altitude"),
        F.avg("velocity_kmh").alias("avg_velocity"))
    return hours.select("id", F.unix_seconds("_hour.start").alias("hour_start"), "record_count", "avg_altitude", "avg_velocity")


def _state(spark: SparkSession, checkpoint: str, buffers: str) -> DataFrame:
    """The state store's rows as of the last completed batch: ``key``, and the buffers by name."""
    return spark.read.format("statestore").load(checkpoint).select("key", F.col("value").cast(buffers).alias("_b")).select("key", "_b.*")


class FleetView:
    """Every object's latest fix and statistics, kept by a stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.checkpoint = spark, f"{root}/checkpoint"

    def start(self, rows: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Keep the view current with a stream of positions. The result stays in the state store and is written nowhere else."""
        writer = fleet_statistics(rows).writeStream.format("noop").outputMode("update").option("checkpointLocation", self.checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()

    def current(self) -> DataFrame:
        """One row per object, in the columns of ``fleet_statistics``."""
        def mean(name):
            return F.try_divide(f"{name}_sum", f"{name}_count")

        def deviation(name):
            return F.sqrt(F.try_divide(f"{name}_squares", f"{name}_n"))

        return _state(self.spark, self.checkpoint, FLEET_STATE).select(
            "key.id", "latest", "total_records", "min_alt", "max_alt", mean("alt").alias("avg_alt"), mean("vel").alias("avg_vel"),
            deviation("alt").alias("stddev_alt"), deviation("vel").alias("stddev_vel"), "first_record", "last_record")


class HourlyView:
    """Counts and means per object and hour: closed hours in a table, open ones in the state store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.checkpoint, self.table = spark, f"{root}/checkpoint", f"{root}/closed-hours"

    def start(self, rows: DataFrame, delay_s: int = 600, trigger: dict | None = None) -> StreamingQuery:
        """Keep the view current with a stream of positions. Each hour is written once, when the watermark passes its end."""
        writer = hourly_statistics(rows, delay_s).writeStream.format("parquet").outputMode("append")
        writer = writer.option("checkpointLocation", self.checkpoint).option("path", self.table)
        return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()

    def closed(self) -> DataFrame:
        """The hours that no later fix will change."""
        schema = "id bigint, hour_start bigint, record_count bigint, avg_altitude double, avg_velocity double"
        if not path_exists(self.spark, self.table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.table)

    def open(self) -> DataFrame:
        """The hours so far that may still change."""
        return _state(self.spark, self.checkpoint, HOURLY_STATE).select(
            "key.id", F.unix_seconds("key.window.start").alias("hour_start"), "record_count",
            F.try_divide("alt_sum", "alt_count").alias("avg_altitude"), F.try_divide("vel_sum", "vel_count").alias("avg_velocity"))

    def current(self) -> DataFrame:
        """All hours. An hour that closes during the read counts as closed."""
        closed = self.closed()
        return closed.union(self.open().join(closed.select("id", "hour_start"), ["id", "hour_start"], "left_anti"))


class SilenceView:
    """When each object fell silent and reported again, kept by a stream of log messages under ``root``.

    The messages of an object that follow one another within ``silence_s``
    seconds of arrival form a session. A session is written once, as soon as the
    log has moved further than that past its last message: the object is silent
    now. The start of its next session ends the silence. Messages that arrive
    in a later micro-batch, out of order by more than ``silence_s`` and
    ``delay_s`` together, count no more.
    """

    def __init__(self, spark: SparkSession, root: str, silence_s: int = 60):
        self.spark, self.checkpoint, self.table = spark, f"{root}/checkpoint", f"{root}/sessions"
        self.silence_s = int(silence_s)

    def start(self, log: DataFrame, delay_s: int = 0, trigger: dict | None = None) -> StreamingQuery:
        """Watch the log. Rejected messages are no sign of life, but show how far the log has come."""
        accepted = classify(log.withWatermark("log_ts", f"{int(delay_s)} seconds"), F.lit(None).cast("timestamp")).filter("accepted")
        # A message at exactly ``silence_s`` still belongs to the session.
        sessions = accepted.groupBy("id", F.session_window("log_ts", f"{self.silence_s} seconds 1 microsecond").alias("_w")).agg(
            F.max("log_ts").alias("last_seen_at")).select("id", F.col("_w.start").alias("first_seen_at"), "last_seen_at")
        writer = sessions.writeStream.format("parquet").outputMode("append").option("path", self.table)
        return writer.option("checkpointLocation", self.checkpoint).trigger(**(trigger or {"processingTime": "2 seconds"})).start()

    def alerts(self) -> DataFrame:
        """One row per silence: ``id``, ``last_seen_at``, and ``resumed_at``, null while it lasts."""
        schema = "id bigint, first_seen_at timestamp, last_seen_at timestamp"
        if not path_exists(self.spark, self.table):
            return self.spark.createDataFrame([], "id bigint, last_seen_at timestamp, resumed_at timestamp")
        ended = self.spark.read.schema(schema).parquet(self.table).withColumn("ended", F.lit(True))
        running = self.spark.read.format("statestore").load(self.checkpoint).select("key.id", F.col("key.sessionStartTime").alias("first_seen_at"))
        running = running.join(ended, ["id", "first_seen_at"], "left_anti")
        sessions = ended.unionByName(running, allowMissingColumns=True)
        resumed = F.lead("first_seen_at").over(Window.partitionBy("id").orderBy("first_seen_at"))
        return sessions.withColumn("resumed_at", resumed).filter("ended").select("id", "last_seen_at", "resumed_at")
