"""Data quality of the message log by hour of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .health import FRESH_S
from .messages import decode_messages, to_positions
from .quality import validate_positions

FAULTS = ["late", "no_position", "bad_position", "no_measurement", "odd_visibility"]


def hourly_data_quality(log: DataFrame, late_s: int = FRESH_S) -> DataFrame:
    """Per UTC hour the messages that arrived, those rejected, and the accepted ones with each fault.

    ``repeated`` messages are not the first arrival of their fix in the whole
    log; ``late`` ones arrived ``late_s`` seconds or more after their event.
    The log is decoded once and counted by fix and hour before anything else,
    so that neither a busy hour nor a fix sent many times has to fit one task.
    """
    decoded = decode_messages(log, keep=("log_ts",))
    rows = validate_positions(to_positions(decoded, F.lit(None).cast("timestamp"), keep=("log_ts", "malformed")), "malformed")
    hour = F.floor(F.unix_seconds("log_ts") / 3600) * 3600
    lat, lon = F.col("latitude"), F.col("longitude")
    faults = {
        "late": F.unix_seconds("log_ts") - F.col("ts_unix") >= late_s,
        "no_position": lat.isNull() | lon.isNull(),
        "bad_position": lat.isNotNull() & lon.isNotNull() & ~(lat.between(-90, 90) & lon.between(-180, 180)),
        "no_measurement": F.col("altitude_km").isNull() | F.col("velocity_kmh").isNull(),
        "odd_visibility": F.coalesce(~F.col("visibility").isin("daylight", "eclipsed"), F.lit(True)),
    }
    counts = [F.count_if(F.col("accepted") & condition).alias(name) for name, condition in faults.items()]
    fixes = rows.groupBy(F.when(F.col("accepted"), F.col("record_id")).alias("fix"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("accepted")).alias("rejected"), *counts)
    first = F.col("hour") == F.min("hour").over(Window.partitionBy("fix"))
    repeated = F.when(F.col("fix").isNotNull(), F.col("messages") - first.cast("long")).otherwise(0)
    hours = fixes.withColumn("repeated", repeated).groupBy("hour").agg(*[F.sum(c).alias(c) for c in ["messages", "rejected", "repeated", *FAULTS]])
    return hours.select(F.timestamp_seconds("hour").alias("hour_start"), "messages", "rejected", "repeated", *FAULTS)
