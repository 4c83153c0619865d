"""From message log rows to candidate position rows, and back to messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_codec import encode_fix, encode_key, fix_fields, is_plain, parse_fix, parse_plain, whole_object
from ..functions.keys import event_time, record_key
from ..schema import MESSAGE_COLUMNS

# Arrival order of a message in the log: earlier log time first, then lower offset.
ARRIVAL_ORDER = ("log_ts", "log_offset")


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the session's default parallelism when it arrives in
    fewer splits (a few large row groups), so per-row parsing uses every
    core. Inputs that already have enough splits are left as they are."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def decode_messages(log: DataFrame, keep=("log_offset",), is_spread: bool = False) -> DataFrame:
    """Parse each message value into the eight fields plus ``malformed``.

    ``keep`` lists log columns carried through unchanged (the offset by default).
    Set ``is_spread`` for a log that was shuffled over all cores: to count its
    partitions would run that shuffle once more.
    """
    value = F.col("_value")
    plain = (log if is_spread else spread(log)).select(*keep, F.col("msg_value").alias("_value"), parse_plain(F.col("msg_value")).alias("_fast"))
    plain = plain.select(*keep, "_value", "_fast", is_plain(value, F.col("_fast")).alias("_sure"))
    # The parse results come out of a one-row generator: filters on decoded
    # fields then stay above it instead of being pushed down with the parse
    # inlined into every field they test.
    careful = F.when(~F.col("_sure"), parse_fix(value.cast("string")))
    parsed = plain.select(*keep, F.inline(F.array(F.struct(F.col("_fast").alias("_plain"), F.col("_sure").alias("_is_plain"), careful.alias("_all")))))
    whole = parsed.select(*keep, "_plain", "_is_plain", whole_object(F.col("_all")).alias("_parsed"))
    *fields, malformed = fix_fields(ok=F.col("_parsed").isNotNull())
    fields = [F.when(F.col("_is_plain"), F.col("_plain").getField(name)).otherwise(field).alias(name) for name, field in zip(MESSAGE_COLUMNS, fields)]
    return whole.select(*keep, *fields, (~F.col("_is_plain") & malformed).alias("malformed"))


def message_record_keys(decoded: DataFrame) -> DataFrame:
    """``log_offset`` and the natural key ``record_id`` of each decoded message."""
    return decoded.select("log_offset", record_key("id", "timestamp").alias("record_id"))


def encode_messages(decoded: DataFrame, keep=("log_offset",)) -> DataFrame:
    """Message key and JSON value bytes for decoded fixes (the inverse of decoding)."""
    return decoded.select(
        *keep,
        encode_key(F.col("id")).alias("msg_key"),
        encode_fix(*[F.col(c) for c in MESSAGE_COLUMNS]).alias("msg_value"),
    )


def _ingest_time(ingested_at) -> Column:
    if ingested_at is None:
        return F.current_timestamp()
    if isinstance(ingested_at, Column):
        return ingested_at
    if isinstance(ingested_at, (int, float)):
        return F.timestamp_seconds(F.lit(ingested_at))
    if isinstance(ingested_at, dt.datetime):
        return F.lit(ingested_at).cast("timestamp")
    return F.lit(ingested_at).cast("timestamp")


def to_positions(decoded: DataFrame, ingested_at=None, keep=("log_offset",)) -> DataFrame:
    """Map decoded messages to the ten stored position columns.

    Derives the key and the UTC instant, renames altitude and velocity, drops
    the name and stamps the ingestion time (``ingested_at``: a timestamp,
    epoch seconds, a Column, or None for the time of the query). Nothing is
    filtered, trimmed or range-checked.
    """
    return decoded.select(
        *keep,
        record_key("id", "timestamp").alias("record_id"),
        F.col("id"),
        F.col("timestamp").alias("ts_unix"),
        event_time("timestamp").alias("ts_utc"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("altitude").alias("altitude_km"),
        F.col("velocity").alias("velocity_kmh"),
        F.col("visibility"),
        _ingest_time(ingested_at).alias("ingested_at"),
    )


def positions_to_messages(pos: DataFrame, keep=("record_id",)) -> DataFrame:
    """Stored positions as keyed JSON messages (name is not stored, so it is NULL)."""
    return pos.select(
        *keep,
        encode_key(F.col("id")).alias("msg_key"),
        encode_fix(
            F.lit(None).cast("string").alias("name"),
            F.col("id"),
            F.col("latitude"),
            F.col("longitude"),
            F.col("altitude_km").alias("altitude"),
            F.col("velocity_kmh").alias("velocity"),
            F.col("ts_unix").alias("timestamp"),
            F.col("visibility"),
        ).alias("msg_value"),
    )
