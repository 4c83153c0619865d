"""Jobs over the message log and the API poll results: ``job(spark, tables_dir)``.

Jobs that stamp an ingestion time default it to the newest arrival in the
log, so a replayed log gives the same rows every time; pass ``ingested_at``
(for example ``None`` for the time of the run) to override.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import api, log_quality, messages, quality
from ..operators.ingest import quarantine
from ..sources.tables import api_payloads_table, message_log_table, positions_table
from .clock import log_replay_time

_DEFAULT = object()


def _ingest_time(log: DataFrame, ingested_at):
    return log_replay_time(log) if ingested_at is _DEFAULT else ingested_at


def read_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_log_table(spark, tables_dir)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_messages(message_log_table(spark, tables_dir))


def record_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.message_record_keys(messages.decode_messages(message_log_table(spark, tables_dir)))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = messages.decode_messages(message_log_table(spark, tables_dir)).filter(~F.col("malformed"))
    return messages.encode_messages(decoded)


def to_positions(spark: SparkSession, tables_dir: str, ingested_at=_DEFAULT) -> DataFrame:
    log = message_log_table(spark, tables_dir)
    return messages.to_positions(messages.decode_messages(log), _ingest_time(log, ingested_at))


def validate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = message_log_table(spark, tables_dir)
    cands = messages.to_positions(messages.decode_messages(log), F.lit(None).cast("timestamp"))
    return quality.validate_positions(cands).select("log_offset", "record_id", "accepted", "reject_reason")


def _accepted_candidates(log: DataFrame, ingested_at) -> DataFrame:
    decoded = messages.decode_messages(log, keep=("log_offset", "log_ts"))
    cands = messages.to_positions(decoded, ingested_at, keep=("log_offset", "log_ts", "malformed"))
    valid = quality.validate_positions(cands, malformed_col="malformed")
    return valid.filter("accepted").drop("accepted", "reject_reason", "malformed")


_DEDUP_COLUMNS = ["log_offset", "record_id", "id", "ts_unix", "ts_utc", "latitude", "longitude",
                  "altitude_km", "velocity_kmh", "visibility"]


def dedup_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = message_log_table(spark, tables_dir)
    acc = _accepted_candidates(log, F.lit(None).cast("timestamp")).drop("ingested_at")
    return quality.dedup_positions(acc).select(*_DEDUP_COLUMNS)


def new_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = message_log_table(spark, tables_dir)
    acc = _accepted_candidates(log, F.lit(None).cast("timestamp")).drop("ingested_at")
    firsts = quality.dedup_positions(acc).select(*_DEDUP_COLUMNS)
    return quality.new_positions(firsts, positions_table(spark, tables_dir))


def quarantine_messages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write every message that the ingest rejects to a quarantine table, with the reason, and read it back.

    ``target`` defaults to a new folder under the session's checkpoint root.
    """
    from ..session import work_dir
    from ..streaming.ingest import read_quarantine
    target = target or work_dir(spark, "quarantine")
    quarantine(message_log_table(spark, tables_dir)).write.parquet(target)
    return read_quarantine(spark, target)


def hourly_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages arrived in each hour, and how many were rejected, repeated, late, incomplete or implausible."""
    return log_quality.hourly_data_quality(message_log_table(spark, tables_dir))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.ingest import reconcile
    return reconcile(message_log_table(spark, tables_dir), positions_table(spark, tables_dir))


def normalize_api_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    norm = api.normalize_api_payload(api_payloads_table(spark, tables_dir))
    return norm.select("poll_id", "id", "latitude", "longitude", "altitude", "velocity", "timestamp",
                       "visibility", "accepted")


def api_poll_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.api_poll_outcomes(api.normalize_api_payload(api_payloads_table(spark, tables_dir)))


def api_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.api_outages(api.normalize_api_payload(api_payloads_table(spark, tables_dir)))


def republish_positions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish every stored position as a keyed JSON message, and return the
    messages with their ``record_id``.

    ``target`` is the message log (a file log folder; defaults to a new folder
    under the session's checkpoint root).
    """
    from ..session import work_dir
    from ..sources.message_log import publish
    out = messages.positions_to_messages(positions_table(spark, tables_dir))
    publish(out.select("msg_key", "msg_value"), target or work_dir(spark, "republished-log"))
    return out


def publish_api_fixes(spark: SparkSession, tables_dir: str, target: str | None = None,
                      name: str | None = None) -> DataFrame:
    """Publish accepted API polls to the message log and return the published
    rows (poll id, key text and the eight message fields).

    ``target`` is the message log (a file log folder; defaults to a new folder
    under the session's checkpoint root). Rejected polls publish nothing.
    """
    from pyspark import StorageLevel

    from ..session import work_dir
    from ..sources.message_log import publish
    fixes = api.api_fixes(api.normalize_api_payload(api_payloads_table(spark, tables_dir)), name)
    fixes = fixes.persist(StorageLevel.MEMORY_AND_DISK)
    publish(fixes.select(F.encode("msg_key", "UTF-8").alias("msg_key"), "msg_value"),
            target or work_dir(spark, "api-fixes-log"))
    return fixes.select("poll_id", "msg_key", "name", "id", "latitude", "longitude", "altitude", "velocity",
                        "timestamp", "visibility")
