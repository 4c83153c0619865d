"""The ingest rules as one batch step: decode, validate, keep the first
arrival of each key, skip stored keys.

The same function serves a streaming micro-batch, a whole-log backfill and
an audit of what an ingest would do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import POSITIONS_COLUMNS
from . import messages, quality

QUARANTINE_COLUMNS = ["log_offset", "log_partition", "log_ts", "msg_value", "reject_reason"]


def classify(log: DataFrame, ingested_at=None, is_spread: bool = False) -> DataFrame:
    """Every log row as a candidate position row with ``reject_reason``.

    Keeps ``log_offset``, ``log_partition``, ``log_ts`` and ``msg_value`` for
    quarantine and arrival order. ``is_spread`` is that of ``decode_messages``.
    """
    keep = ("log_offset", "log_partition", "log_ts", "msg_value")
    decoded = messages.decode_messages(log, keep=keep, is_spread=is_spread)
    cands = messages.to_positions(decoded, ingested_at, keep=keep + ("malformed",))
    return quality.validate_positions(cands, malformed_col="malformed")


def without_accepted_values(classified: DataFrame) -> DataFrame:
    """Classified rows that keep ``msg_value`` of rejected messages only, which is all that an ingest has to hold."""
    return classified.withColumn("msg_value", F.when(~F.col("accepted"), F.col("msg_value"))).drop("malformed")


def quarantine(log: DataFrame) -> DataFrame:
    """The rejected messages with the first reason that applies."""
    return classify(log, F.lit(None).cast("timestamp")).filter("NOT accepted").select(*QUARANTINE_COLUMNS)


@dataclass
class IngestPlan:
    """The parts of one ingest step, all lazy."""
    classified: DataFrame
    rejected: DataFrame
    firsts: DataFrame
    new_rows: DataFrame


def plan_ingest(log: DataFrame, stored: DataFrame, ingested_at=None, prune_days: bool = True,
                classified: DataFrame | None = None, is_small: bool = False) -> IngestPlan:
    """Split a batch of log rows into rejects and the new position rows to append.

    Among accepted rows only the earliest arrival of each key counts (least
    ``log_ts``, then ``log_offset``), and only if the stored table lacks the
    key. Persist ``classified`` when more than one part is used; pass an
    already classified (and persisted) batch as ``classified`` to reuse it.
    Set ``is_small`` for a batch of at most some thousand messages: one task then
    finds its first arrivals, and the stored rows are not shuffled.
    """
    if classified is None:
        classified = classify(log, ingested_at)
    rejected = classified.filter("NOT accepted").select(*QUARANTINE_COLUMNS)
    accepted = classified.filter("accepted").select("log_ts", "log_offset", *POSITIONS_COLUMNS)
    firsts = quality.dedup_positions(accepted.coalesce(1) if is_small else accepted)
    new_rows = quality.new_positions(firsts, stored, prune_days=prune_days, is_small=is_small).select(*POSITIONS_COLUMNS)
    return IngestPlan(classified, rejected, firsts, new_rows)


def reconcile(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Account for every message: rejected by reason, repeated, already stored or appended.

    One decode pass and one grouping: accepted rows group by record_id (the
    copies of a key are combined map-side, however many there are), each
    rejected row forms its own group, and a single join marks stored keys.
    """
    classified = classify(log, F.lit(None).cast("timestamp"))
    key = F.when(F.col("accepted"), F.col("record_id")).otherwise(
        F.concat(F.lit("#"), F.col("log_offset").cast("string")))
    groups = classified.groupBy(key.alias("_k")).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("accepted").cast("int")).alias("_acc"),
        F.any_value("reject_reason").alias("_reason"))
    stored_keys = stored.select(F.col("record_id").alias("_k")).distinct().withColumn("_stored", F.lit(True))
    marked = groups.join(stored_keys, "_k", "left")
    acc = F.col("_acc") == 1
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))

    def rejected(reason):
        return F.coalesce(F.sum(F.when(F.col("_reason") == reason, F.col("_copies"))), F.lit(0)).cast("long")

    return marked.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_messages"),
        rejected("malformed").alias("malformed"),
        rejected("null_ts_unix").alias("null_ts_unix"),
        rejected("null_key").alias("null_key"),
        (rejected("visibility_too_long") + rejected("key_too_long")).alias("visibility_too_long"),
        F.coalesce(F.sum(F.when(acc, F.col("_copies") - 1)), F.lit(0)).cast("long").alias("repeated"),
        F.count_if(acc & is_stored).alias("already_stored"),
        F.count_if(acc & ~is_stored).alias("appended"))
