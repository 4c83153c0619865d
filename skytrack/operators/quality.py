"""The stored table's rules: constraints, first-arrival uniqueness, append-only keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import event_day
from .messages import ARRIVAL_ORDER

MAX_KEY_CHARS = 50          # record_id column width
MAX_VISIBILITY_CHARS = 50   # visibility column width

# Reasons a candidate row is rejected, in the order they are tested.
REJECT_REASONS = ("malformed", "null_ts_unix", "null_key", "key_too_long", "visibility_too_long")


def reject_reason(malformed: Column | None = None) -> Column:
    """First rule a candidate position row breaks, NULL when it is valid.

    Lengths count Unicode characters, white space included.
    """
    rules = []
    if malformed is not None:
        rules.append((F.coalesce(malformed, F.lit(True)), "malformed"))
    rules += [
        (F.col("ts_unix").isNull(), "null_ts_unix"),
        (F.col("record_id").isNull(), "null_key"),
        (F.char_length("record_id") > MAX_KEY_CHARS, "key_too_long"),
        (F.coalesce(F.char_length("visibility") > MAX_VISIBILITY_CHARS, F.lit(False)), "visibility_too_long"),
    ]
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def validate_positions(candidates: DataFrame, malformed_col: str | None = None) -> DataFrame:
    """Add ``reject_reason`` and ``accepted`` to candidate rows.

    NULL or out-of-range measurements, NULL visibility and odd visibility text
    are accepted. With ``malformed_col`` a message that did not decode is
    rejected first.
    """
    malformed = F.col(malformed_col) if malformed_col else None
    return (candidates
            .withColumn("reject_reason", reject_reason(malformed))
            .withColumn("accepted", F.col("reject_reason").isNull()))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a validated DataFrame."""
    return validated.filter("accepted"), validated.filter("NOT accepted")


def dedup_positions(accepted: DataFrame, order=ARRIVAL_ORDER, key: str = "record_id") -> DataFrame:
    """At most one row per key: the earliest by ``order`` (arrival), all its columns.

    Written as one aggregation so each map task first keeps only its own
    earliest copy of a key (partial aggregation); a key repeated millions of
    times is combined before the shuffle instead of landing whole in one task.
    """
    cols = [c for c in accepted.columns if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return (accepted.groupBy(key).agg(best.alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])
            .select(*accepted.columns))


def new_positions(incoming: DataFrame, stored: DataFrame, key: str = "record_id",
                  prune_days: bool = False, is_small: bool = False) -> DataFrame:
    """Incoming rows whose key is not stored yet; stored rows always win.

    With ``prune_days`` both sides are matched on the UTC event day as well,
    so a stored table partitioned by ``event_day`` is only read for the days
    the incoming rows touch. With ``is_small`` the incoming keys are sent to the
    stored rows, and only the keys found there come back.
    """
    keys, inc = [key], incoming
    if prune_days and "event_day" in stored.columns:
        keys, inc = ["event_day", key], incoming.withColumn("event_day", event_day("ts_unix"))
    held = stored.select(*keys)
    if is_small:
        held = F.broadcast(held.join(F.broadcast(inc.select(*keys)), keys, "left_semi"))
    return inc.join(held, keys, "left_anti").select(*incoming.columns)
