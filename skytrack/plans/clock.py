"""The ``as_of`` reading used by jobs run over a stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event seconds at or beyond this instant (2100-01-01) are treated as
# mis-scaled (for example milliseconds) when choosing a replay clock.
PLAUSIBLE_SECONDS_LIMIT = 4102444800
REPLAY_LAG_S = 5


def replay_as_of(pos: DataFrame) -> int:
    """Five seconds after the newest plausible event second of ``pos``.

    Jobs replaying a stored history use it as their clock, so the table reads
    as a live feed would have read at its newest fix. One small aggregate.
    """
    row = (pos.filter((F.col("ts_unix") > 0) & (F.col("ts_unix") < PLAUSIBLE_SECONDS_LIMIT))
           .agg(F.max("ts_unix")).first())
    newest = row[0] if row and row[0] is not None else 0
    return int(newest) + REPLAY_LAG_S


def log_replay_time(log: DataFrame):
    """The newest arrival time in a message log (one small aggregate)."""
    return log.agg(F.max("log_ts")).first()[0]
