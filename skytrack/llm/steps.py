"""Intermediate tables of multi-step jobs, and streaming over rows that arrive grouped."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skytrack.session import work_dir


def save_step(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Later steps start from the stored rows, so a lost executor costs only the
    current step.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(schema: StructType, columns: str) -> StructType:
    """``schema`` with more columns behind its own, written as in SQL."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what is held as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``key`` into one table per key value.

    Holds one group and one batch at a time. The key column must not be null.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key))
        if held:
            last = held[-1].column(held[-1].schema.get_field_index(key))[-1]
            if last.as_py() != keys[0].as_py():
                yield pa.Table.from_batches(held)
                held = []
        cuts = []
        if batch.num_rows > 1:
            changed = pc.not_equal(keys.slice(1), keys.slice(0, batch.num_rows - 1))
            cuts = [i + 1 for i in pc.indices_nonzero(changed).to_pylist()]
        start = 0
        for cut in cuts:
            yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
            held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
