"""Arrow batches cut so that no group of rows is split."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The same rows, with all neighbours that agree in ``keys`` in one batch.

    Rows must arrive grouped by the keys, which are integers without nulls.
    Holds one batch and one group at a time.
    """
    held: pa.RecordBatch | None = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            changed |= np.diff(batch.column(batch.schema.get_field_index(key)).to_numpy()) != 0
        cuts = np.flatnonzero(changed)
        last = int(cuts[-1]) + 1 if len(cuts) else 0
        if last:
            yield batch.slice(0, last)
        held = batch.slice(last)
    if held is not None:
        yield held
