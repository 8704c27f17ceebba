"""Whole groups of a sorted partition, many small ones at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def group_starts(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Rows at which a new group starts, the first included."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(table.column(key).to_numpy()) != 0
    return np.flatnonzero(new)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 100_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a group; batches must be sorted by ``keys``."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            last = int(group_starts(table, keys)[-1])
            if last:
                yield table.slice(0, last)
            held, count = table.slice(last).to_batches(), table.num_rows - last
    if count:
        yield pa.Table.from_batches(held).combine_chunks()
