"""Helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column whose lists have equal lengths, as a two-dimensional array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.ListArray:
    """A two-dimensional array as a list column."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with the row at which each group starts, and the end.

    ``batches`` come from a partition sorted by the integer column ``key``.  At most one
    batch and one unfinished group are held at a time.
    """
    open_rows: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        keys = table.column(key).to_numpy()
        return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        if open_rows and batch.column(key)[-1] == open_rows[0].column(key)[0]:
            open_rows.append(batch)
            continue
        table = pa.Table.from_batches([*open_rows, batch])
        bounds = starts(table)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
        open_rows = table.slice(bounds[-2]).combine_chunks().to_batches()
    if open_rows:
        table = pa.Table.from_batches(open_rows)
        yield table, np.array([0, table.num_rows])
