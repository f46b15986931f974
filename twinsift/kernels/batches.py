"""Helpers for rebatching Arrow data and converting it to and from NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]


def values(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def entries(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and elements."""
    lists = batch.column(name)
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row_indices, lists.flatten().to_numpy()


def row_offsets(row_indices: np.ndarray, row_count: int) -> np.ndarray:
    """Return each row's start offset in the flattened elements, followed by the total element count."""
    return np.concatenate(
        [[0], np.cumsum(np.bincount(row_indices, minlength=row_count))]
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def to_list_array(offsets: np.ndarray, elements) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_normalized_matrix(batch: pa.RecordBatch, name: str = "vector") -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix with L2-normalized rows."""
    matrix = (
        batch.column(name)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(batch.num_rows, -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def take_rows(batch: pa.RecordBatch, sorted_indices: np.ndarray) -> pa.RecordBatch:
    """Select rows by strictly increasing indices, using a zero-copy slice if they are contiguous."""
    return (
        batch.slice(sorted_indices[0], len(sorted_indices))
        if sorted_indices[-1] - sorted_indices[0] < len(sorted_indices)
        else batch.take(sorted_indices)
    )


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    pending_key = None
    for batch in filter(len, batches):
        keys = values(batch, key)
        if pending and pending_key != keys[-1]:
            split_index = np.searchsorted(keys, keys[-1])
            yield concat_batches([*pending, batch.slice(0, split_index)])
            pending, batch = [], batch.slice(split_index)
        pending.append(batch)
        pending_key = keys[-1]
    if pending:
        yield concat_batches(pending)


def split_build_and_stream(
    batches: Batches, key: str, side_column: str, build_side: int
) -> Iterator[tuple[pa.RecordBatch, Batches]]:
    """For each ``key``, yield the build-side rows as one batch, with a lazy stream of the rows that follow them."""
    for _, chunks in groupby(
        _split_on_key_change(batches, [key, side_column]),
        lambda chunk: chunk[key][0].as_py(),
    ):
        pending = []
        for is_build_side, side_chunks in groupby(
            chunks, lambda chunk: chunk[side_column][0].as_py() == build_side
        ):
            if is_build_side:
                pending.append(concat_batches(list(side_chunks)))
            elif pending:
                yield pending.pop(), side_chunks
        if pending:
            yield pending.pop(), ()


def _split_on_key_change(
    batches: Batches, key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        keys = np.column_stack([values(batch, name) for name in key_columns])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *boundaries, len(batch)])
        )


def rebatch_by_size(batches: Batches, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Rebatch input into batches of ``batch_size`` rows. The last batch may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = concat_batches([*pending, batch])
        remainder_start = batch.num_rows - batch.num_rows % batch_size
        yield from (
            batch.slice(start, batch_size)
            for start in range(0, remainder_start, batch_size)
        )
        pending = [batch.slice(remainder_start)]
    yield from filter(len, pending)
