"""Vectorized tokenization and hashing that treat a text column as one byte array to avoid per-row loops."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that marks the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


SPACE = byte_set(b" \t\n\v\f\r")
UPPER = byte_set(bytes(range(ord("A"), ord("Z") + 1)))
LOWER = byte_set(bytes(range(ord("a"), ord("z") + 1)))
DIGIT = byte_set(b"0123456789")
NON_ASCII = np.arange(256) >= 128


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and row offsets of a string or binary column.

    The last offset is the total byte count. Nulls are treated as empty values.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and row offsets. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary_groups(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate binary values by group. ``group_offsets`` holds each group's start index, then the total count."""
    data, offsets = to_byte_buffers(parts)
    return from_byte_buffers(data, offsets[group_offsets])


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused and would otherwise retain each stage's peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_row_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    _, offsets = to_byte_buffers(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
    yield from (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )
    release_memory()


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in iter_row_slices(texts)]
    )


def find_byte_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each run of bytes selected by ``mask``. Runs never span rows."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return (
        np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
        ),
        starts,
        ends,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths)])


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - lengths_to_offsets(counts)[groups]


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 mixing function."""
    mixed = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        shift = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return splitmix64(
            (uint64_view[pos] << shift)
            + remaining.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
        )

    hashes = hash_chunks(starts, ends - starts)
    spans, positions = expand_groups((ends - starts - 1) // 8)
    chunk_starts = starts[spans] + 8 * positions + 8
    np.add.at(hashes, spans, hash_chunks(chunk_starts, ends[spans] - chunk_starts))
    return hashes
