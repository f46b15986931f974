"""Branch-and-bound search for the top-k integer inner products within one tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

DIMENSION_BLOCKS = 8
QUERY_BATCH_SIZE = 128
MAX_ROW_BATCH_SIZE = 1024
# Switch from a dense matrix to a sparse list of pairs once at most this fraction remains unpruned.
SPARSE_SHARE = 0.05


class ColumnarVectors:
    """Vectors in columnar layout: one matrix per block of dimensions, plus the suffix norm after each block."""

    def __init__(self, vectors: np.ndarray, blocks: list[np.ndarray], dtype):
        self.blocks = [
            np.ascontiguousarray(vectors[:, block].T).astype(dtype) for block in blocks
        ]
        squared_norms = np.array(
            [np.square(vectors[:, block].astype(float)).sum(axis=1) for block in blocks]
        )
        suffix_sums = np.vstack(
            [np.cumsum(squared_norms[::-1], axis=0)[::-1][1:], np.zeros(len(vectors))]
        )
        self.remaining = np.sqrt(suffix_sums) * (1 + 1e-9)


def search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows for each query in a tile, breaking ties by smaller id."""
    tile = tile.sort_by("vec_id")
    is_query = tile["is_query"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    vectors = (
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    squares = np.square(vectors.astype(float))
    dims_by_energy = np.argsort(
        -squares[is_query].sum(axis=0) * squares[~is_query].sum(axis=0)
    )
    blocks = np.array_split(dims_by_energy, min(DIMENSION_BLOCKS, len(dims_by_energy)))
    # float64 represents integers exactly up to 2 ** 53. Fall back to Python integers for larger scores.
    max_squared_norm = squares.sum(axis=1).max()
    dtype, tolerance = (
        (float, 0.0) if max_squared_norm < 2**50 else (object, max_squared_norm * 1e-12)
    )
    queries = ColumnarVectors(vectors[is_query], blocks, dtype)
    rows = ColumnarVectors(vectors[~is_query], blocks, dtype)
    query_ids, row_ids = ids[is_query], ids[~is_query]

    results = [np.zeros((3, 0), np.int64)]
    for query_start in range(0, len(query_ids), QUERY_BATCH_SIZE):
        query_slice = slice(query_start, query_start + QUERY_BATCH_SIZE)
        top_k = np.zeros((3, 0), np.int64)
        cutoffs = np.full(len(query_ids[query_slice]), -np.inf)
        start, step = 0, 4 * k
        while start < len(row_ids):
            query, row, score = _survivors(
                queries,
                query_slice,
                rows,
                slice(start, start + step),
                cutoffs - tolerance,
            )
            pairs = np.array([query, row_ids[start + row], _clip_to_int64(score)])
            top_k = _best(
                np.hstack([top_k, pairs[:, query_ids[query_slice][query] != pairs[1]]]),
                k,
                cutoffs,
            )
            start = start + step
            step = min(2 * step, MAX_ROW_BATCH_SIZE)
        results.append([query_ids[query_slice][top_k[0]], *top_k[1:]])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _survivors(
    queries: ColumnarVectors,
    query_slice: slice,
    rows: ColumnarVectors,
    row_slice: slice,
    cutoffs: np.ndarray,
):
    """Return the pairs that score above their query's cutoff.

    A pair is pruned as soon as its upper bound (partial score plus the product of suffix norms) no longer exceeds it.
    """
    block_indices = iter(range(len(rows.blocks)))
    partial = 0
    for i in block_indices:
        partial = (
            partial + queries.blocks[i][:, query_slice].T @ rows.blocks[i][:, row_slice]
        )
        active = (
            partial
            + np.outer(queries.remaining[i, query_slice], rows.remaining[i, row_slice])
            > cutoffs[:, None]
        )
        if np.count_nonzero(active) <= SPARSE_SHARE * active.size:
            break
    (query, row), score = np.nonzero(active), partial[active]
    for i in block_indices:
        score = score + (
            queries.blocks[i][:, query_slice][:, query]
            * rows.blocks[i][:, row_slice][:, row]
        ).sum(axis=0)
        active = (
            score
            + queries.remaining[i, query_slice][query]
            * rows.remaining[i, row_slice][row]
            > cutoffs[query]
        )
        query = query[active]
        row = row[active]
        score = score[active]
    return query, row, score


def _best(pairs: np.ndarray, k: int, cutoffs: np.ndarray) -> np.ndarray:
    """Keep the top ``k`` pairs per query and update ``cutoffs`` in place to each query's k-th score.

    Later rows have larger ids and lose ties, so they must strictly exceed the cutoff.
    """
    pairs = pairs[:, np.lexsort([pairs[1], ~pairs[2], pairs[0]])]
    rank = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
    cutoffs[pairs[0, rank == k - 1]] = pairs[2, rank == k - 1]
    return pairs[:, rank < k]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
