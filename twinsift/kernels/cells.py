"""Assign dense vectors to cells by residual quantization, and search within those cells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa

from twinsift.kernels.batches import (
    Batches,
    entries,
    rebatch_by_size,
    split_build_and_stream,
    concat_batches,
    to_normalized_matrix,
)
from twinsift.kernels.cosines import dense_cosines
from twinsift.kernels.keep import ScoreBlock, MatchArrays, MatchReducer, meets_threshold
from twinsift.kernels.scoring import MAX_BLOCK_ROWS, RIGHT, to_pair_batches

# Sums use fixed-point integers at this scale, so they do not depend on row or task order.
FIXED_POINT_SCALE = 2**20


def find_nearest_cells(
    vectors: np.ndarray, codebooks: Sequence[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of each vector's ``k`` nearest cells, nearest first, and its residual from the nearest.

    A cell's centroid is the sum of one row from each codebook. The rows are selected by beam search.
    """
    row_indices = np.arange(len(vectors))[:, None]
    cells = np.zeros((len(vectors), 1), np.int64)
    residuals = vectors[:, None, :]
    for centroids in codebooks:
        distances = (
            (residuals**2).sum(2, keepdims=True)
            - 2 * np.tensordot(residuals, centroids.T, 1)
            + (centroids**2).sum(1)
        )
        top_k = np.argsort(distances.reshape(len(vectors), -1), axis=1)[:, :k]
        beam, centroid_ids = np.divmod(top_k, len(centroids))
        cells = cells[row_indices, beam] * len(centroids) + centroid_ids
        residuals = residuals[row_indices, beam] - centroids[centroid_ids]
    return cells, residuals[:, 0]


def compute_centroid_sums(batches: Batches, codebooks: Sequence[np.ndarray]) -> Batches:
    """For each centroid in the last codebook, compute the sum of its assigned residuals, followed by their count."""
    *previous_codebooks, centroids = codebooks
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for block in rebatch_by_size(batches, 1024):
        residuals = find_nearest_cells(
            to_normalized_matrix(block), previous_codebooks, 1
        )[1]
        nearest = ((centroids**2).sum(axis=1) - 2 * residuals @ centroids.T).argmin(
            axis=1
        )
        np.add.at(
            sums,
            nearest,
            np.rint(np.c_[residuals, np.ones(len(block))] * FIXED_POINT_SCALE).astype(
                np.int64
            ),
        )
    yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})


def score_regions(
    batches: Batches, threshold: float, keep: MatchReducer, carry: Sequence[str]
) -> Batches:
    """Score queries against the indexed vectors in their ``cells``.

    Indexed vectors must come first in each tile. They are buffered, and the queries are streamed.
    """

    def iter_matches(
        rows: pa.RecordBatch, queries: pa.RecordBatch, indexed: pa.RecordBatch
    ) -> Iterator[MatchArrays]:
        indexed_blocks = _blocks_by_cell(indexed)
        for cell, query_blocks in _blocks_by_cell(queries).items():
            for left_indices, right_indices in product(
                query_blocks, indexed_blocks.get(cell, ())
            ):
                scores = dense_cosines(
                    queries.take(left_indices), indexed.take(right_indices)
                )
                yield keep(
                    ScoreBlock(
                        rows,
                        left_indices,
                        len(queries) + right_indices,
                        scores,
                        meets_threshold(scores, threshold),
                    )
                )

    for indexed, query_batches in split_build_and_stream(
        batches, "tile", "side", RIGHT
    ):
        for queries in query_batches:
            rows = concat_batches([queries.select(carry), indexed.select(carry)])
            yield from to_pair_batches(
                rows, iter_matches(rows, queries, indexed), carry
            )


def _blocks_by_cell(batch: pa.RecordBatch) -> dict[int, list[np.ndarray]]:
    row_indices, cells = entries(batch, "cells")
    order = np.argsort(cells)
    cell_ids, offsets = np.unique(cells[order], return_index=True)
    groups = zip(cell_ids, np.split(row_indices[order], offsets[1:]))
    return {
        cell: np.split(group, range(MAX_BLOCK_ROWS, len(group), MAX_BLOCK_ROWS))
        for cell, group in groups
    }
