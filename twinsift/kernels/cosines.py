"""Compute the cosine similarity matrix between two size-limited blocks of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from twinsift.kernels.batches import entries, row_offsets, to_normalized_matrix, values

# A term uses the dense matrix product if it contributes to more than 1 / DENSE_CELLS of the row pairs.
DENSE_CELLS = 600
# Weight assigned to skipped terms. It drives the score of any pair sharing such a term far below zero.
EXCLUSION_PENALTY = -1e30


def dense_cosines(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    return to_normalized_matrix(left) @ to_normalized_matrix(right).T


def sparse_cosines(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Compute term vector cosines, using a dense matrix product for frequent terms and scatter-add for rare ones.

    If ``left`` has a bucket ``path`` column, pairs that share a term skipped by the path score far
    below zero. Those pairs also occur in another bucket and are counted there.
    """
    left_rows, left_terms = entries(left, "terms")
    right_rows, right_terms = entries(right, "terms")
    left_weights, right_weights = (
        side.column("weights").flatten().to_numpy() for side in (left, right)
    )
    if "path" in left.schema.names:
        left_weights = np.where(
            skipped_terms_mask(left, left_rows), EXCLUSION_PENALTY, left_weights
        )

    encoded = pa.array(np.concatenate([left_terms, right_terms])).dictionary_encode()
    left_codes, right_codes = np.split(encoded.indices.to_numpy(), [len(left_terms)])
    right_counts = np.bincount(right_codes, minlength=len(encoded.dictionary))
    pair_counts = (
        np.bincount(left_codes, minlength=len(encoded.dictionary)) * right_counts
    )
    is_dense = pair_counts * DENSE_CELLS > left.num_rows * right.num_rows
    column_indices = np.cumsum(is_dense) - 1

    def to_dense_matrix(
        row_count: int, row_indices: np.ndarray, codes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((row_count, is_dense.sum()))
        mask = is_dense[codes]
        matrix[row_indices[mask], column_indices[codes[mask]]] = weights[mask]
        return matrix

    cosines = (
        to_dense_matrix(left.num_rows, left_rows, left_codes, left_weights)
        @ to_dense_matrix(right.num_rows, right_rows, right_codes, right_weights).T
    )

    sparse_counts = np.where(is_dense | (pair_counts == 0), 0, right_counts)
    right_by_term = np.flatnonzero(sparse_counts[right_codes])
    right_by_term = right_by_term[np.argsort(right_codes[right_by_term])]
    fanout = sparse_counts[left_codes]
    left_entries = np.repeat(np.arange(len(fanout)), fanout)
    right_entries = right_by_term[
        np.arange(len(left_entries))
        + (np.cumsum(sparse_counts)[left_codes] - np.cumsum(fanout))[left_entries]
    ]
    flat_indices = left_rows[left_entries] * right.num_rows + right_rows[right_entries]
    np.add.at(
        cosines.reshape(-1),
        flat_indices,
        left_weights[left_entries] * right_weights[right_entries],
    )
    return cosines


def skipped_terms_mask(postings: pa.RecordBatch, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the flattened terms that precede their posting's ``next_term`` but are not on its ``path``."""
    offsets = row_offsets(row_indices, postings.num_rows)
    is_skipped = (
        np.arange(len(row_indices)) - offsets[row_indices]
        < values(postings, "next_term")[row_indices]
    )
    path_rows, term_positions = entries(postings, "path")
    is_skipped[offsets[path_rows] + term_positions] = False
    return is_skipped
