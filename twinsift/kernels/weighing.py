"""Convert sorted term hashes to L2-normalized vectors with terms in ascending document frequency order."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from twinsift.kernels.batches import (
    to_list_array,
    entries,
    matrix_to_list_array,
    row_offsets,
)


def build_term_vectors(
    batch: pa.RecordBatch, doc_freq: pd.Series, vector_count: int
) -> pa.RecordBatch:
    """Replace ``terms`` (and optional ``weights``, one per occurrence) with term vector columns.

    ``doc_freq`` maps each term to the number of vectors that contain it; missing terms default to 1.
    """
    rows, terms = entries(batch, "terms")
    raw_weights = (
        entries(batch, "weights")[1]
        if "weights" in batch.schema.names
        else np.ones(len(terms))
    )
    is_first = np.ones(len(terms), bool)
    is_first[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_first]
    terms = terms[is_first]
    weights = np.bincount(np.cumsum(is_first) - 1, raw_weights)

    term_doc_freq = doc_freq.reindex(terms, fill_value=1).to_numpy()
    order = np.argsort(rows * (vector_count + 2) + term_doc_freq, kind="stable")
    terms, weights = terms[order], weights[order]
    weights = weights / np.sqrt(np.bincount(rows, weights**2))[rows]

    offsets = row_offsets(rows, batch.num_rows)
    cumulative_mass = np.concatenate([[0], np.cumsum(weights**2)])
    columns = {
        name: batch.column(name)
        for name in batch.schema.names
        if name not in ("terms", "weights")
    }
    return pa.record_batch(
        columns
        | {
            "terms": to_list_array(offsets, terms),
            "weights": to_list_array(offsets, weights),
            "mass_from": to_list_array(
                offsets,
                (cumulative_mass[offsets[1:]][rows] - cumulative_mass[:-1]).astype(
                    np.float32
                ),
            ),
        }
    )


def project_to_dense(batch: pa.RecordBatch) -> pa.ListArray:
    """Project ``terms`` and ``weights`` to dense unit vectors, using each term's 64 hash bits as projection signs."""
    rows, terms = entries(batch, "terms")
    weights = entries(batch, "weights")[1]
    projected = np.column_stack(
        [
            np.bincount(rows, np.where(terms >> bit & 1, weights, -weights))
            for bit in range(64)
        ]
    )
    return matrix_to_list_array(
        (projected / np.linalg.norm(projected, axis=1, keepdims=True)).astype(
            np.float32
        )
    )
