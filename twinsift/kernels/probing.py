"""Find which of a small set of probe records have a match, in one streaming pass over a partition."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from twinsift.kernels.batches import (
    Batches,
    entries,
    concat_ranges,
    row_offsets,
    values,
)
from twinsift.kernels.keep import meets_threshold
from twinsift.kernels.scoring import MASS_TOLERANCE
from twinsift.kernels.weighing import build_term_vectors

# Maximum number of pairs scored per step.
STEP_PAIRS = 100_000


def find_matched_probes(
    batches: Batches, probes: pa.RecordBatch, threshold: float
) -> Batches:
    """Yield the indices of probes that match another record in this partition. Both inputs have ``id`` and ``terms``.

    Candidates are blocked on the two rarest terms they could share with a probe, and scored in growing
    chunks. Each probe stops at its first match, so many duplicates cost no more than one.
    """
    doc_freq = (
        pd.Series(entries(probes, "terms")[1]).value_counts().clip(upper=len(probes))
    )
    probes = build_term_vectors(probes, doc_freq, len(probes))
    probe_rows, probe_keys = _prefix_pair_keys(probes, threshold)
    is_unmatched = np.ones(len(probes), bool)
    for batch in batches:
        records = build_term_vectors(batch, doc_freq, len(probes))
        record_rows, record_keys = _prefix_pair_keys(records, threshold)
        order = np.argsort(record_keys)
        start, end = (
            np.searchsorted(record_keys[order], probe_keys, side)
            for side in ("left", "right")
        )
        chunk_size = 1
        while len(pending := np.flatnonzero((start < end) & is_unmatched[probe_rows])):
            counts = np.minimum(
                (end - start)[pending],
                min(chunk_size, max(STEP_PAIRS // len(pending), 1)),
            )
            probe_idx = np.repeat(probe_rows[pending], counts)
            record_idx = record_rows[order[concat_ranges(start[pending], counts)]]
            ids_differ = (
                values(probes, "id")[probe_idx] != values(records, "id")[record_idx]
            )
            is_unmatched[
                probe_idx[
                    ids_differ
                    & meets_threshold(
                        _row_cosines(probes.take(probe_idx), records.take(record_idx)),
                        threshold,
                    )
                ]
            ] = False
            start[pending] += counts
            chunk_size *= 4
    yield pa.record_batch({"probe": np.flatnonzero(~is_unmatched)})


def _prefix_pair_keys(
    vectors: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row index and blocking key for each possible first two terms, or sole term, shared with a match."""
    rows, terms = entries(vectors, "terms")
    mass = entries(vectors, "weights")[1] ** 2
    suffix_mass = entries(vectors, "mass_from")[1].astype(float)
    min_mass = threshold**2 - MASS_TOLERANCE
    prefix_idx = np.flatnonzero(suffix_mass >= min_mass)
    single_idx = np.flatnonzero(mass >= min_mass)
    # Suffix mass decreases within a vector, so this key ascends across the batch and allows binary search.
    ends = np.searchsorted(
        2 * rows - suffix_mass,
        2 * rows[prefix_idx] - min_mass + mass[prefix_idx],
        "right",
    )
    counts = (
        np.minimum(ends, row_offsets(rows, len(vectors))[rows[prefix_idx] + 1])
        - prefix_idx
        - 1
    )
    first_idx = np.append(np.repeat(prefix_idx, counts), single_idx)
    second_idx = np.append(concat_ranges(prefix_idx + 1, counts), single_idx)
    return rows[first_idx], terms[first_idx] * 31 + terms[second_idx]


def _row_cosines(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Compute the row-wise cosine similarity of the left and right vectors."""
    (left_rows, left_terms), (right_rows, right_terms) = entries(
        left, "terms"
    ), entries(right, "terms")
    right_idx = pd.Index(right_terms + right_rows).get_indexer(left_terms + left_rows)
    products = (
        entries(left, "weights")[1]
        * entries(right, "weights")[1][right_idx]
        * (right_idx >= 0)
    )
    return np.bincount(left_rows, products, len(left))
