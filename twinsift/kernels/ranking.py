"""Select the top-k directed pairs (``left_id``, ``right_id``, ``score``) for each left id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.kernels.batches import Batches, concat_batches, row_offsets, values
from twinsift.kernels.keep import SCORE_SCALE

# Maximum number of pairs a task buffers before pruning to the top k.
STEP_PAIRS = 2_000_000


def top_k_pairs(pairs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Deduplicate pairs and return the top ``length`` per left id, ranked in ``place``. Ties go to the smaller id."""
    left = (
        pairs["left_id"].dictionary_encode("encode").indices.to_numpy().astype(np.int64)
    )
    right = (
        pc.rank(pairs["right_id"], null_placement="at_start", tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
    )
    keys = left << 32 | right
    rows = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[rows], prepend=-1))
    scores, rows = (
        np.maximum.reduceat(values(pairs, "score")[rows], group_starts),
        rows[group_starts],
    )
    left = left[rows]
    order = np.argsort(
        (left << 32) - np.rint(scores * SCORE_SCALE).astype(np.int64), kind="stable"
    )
    rank = np.arange(len(left)) - row_offsets(left, 0)[left] + 1
    top_idx = order[rank <= length]
    ids = {name: pairs[name].take(rows[top_idx]) for name in ("left_id", "right_id")}
    return pa.record_batch(
        ids | {"score": scores[top_idx], "place": rank[rank <= length].astype(np.int32)}
    )


def prefilter_top_k(batches: Batches, length: int) -> Batches:
    """Prune a task's buffered pairs to the top ``length`` per left id to reduce shuffle volume."""
    pending, count = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        count += len(batch)
        if count > STEP_PAIRS:
            pending = [
                top_k_pairs(concat_batches(pending), length).drop_columns("place")
            ]
            if len(pending[0]) > STEP_PAIRS // 2:
                yield pending.pop()
            count = sum(map(len, pending))
    if pending:
        yield top_k_pairs(concat_batches(pending), length).drop_columns("place")
