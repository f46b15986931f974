"""Score each tile block by block, emitting only the pairs that the reducer selects."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from twinsift.kernels.batches import (
    Batches,
    rebatch_by_size,
    concat_batches,
    take_rows,
    values,
    rebatch_by_key,
)
from twinsift.kernels.keep import (
    SCORE_SCALE,
    ScoreBlock,
    MatchArrays,
    MatchReducer,
    concat_matches,
    to_fixed_point,
    meets_threshold,
)

# A row's join side within its tile. BOTH rows are self-joined; LEFT rows are joined with RIGHT rows.
BOTH, LEFT, RIGHT = 0, 1, 2
MAX_BLOCK_ROWS = 1024
# The fixed overhead of a block is about the cost of scoring this many cells.
BLOCK_CELLS = 20_000
# Tolerance for pruning bounds, well above the rounding error of their float32 sums.
MASS_TOLERANCE = 1e-5

CosineFunction = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def score_tiles(
    batches: Batches,
    cosines: CosineFunction,
    threshold: float,
    keep: MatchReducer,
    carry: Sequence[str],
) -> Batches:
    """Find the matches in each tile. Input must be sorted by tile, side and descending ``reach``."""

    def find_matches(tiles: pa.RecordBatch) -> Iterator[MatchArrays]:
        starts, ends = find_candidate_ranges(*tile_sort_keys(tiles), threshold)
        for left_rows, right_rows in blocks(starts, ends):
            scores = cosines(take_rows(tiles, left_rows), take_rows(tiles, right_rows))
            candidate_mask = (right_rows >= starts[left_rows, None]) & (
                right_rows < ends[left_rows, None]
            )
            yield keep(
                ScoreBlock(
                    tiles,
                    left_rows,
                    right_rows,
                    scores,
                    candidate_mask & meets_threshold(scores, threshold),
                )
            )

    for tiles in rebatch_by_key(batches, "tile"):
        yield from to_pair_batches(tiles, find_matches(tiles), carry)


def score_against(
    batches: Batches, few: pa.Table, cosines: CosineFunction, keep: MatchReducer
) -> Batches:
    """Score every input row against every row of the small table ``few``."""
    for left_batch in rebatch_by_size(batches, MAX_BLOCK_ROWS):
        for right_batch in rebatch_by_size(
            few.cast(left_batch.schema).to_batches(), MAX_BLOCK_ROWS
        ):
            rows = concat_batches([left_batch, right_batch])
            scores = cosines(left_batch, right_batch)
            block = ScoreBlock(
                rows,
                *np.split(np.arange(len(rows)), [len(left_batch)]),
                scores,
                np.ones(scores.shape, bool),
            )
            yield _build_pair_batch(rows, keep(block), ["id"])


def tile_sort_keys(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sort keys: zero-based tile index, side and reach."""
    return (
        np.unique(values(tiles, "tile"), return_inverse=True)[1],
        values(tiles, "side"),
        values(tiles, "reach"),
    )


def composite_sort_key(
    tile: np.ndarray, side: np.ndarray, reach: np.ndarray
) -> np.ndarray:
    """Combine the sort keys into one ascending key per row, with gaps between tiles and sides."""
    return 8.0 * tile + 4 * (side == RIGHT) - reach


def find_candidate_ranges(
    tile: np.ndarray, side: np.ndarray, reach: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each row's candidates.

    Two rows can only match if the product of their ``reach`` values is at least the squared threshold,
    so in sorted order a row's candidates form a contiguous range.
    """
    sort_key = composite_sort_key(tile, side, reach)
    is_left = side == LEFT
    min_reach = max(threshold, 0) ** 2 / (reach + MASS_TOLERANCE) - MASS_TOLERANCE
    max_sort_key = 8.0 * tile + 4 * is_left - min_reach
    starts = np.arange(len(side)) + 1
    starts[is_left] = np.searchsorted(sort_key, 8.0 * tile[is_left] + 2)
    ends = starts.copy()
    query_rows = np.flatnonzero((side != RIGHT) & (max_sort_key > sort_key))
    ends[query_rows] = np.searchsorted(sort_key, max_sort_key[query_rows])
    return starts, np.maximum(starts, ends)


def find_candidate_rows(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows with a non-empty candidate range, and the rows that fall within any range."""
    query_rows = np.flatnonzero(starts < ends)
    start_counts, end_counts = (
        np.bincount(boundary[query_rows], minlength=len(starts) + 1)
        for boundary in (starts, ends)
    )
    return query_rows, np.flatnonzero(np.cumsum(start_counts - end_counts))


def blocks(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of left and right row indices that cover all candidate ranges.

    A block ends once its non-candidate cells cost more than starting a new block, so small tiles share a
    block and large tiles are not scored against each other. Rows whose candidates overlap the first row's
    stay in the block, since each extra block over the same candidates makes the task emit more pairs.
    """
    query_rows, candidate_rows = find_candidate_rows(starts, ends)
    lows = np.searchsorted(candidate_rows, starts[query_rows])
    highs = np.searchsorted(candidate_rows, ends[query_rows])
    cumulative_pairs = np.concatenate([[0], np.cumsum(highs - lows)])
    offset = 0
    while offset < len(query_rows):
        window = slice(offset, offset + MAX_BLOCK_ROWS)
        window_starts = lows[window]
        window_ends = np.maximum.accumulate(highs[window])
        wasted_cells = np.arange(1, len(window_ends) + 1) * (
            window_ends - window_starts[0]
        ) - (cumulative_pairs[1:][window] - cumulative_pairs[offset])
        height = np.count_nonzero(
            (wasted_cells <= BLOCK_CELLS) | (window_starts < window_ends[0])
        )
        left_rows = query_rows[window][:height]
        low = window_starts[:height].min()
        high = window_ends[height - 1]
        offset += height
        for start in range(low, high, MAX_BLOCK_ROWS):
            yield left_rows, candidate_rows[start : min(start + MAX_BLOCK_ROWS, high)]


def to_pair_batches(
    rows: pa.RecordBatch, match_chunks: Iterable[MatchArrays], carry: Sequence[str]
) -> Batches:
    """Convert matches to record batches of pairs, coalescing small chunks."""
    pending, count = [], 0
    for matches in match_chunks:
        pending.append(matches)
        count += len(matches["left"])
        if count >= MAX_BLOCK_ROWS:
            yield _build_pair_batch(rows, concat_matches(pending), carry)
            pending, count = [], 0
    if count:
        yield _build_pair_batch(rows, concat_matches(pending), carry)


def _build_pair_batch(
    rows: pa.RecordBatch, matches: MatchArrays, carry: Sequence[str]
) -> pa.RecordBatch:
    """Replace row indices with the rows' ``carry`` columns, and round the scores."""
    side_indices = {side: matches.pop(side) for side in ("left", "right")}
    carry_columns = {
        f"{side}_{name}": rows.column(name).take(idx)
        for side, idx in side_indices.items()
        for name in carry
    }
    return pa.record_batch(
        carry_columns
        | matches
        | {"score": to_fixed_point(matches["score"]) / SCORE_SCALE}
    )
