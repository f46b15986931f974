"""Score the tiles of a prefix-filter similarity join, where nearly all pairs are below the threshold.

Each task recursively splits its buckets by the next shared term, without a shuffle. The remaining
candidate pairs are pruned with an upper bound computed from per-term-group norms (``outlines``), and
only those that pass are scored. Neither step introduces false negatives.

For records made of common terms, the match count grows with the table size. In top-k mode, the bound
must also reach the row's k-th best score so far (see ``_TopKScores.floors``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from twinsift.kernels.batches import (
    Batches,
    to_list_array,
    entries,
    rebatch_by_size,
    concat_ranges,
    row_offsets,
    values,
    rebatch_by_key,
)
from twinsift.kernels.cosines import skipped_terms_mask, sparse_cosines
from twinsift.kernels.keep import (
    ScoreBlock,
    MatchArrays,
    MatchReducer,
    with_reversed_pairs,
    meets_threshold,
)
from twinsift.kernels.scoring import (
    MASS_TOLERANCE,
    to_pair_batches,
    blocks,
    find_candidate_ranges,
    find_candidate_rows,
    composite_sort_key,
    tile_sort_keys,
)

# One extra posting costs about as much as computing upper bounds for this many pairs.
POSTING_PAIRS = 100
# Split a bucket only if that reduces its cost below this fraction of the original.
MAX_SPLIT_COST_RATIO = 0.9
# Chunk sizes: postings per split, terms per comparison, and matches per block.
STEP_POSTINGS = 50_000
STEP_TERMS = 100_000
STEP_MATCHES = 192
# Tolerance for upper bounds, well above the rounding error of their float32 products.
BOUND_TOLERANCE = 1e-4


def build_prefix_postings(
    batches: Batches, needed: float, skipped: Sequence[int]
) -> Batches:
    """Emit a posting for each term whose squared suffix norm is at least ``needed``, excluding ``skipped`` terms.

    The term is the posting's tile key. Each posting holds only the vector suffix starting at that term.
    """
    for vectors in rebatch_by_size(batches, 2048):
        row_idx, terms = entries(vectors, "terms")
        weights, reach = (
            vectors[name].flatten().to_numpy().astype(float)
            for name in ("weights", "mass_from")
        )
        prefix_idx = np.flatnonzero(reach >= needed)
        prefix_idx = prefix_idx[
            ~np.isin(terms[prefix_idx], np.array(skipped, np.int64))
        ]
        sizes = row_offsets(row_idx, len(vectors))[row_idx[prefix_idx] + 1] - prefix_idx
        suffix_idx = concat_ranges(prefix_idx, sizes)
        offsets = np.append(0, np.cumsum(sizes))
        zeros = np.zeros(len(prefix_idx), np.int32)
        yield pa.record_batch(
            {name: vectors[name].take(row_idx[prefix_idx]) for name in ("id", "side")}
            | {
                "tile": terms[prefix_idx],
                "terms": to_list_array(offsets, terms[suffix_idx]),
                "weights": to_list_array(offsets, weights[suffix_idx]),
            }
            | {
                "reach": reach[prefix_idx],
                "path": to_list_array(np.arange(len(prefix_idx) + 1), zeros),
                "next_term": zeros + 1,
            }
        )


def score_postings(
    batches: Batches,
    threshold: float,
    keep: MatchReducer,
    carry: Sequence[str],
    length: int = 0,
    mutual: bool = False,
) -> Batches:
    """Find the matches in each tile, like ``score_tiles``.

    Pass ``length`` if ``keep`` retains only that many top matches per left row, and ``mutual`` if also per right row.
    """

    def reduce_matches(tiles: _Tiles, rows: pa.RecordBatch) -> Iterator[MatchArrays]:
        for postings in tiles.narrowed(tiles.postings):
            for matches in tiles.matches(postings):
                if isinstance(matches, ScoreBlock):
                    yield _apply_reducer(keep, rows, matches)
                elif tiles.lists:
                    yield tiles.lists.entered(matches)
                else:
                    yield from (
                        _apply_reducer(keep, rows, block)
                        for block in _to_score_blocks(rows, matches)
                    )

    for rows in rebatch_by_key(batches, "tile"):
        rows = rows.take(
            np.union1d(
                *find_candidate_rows(
                    *find_candidate_ranges(*tile_sort_keys(rows), threshold)
                )
            )
        )
        if len(rows):
            top_k = _TopKScores(rows, length, mutual) if length else None
            yield from to_pair_batches(
                rows,
                reduce_matches(_Tiles(rows, threshold, top_k), rows.select(carry)),
                carry,
            )


@dataclass(frozen=True)
class _Postings:
    """Postings that reference their vector by ``row`` index. ``path`` has one row per posting, padded with -1."""

    row: np.ndarray
    bucket: np.ndarray
    reach: np.ndarray
    next_term: np.ndarray
    path: np.ndarray

    def take(self, idx: np.ndarray | slice) -> _Postings:
        return _Postings(
            self.row[idx],
            self.bucket[idx],
            self.reach[idx],
            self.next_term[idx],
            self.path[idx],
        )


class _TopKScores:
    """The running top ``length`` scores of each row within its tile, ascending. The first is the row's cutoff."""

    def __init__(self, rows: pa.RecordBatch, length: int, mutual: bool):
        self.scores = np.zeros((length, len(rows)), np.float32)
        self.mutual = mutual
        ids = rows["id"].dictionary_encode("encode").indices.to_numpy()
        # Rows with the same id occupy a single top-k slot, so only one of them may raise a cutoff.
        self.takes_place = ~pd.Index(
            pd.factorize(values(rows, "tile"))[0] * len(rows) + ids
        ).duplicated()

    def floors(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return the cutoff score below which each pair cannot enter any top-k list."""
        cutoffs = self.scores[0]
        return (
            np.minimum(cutoffs[left_rows], cutoffs[right_rows])
            if self.mutual
            else cutoffs[left_rows]
        ) - BOUND_TOLERANCE

    def entered(self, matches: MatchArrays) -> MatchArrays:
        """Merge in new matches and return the directed pairs that are still in the top k, including ties."""
        matches, (length, _) = (
            with_reversed_pairs(matches) if self.mutual else matches
        ), self.scores.shape
        left, right, scores = matches.values()
        improves_top_k = (
            scores > self.scores[0, left] + BOUND_TOLERANCE
        ) & self.takes_place[right]
        rows, new_counts = np.unique(left[improves_top_k], return_counts=True)
        # Scores are below 2, so a single composite key sorts by row and then by score.
        merged = np.sort(
            np.append(
                2.0 * left[improves_top_k] + scores[improves_top_k],
                2.0 * rows + self.scores[:, rows],
            )
        )
        self.scores[:, rows] = (
            merged[np.cumsum(new_counts + length) + np.arange(-length, 0)[:, None]]
            - 2.0 * rows
        )
        in_top_k = scores >= self.scores[0, left] - BOUND_TOLERANCE
        return {name: column[in_top_k] for name, column in matches.items()}


class _Tiles:
    """The flattened vectors and ``postings`` of a batch of complete tiles."""

    def __init__(
        self, rows: pa.RecordBatch, threshold: float, lists: _TopKScores | None
    ):
        self.vectors = rows.select(["terms", "weights"])
        self.threshold = threshold
        self.lists = lists
        row_idx, terms = entries(rows, "terms")
        self.codes = pd.factorize(terms, size_hint=len(rows))[0]
        self.weights = rows["weights"].flatten().to_numpy()
        self.code_count = self.codes.max() + 1
        self.starts = row_offsets(row_idx, len(rows))
        self.sizes, self.mass_before = np.diff(self.starts), np.concatenate(
            [[0], np.cumsum(self.weights**2)]
        )
        self.outlines = _term_group_norms(
            row_idx,
            self.codes,
            np.where(skipped_terms_mask(rows, row_idx), 0, self.weights),
        )

        path_rows, positions = entries(rows, "path")
        depths = np.bincount(path_rows, minlength=len(rows))
        path = np.full((len(rows), depths.max()), -1, np.int32)
        path[np.arange(depths.max()) < depths[:, None]] = positions
        tile, self.side, reach = tile_sort_keys(rows)
        self.postings = _Postings(
            np.arange(len(rows)), tile, reach, values(rows, "next_term"), path
        )

    def narrowed(self, postings: _Postings) -> Iterator[_Postings]:
        """Recursively split buckets while that lowers the estimated cost. Yield sorted postings of complete buckets."""
        term_start = self.starts[postings.row] + postings.next_term
        slack = np.maximum(postings.reach - self.threshold**2 + MASS_TOLERANCE, 0)
        term_end = np.searchsorted(
            self.mass_before, self.mass_before[term_start] + slack, "right"
        )
        fanout = np.minimum(term_end, self.starts[postings.row + 1] + 1) - term_start
        split_cost = POSTING_PAIRS * np.bincount(postings.bucket, fanout)
        max_cost = MAX_SPLIT_COST_RATIO * np.bincount(
            postings.bucket, self._partner_counts(postings)
        )
        split_idx = np.flatnonzero((split_cost < max_cost)[postings.bucket])
        children, parents = self._split(postings.take(split_idx), fanout[split_idx])
        should_split = (
            split_cost
            + np.bincount(parents, self._partner_counts(children), len(split_cost))
            < max_cost
        )
        yield postings.take(~should_split[postings.bucket])
        children = children.take(should_split[parents])
        chunk_starts = np.unique(
            np.searchsorted(children.bucket, children.bucket[::STEP_POSTINGS])
        )
        for start, end in pairwise([*chunk_starts, len(children.row)]):
            yield from self.narrowed(children.take(slice(start, end)))

    def matches(self, postings: _Postings) -> Iterator[ScoreBlock | MatchArrays]:
        """Yield the matches owned by the postings' buckets, as score blocks if dense and match arrays if sparse."""
        start, end = self._partner_ranges(postings)
        sizes = self.sizes[postings.row]
        pending = []
        pending_terms = 0
        for left_idx, right_idx in blocks(start, end):
            bounds = (
                self.outlines.take(postings.row[left_idx], 0)
                @ self.outlines.take(postings.row[right_idx], 0).T
            )
            passes_bound = bounds >= self.threshold - BOUND_TOLERANCE
            sparse_cost = block_cost = passes_bound.size // 2 + 3 * (
                sizes[left_idx].sum() + sizes[right_idx].sum()
            )
            if np.count_nonzero(passes_bound) < passes_bound.size // 4:
                cells = np.flatnonzero(passes_bound)
                pair_left = left_idx[cells // len(right_idx)]
                pair_right = right_idx[cells % len(right_idx)]
                is_candidate = (pair_right >= start[pair_left]) & (
                    pair_right < end[pair_left]
                )
                if self.lists:
                    is_candidate &= bounds.take(cells) >= self.lists.floors(
                        postings.row[pair_left], postings.row[pair_right]
                    )
                pairs = np.stack([pair_left[is_candidate], pair_right[is_candidate]])
                sparse_cost = sizes[pairs].sum()
            if sparse_cost >= block_cost:
                candidate_mask = (right_idx >= start[left_idx, None]) & (
                    right_idx < end[left_idx, None]
                )
                yield self._block(
                    postings.take(left_idx), postings.row[right_idx], candidate_mask
                )
            elif sparse_cost:
                pending.append(pairs)
                pending_terms += sparse_cost
            if pending_terms > STEP_TERMS:
                yield self._listed(postings, *np.hstack(pending))
                pending, pending_terms = [], 0
        if pending:
            yield self._listed(postings, *np.hstack(pending))

    def _partner_ranges(self, postings: _Postings) -> tuple[np.ndarray, np.ndarray]:
        return find_candidate_ranges(
            postings.bucket, self.side[postings.row], postings.reach, self.threshold
        )

    def _partner_counts(self, postings: _Postings) -> np.ndarray:
        start, end = self._partner_ranges(postings)
        return end - start

    def _split(
        self, postings: _Postings, fanout: np.ndarray
    ) -> tuple[_Postings, np.ndarray]:
        """Emit child postings for the next ``fanout`` term positions. A position past the end means no further term."""
        parent_idx = np.repeat(np.arange(len(fanout)), fanout)
        position = concat_ranges(postings.next_term, fanout)
        row = postings.row[parent_idx]
        term_idx = self.starts[row] + position
        is_term = position < self.sizes[row]
        reach = (
            postings.reach
            + self.mass_before[self.starts[postings.row] + postings.next_term]
        )
        reach = reach[parent_idx] - self.mass_before[term_idx]
        code = np.where(
            is_term, self.codes.take(term_idx, mode="clip"), self.code_count
        )
        bucket = pd.factorize(
            postings.bucket[parent_idx] * (self.code_count + 1) + code,
            size_hint=len(fanout),
        )[0]
        order = np.argsort(composite_sort_key(bucket, self.side[row], reach))
        path = np.column_stack(
            [
                postings.path[parent_idx],
                np.where(is_term, position, -1).astype(np.int32),
            ]
        )
        return (
            _Postings(row, bucket, reach, position + is_term, path).take(order),
            postings.bucket[parent_idx[order]],
        )

    def _block(
        self,
        left_postings: _Postings,
        right_rows: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> ScoreBlock:
        path = to_list_array(
            row_offsets(np.nonzero(left_postings.path >= 0)[0], len(left_postings.row)),
            left_postings.path[left_postings.path >= 0],
        )
        left = self.vectors.take(left_postings.row).append_column(
            "next_term", pa.array(left_postings.next_term)
        )
        cosines = sparse_cosines(
            left.append_column("path", path), self.vectors.take(right_rows)
        )
        return ScoreBlock(
            self.vectors,
            left_postings.row,
            right_rows,
            cosines,
            candidate_mask & meets_threshold(cosines, self.threshold),
        )

    def _listed(
        self, postings: _Postings, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> MatchArrays:
        """Score pairs of postings. Pairs sharing a term that the path skipped are counted in another bucket."""
        left_postings = postings.take(left_idx)
        right_rows = postings.row[right_idx]
        (left_keys, left_term_idx), (right_keys, right_term_idx) = self._keys(
            left_postings.row
        ), self._keys(right_rows)
        left_hits, right_hits = _find_matching_keys(left_keys, right_keys)
        pair_idx = left_keys[left_hits] // self.code_count
        term_idx = left_term_idx[left_hits]
        cosines = np.bincount(
            pair_idx,
            self.weights[term_idx] * self.weights[right_term_idx[right_hits]],
            len(left_idx),
        )
        prefix_overlap = np.bincount(
            pair_idx[
                term_idx
                < (self.starts[left_postings.row] + left_postings.next_term)[pair_idx]
            ],
            minlength=len(left_idx),
        )
        is_match = meets_threshold(cosines, self.threshold) & (
            prefix_overlap == (left_postings.path >= 0).sum(axis=1)
        )
        return {
            "left": left_postings.row[is_match],
            "right": right_rows[is_match],
            "score": cosines[is_match],
        }

    def _keys(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's composite join key (position in ``rows``, term code) and its flat index."""
        term_idx = concat_ranges(self.starts[rows], self.sizes[rows])
        return (
            np.repeat(np.arange(len(rows)) * self.code_count, self.sizes[rows])
            + self.codes[term_idx],
            term_idx,
        )


def _find_matching_keys(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each side's indices of shared keys. Sorting with indices in the low bits is faster than a hash join."""
    index_bits = (len(left) + len(right)).bit_length()
    packed = np.sort(
        np.concatenate([left, right]) << index_bits | np.arange(len(left) + len(right))
    )
    match_idx = np.flatnonzero((packed[1:] ^ packed[:-1]) >> index_bits == 0)
    index_mask = (1 << index_bits) - 1
    return packed[match_idx] & index_mask, (packed[match_idx + 1] & index_mask) - len(
        left
    )


def _term_group_norms(
    rows: np.ndarray, codes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each vector's L2 norm per term group. By Cauchy-Schwarz, their dot products upper-bound the cosines.

    Groups are roughly balanced by occurrence count, so frequent terms get a group of their own.
    """
    row_count = rows[-1] + 1
    counts = np.bincount(codes)
    num_groups = int(np.clip(5 * len(rows) // row_count, 64, 128))
    order = np.argsort(-counts)
    capped_counts = np.minimum(counts[order], len(codes) / (2 * num_groups))
    group = np.empty(len(counts), np.int64)
    group[order] = (
        (np.cumsum(capped_counts) - capped_counts) * num_groups / capped_counts.sum()
    )
    squared_norms = np.zeros(row_count * num_groups, np.float32)
    np.add.at(
        squared_norms,
        rows * num_groups + group[codes],
        np.square(weights, dtype=np.float32),
    )
    return np.sqrt(squared_norms, out=squared_norms).reshape(row_count, num_groups)


def _to_score_blocks(
    rows: pa.RecordBatch, matches: MatchArrays
) -> Iterator[ScoreBlock]:
    for start in range(0, len(matches["left"]), STEP_MATCHES):
        left, right, scores = (
            column[start : start + STEP_MATCHES] for column in matches.values()
        )
        (left_rows, left_idx), (right_rows, right_idx) = (
            np.unique(side_rows, return_inverse=True) for side_rows in (left, right)
        )
        cosines, match_mask = (
            np.zeros((len(left_rows), len(right_rows)), dtype)
            for dtype in (float, bool)
        )
        cosines[left_idx, right_idx], match_mask[left_idx, right_idx] = scores, True
        yield ScoreBlock(rows, left_rows, right_rows, cosines, match_mask)


def _apply_reducer(
    keep: MatchReducer, rows: pa.RecordBatch, block: ScoreBlock
) -> MatchArrays:
    """Apply the reducer to only the rows the block references, since its cost may grow with the row count."""
    block_rows, local_idx = np.unique(
        np.concatenate([block.lefts, block.rights]), return_inverse=True
    )
    matches = keep(
        ScoreBlock(
            rows.take(block_rows),
            *np.split(local_idx, [len(block.lefts)]),
            block.cosines,
            block.matches,
        )
    )
    return matches | {side: block_rows[matches[side]] for side in ("left", "right")}
