"""Reducers that filter or aggregate the matches in a score block.

Among near-duplicates, almost every pair in a block is a match. Except for ``keep_all_pairs``, these
reducers produce output proportional to the number of rows in the block, not the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from twinsift.kernels.batches import values
from twinsift.kernels.graphs import find_component_roots

# Fixed-point scale for scores, equivalent to rounding to nine decimal places.
SCORE_SCALE = 1e9
# For k up to this value, repeated argmax is faster than running argpartition on each row.
SMALL_TOP_K = 12
# Output schemas of ``count_matches_by_threshold`` and ``count_field_agreements``, excluding the left and right rows.
MATCH_COUNTS_SCHEMA = "score double, partners bigint, has_earlier boolean"
FIELD_AGREEMENT_SCHEMA = """
    score double, field bigint, pairs bigint, both_null bigint, any_null bigint, same_text bigint, same_tokens bigint"""


@dataclass(frozen=True)
class ScoreBlock:
    """A ``cosines`` matrix and its ``matches`` mask. ``lefts`` and ``rights`` are indices into ``rows``."""

    rows: pa.RecordBatch
    lefts: np.ndarray
    rights: np.ndarray
    cosines: np.ndarray
    matches: np.ndarray

    def mirrored(self) -> ScoreBlock:
        return ScoreBlock(
            self.rows, self.rights, self.lefts, self.cosines.T, self.matches.T
        )

    def of_rights(self, name: str) -> np.ndarray:
        return values(self.rows.select([name]).take(self.rights), name)


# Parallel arrays holding each pair's ``left`` and ``right`` row index, its ``score`` and any extra columns.
MatchArrays = dict[str, np.ndarray]
MatchReducer = Callable[[ScoreBlock], MatchArrays]


def to_fixed_point(cosines: np.ndarray) -> np.ndarray:
    """Scale cosines and round half up. The epsilon stops floating-point error from rounding exact halves down."""
    scaled = np.multiply(cosines, SCORE_SCALE, order="C")
    scaled += 0.5 + 1e-6
    return np.floor(scaled, out=scaled)


def meets_threshold(cosines: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the cosines that meet the threshold after rounding."""
    return cosines >= threshold - 0.5 / SCORE_SCALE


def concat_matches(chunks: Iterable[MatchArrays]) -> MatchArrays:
    chunks = list(chunks)
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def keep_all_pairs(block: ScoreBlock) -> MatchArrays:
    return _gather_matches(
        block, *np.divmod(np.flatnonzero(block.matches), len(block.rights))
    )


def make_bidirectional(keep: MatchReducer) -> MatchReducer:
    """Apply a per-left-row reducer to both sides. In each output pair, ``left`` is the row it was selected for."""
    return lambda block: concat_matches([keep(block), keep(block.mirrored())])


def with_reversed_pairs(pairs: MatchArrays) -> MatchArrays:
    return concat_matches(
        [pairs, pairs | {"left": pairs["right"], "right": pairs["left"]}]
    )


def restrict_to_smaller_ids(keep: MatchReducer) -> MatchReducer:
    """Restrict a reducer to matches whose right id is smaller than the left id."""

    def reduce_filtered(block: ScoreBlock) -> MatchArrays:
        is_smaller = block.of_rights("id") < block.mirrored().of_rights("id")[:, None]
        return keep(replace(block, matches=block.matches & is_smaller))

    return reduce_filtered


def restrict_to_different(column: str, keep: MatchReducer) -> MatchReducer:
    """Restrict a reducer to matches whose rows have different values in ``column``."""

    def reduce_filtered(block: ScoreBlock) -> MatchArrays:
        codes = pd.factorize(
            np.concatenate(
                [block.of_rights(column), block.mirrored().of_rights(column)]
            )
        )[0]
        right_codes, left_codes = np.split(codes, [len(block.rights)])
        return keep(
            replace(block, matches=block.matches & (left_codes[:, None] != right_codes))
        )

    return reduce_filtered


def keep_best_per_group(*group_columns: str) -> MatchReducer:
    """Keep the highest-scoring match for each combination of left and right values in ``group_columns``."""

    def keep(block: ScoreBlock) -> MatchArrays:
        pairs = pd.DataFrame(keep_all_pairs(block)).sort_values(
            "score", ascending=False
        )
        group_keys = [
            block.rows.select(group_columns).take(pairs[side].to_numpy()).to_pandas()
            for side in ("left", "right")
        ]
        is_first = (
            ~pd.concat(group_keys, axis=1, ignore_index=True)
            .duplicated()
            .to_numpy(bool)
        )
        return {name: pairs[name].to_numpy()[is_first] for name in pairs}

    return keep


def best(k: int) -> MatchReducer:
    """Keep the top ``k`` matches for each left row, breaking ties by smaller id."""

    def keep(block: ScoreBlock) -> MatchArrays:
        matches = block.matches.copy()
        rows_over_limit = np.flatnonzero(matches.sum(axis=1, dtype=np.int32) > k)
        if len(rows_over_limit):
            # Fixed-point scores are integers, so subtracting a fraction based on id order only breaks ties.
            scores = to_fixed_point(
                block.cosines
                if len(rows_over_limit) == len(matches)
                else block.cosines[rows_over_limit]
            )
            scores -= np.argsort(np.argsort(block.of_rights("id"))) / len(block.rights)
            np.copyto(scores, -np.inf, where=~matches[rows_over_limit])
            matches[rows_over_limit] = False
            matches[rows_over_limit[:, None], _top_k_indices(scores, k)] = True
        return keep_all_pairs(replace(block, matches=matches))

    return keep


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores. May modify ``scores`` in place."""
    if k > SMALL_TOP_K:
        return np.argpartition(scores, -k, axis=1)[:, -k:]
    top_indices = np.empty((len(scores), k), np.intp)
    for rank in range(k):
        top_indices[:, rank] = scores.argmax(axis=1)
        scores[np.arange(len(scores)), top_indices[:, rank]] = -np.inf
    return top_indices


def keep_first_by(*sort_columns: str) -> MatchReducer:
    """Keep the first match for each left row, ordered by ``sort_columns``."""

    def keep(block: ScoreBlock) -> MatchArrays:
        columns = np.lexsort([block.of_rights(name) for name in reversed(sort_columns)])
        matched = np.flatnonzero(block.matches.any(axis=1))
        return _gather_matches(
            block, matched, columns[block.matches[matched][:, columns].argmax(axis=1)]
        )

    return keep


def count_matches_by_threshold(thresholds: Sequence[float]) -> MatchReducer:
    """For each left row and threshold, sum the ``copies`` of its matches into ``partners``.

    ``has_earlier`` indicates whether any of those matches has a smaller id. Each output record
    pairs the row with itself and stores the threshold in ``score``.
    """

    def keep(block: ScoreBlock) -> MatchArrays:
        matched = np.flatnonzero(block.matches.any(axis=1))
        cosines = block.cosines[matched] * block.matches[matched]
        is_earlier = (
            block.of_rights("id") < block.mirrored().of_rights("id")[matched, None]
        )
        row_indices = block.lefts[matched]
        copies = block.of_rights("copies")
        chunks = []
        for threshold in thresholds:
            is_match = meets_threshold(cosines, threshold)
            aggregates = {
                "partners": np.einsum("ij,j", is_match, copies),
                "has_earlier": (is_match & is_earlier).any(axis=1),
            }
            chunks.append(
                {
                    "left": row_indices,
                    "right": row_indices,
                    "score": np.full(len(row_indices), threshold),
                }
                | aggregates
            )
        counts = concat_matches(chunks)
        return {name: column[counts["partners"] > 0] for name, column in counts.items()}

    return keep


def count_field_agreements(block: ScoreBlock) -> MatchArrays:
    """Count matching record pairs by field and agreement type.

    Rows must have ``copies`` and per-field ``text_hashes`` and ``token_hashes``, where a hash of 0 means null.
    """
    left, right, _ = keep_all_pairs(block).values()
    copies = values(block.rows, "copies")
    text_hashes, token_hashes = (
        block.rows.column(name).flatten().to_numpy().reshape(len(copies), -1).T
        for name in ("text_hashes", "token_hashes")
    )
    pair_counts = copies[left] * copies[right]
    sums = []
    for text_hash, token_hash in zip(text_hashes, token_hashes):
        left_hash = text_hash[left]
        right_hash = text_hash[right]
        masks = (
            (left_hash == 0) & (right_hash == 0),
            (left_hash == 0) | (right_hash == 0),
            left_hash == right_hash,
            token_hash[left] == token_hash[right],
        )
        sums.append([pair_counts.sum(), *(pair_counts[mask].sum() for mask in masks)])
    placeholder_rows = np.repeat(block.lefts[0], len(sums))
    counts = dict(
        zip(
            ("pairs", "both_null", "any_null", "same_text", "same_tokens"),
            np.array(sums).T,
        )
    )
    return {
        "left": placeholder_rows,
        "right": placeholder_rows,
        "score": np.zeros(len(sums)),
        "field": np.arange(len(sums)),
    } | counts


def sum_unflagged_matches(flag_column: str, *sum_columns: str) -> MatchReducer:
    """Keep all matches whose right row is flagged, and aggregate the rest per left row.

    Each aggregate pairs the left row with itself and stores its totals in ``summed_<name>`` columns.
    """

    def keep(block: ScoreBlock) -> MatchArrays:
        is_flagged = block.of_rights(flag_column)
        flagged_pairs = keep_all_pairs(
            replace(block, matches=block.matches & is_flagged)
        )
        unflagged_matches = block.matches & ~is_flagged
        matched = np.flatnonzero(unflagged_matches.any(axis=1))
        sums = {
            "left": block.lefts[matched],
            "right": block.lefts[matched],
            "score": np.zeros(len(matched)),
        }
        for name in sum_columns:
            sums[f"summed_{name}"] = unflagged_matches[matched] @ block.of_rights(name)
            flagged_pairs[f"summed_{name}"] = np.zeros(
                len(flagged_pairs["left"]), np.int64
            )
        return concat_matches([flagged_pairs, sums])

    return keep


def spanning_links(thresholds: Sequence[float]) -> MatchReducer:
    """Reduce matches to a spanning forest that preserves the connected components at each threshold.

    Each edge stores the threshold in ``score``, and its endpoints are not necessarily a direct match.
    """

    def keep(block: ScoreBlock) -> MatchArrays:
        nodes = np.arange(block.rows.num_rows)
        src, dst, cosines = keep_all_pairs(block).values()
        edges = []
        for threshold in sorted(thresholds, reverse=True):
            is_match = meets_threshold(cosines, threshold)
            roots = find_component_roots(len(nodes), src[is_match], dst[is_match])
            non_roots = nodes[roots != nodes]
            edges.append(
                {
                    "left": roots[non_roots],
                    "right": non_roots,
                    "score": np.full(len(non_roots), threshold),
                }
            )
            src = roots[src[~is_match]]
            dst = roots[dst[~is_match]]
            cosines = cosines[~is_match]
        return concat_matches(edges)

    return keep


def keep_spanning_edges(flag_column: str) -> MatchReducer:
    """Reduce matches between unflagged rows to a spanning forest with the same connected components.

    Each flagged row keeps its matches with other flagged rows and its best match in each component.
    """

    def keep(block: ScoreBlock) -> MatchArrays:
        nodes = np.arange(block.rows.num_rows)
        is_flagged = values(block.rows, flag_column)
        src, dst, cosines = keep_all_pairs(block).values()
        both_unflagged = ~is_flagged[src] & ~is_flagged[dst]
        roots = find_component_roots(
            len(nodes), src[both_unflagged], dst[both_unflagged]
        )
        non_roots = nodes[roots != nodes]
        flagged_edges = np.flatnonzero(~both_unflagged)[
            np.argsort(-cosines[~both_unflagged])
        ]
        flagged_edges = flagged_edges[
            np.unique(
                roots[src[flagged_edges]] * len(nodes) + roots[dst[flagged_edges]],
                return_index=True,
            )[1]
        ]
        spanning_edges = {
            "left": roots[non_roots],
            "right": non_roots,
            "score": np.ones(len(non_roots)),
        }
        return concat_matches(
            [
                spanning_edges,
                {
                    "left": src[flagged_edges],
                    "right": dst[flagged_edges],
                    "score": cosines[flagged_edges],
                },
            ]
        )

    return keep


def _gather_matches(
    block: ScoreBlock, rows: np.ndarray, columns: np.ndarray
) -> MatchArrays:
    return {
        "left": block.lefts[rows],
        "right": block.rights[columns],
        "score": block.cosines[rows, columns],
    }
