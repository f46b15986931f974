"""Exact similarity join for short texts within a small edit distance.

Split a text into ``d + 2`` segments. ``d`` edits leave at least two segments unchanged and shifted by at
most a few positions, so a pair of segments forms a join key with no false negatives (based on Li et al.,
"Pass-Join", 2011). The number of keys per text does not depend on its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from twinsift.kernels.scoring import LEFT, RIGHT
from twinsift.operators.copies import group_exact_duplicates
from twinsift.operators.frames import normalize_pair_order, union_all
from twinsift.operators.tiles import measure_and_assign_tiles


class Alignment(NamedTuple):
    """The indices and shifts of two unchanged segments in a text that is ``growth`` code points longer."""

    growth: int
    first: int
    first_shift: int
    second: int
    second_shift: int


def alignments(max_distance: int) -> Iterator[Alignment]:
    """Yield every feasible alignment of the first two unchanged segments. Each skipped segment costs an edit."""
    shifts = range(-max_distance, max_distance + 1)
    segment_pairs = combinations(range(max_distance + 2), 2)
    for length_diff, (first, second), first_shift, second_shift in product(
        range(max_distance + 1), segment_pairs, shifts, shifts
    ):
        gaps = [(first, first_shift), (second - first - 1, second_shift - first_shift)]
        min_edits = sum(
            max(edited_count, abs(shift)) for edited_count, shift in gaps
        ) + abs(length_diff - second_shift)
        if min_edits <= max_distance and all(
            edited_count or not shift for edited_count, shift in gaps
        ):
            yield Alignment(length_diff, first, first_shift, second, second_shift)


def edit_distance_pairs(
    records: DataFrame, blocking_columns: Sequence[str], max_distance: int
) -> DataFrame:
    """Find record pairs with equal ``blocking_columns`` whose ``text`` differs by 1 to ``max_distance`` edits.

    Returns ``left_id`` and ``right_id`` (smaller id on the left), the blocking columns and ``edit_distance``.
    """
    duplicate_groups = group_exact_duplicates(records, [*blocking_columns, "text"])
    probes = list(alignments(max_distance))
    unshifted_probes = [
        probe
        for probe in probes
        if not (probe.growth or probe.first_shift or probe.second_shift)
    ]
    tiles = measure_and_assign_tiles(
        union_all(
            _postings(
                duplicate_groups.groups,
                blocking_columns,
                side,
                side_alignments,
                max_distance + 2,
            )
            for side, side_alignments in ((LEFT, probes), (RIGHT, unshifted_probes))
        )
    )
    longer_texts, shorter_texts = (
        tiles.filter(f"side = {side}").selectExpr(
            "tile", *blocking_columns, f"id AS {prefix}_id", f"text AS {prefix}_text"
        )
        for side, prefix in ((LEFT, "left"), (RIGHT, "right"))
    )
    matched_pairs = (
        longer_texts.join(shorter_texts, ["tile", *blocking_columns])
        .filter("length(left_text) > length(right_text) OR left_id < right_id")
        .withColumn(
            "edit_distance", levenshtein("left_text", "right_text", max_distance)
        )
        .filter("edit_distance > 0")
        .select("left_id", "right_id", *blocking_columns, "edit_distance")
    )
    return duplicate_groups.record_pairs(normalize_pair_order(matched_pairs).distinct())


def _postings(
    texts: DataFrame,
    blocking_columns: Sequence[str],
    side: int,
    side_alignments: Sequence[Alignment],
    segment_count: int,
) -> DataFrame:
    def build_segment_expr(index_column: str) -> str:
        start, end = (
            f"int(short_length * ({index_column} + {offset}) DIV {segment_count})"
            for offset in (0, 1)
        )
        return f"substr(text, {start} + {index_column}_shift + 1, {end} - {start})"

    alignment_structs = ", ".join(
        f"struct{tuple(alignment)}" for alignment in side_alignments
    )
    join_key = ", ".join(
        [
            *blocking_columns,
            "short_length",
            "first",
            "second",
            build_segment_expr("first"),
            build_segment_expr("second"),
        ]
    )
    return (
        texts.selectExpr(
            "*",
            f"inline(array({alignment_structs})) AS ({', '.join(Alignment._fields)})",
        )
        .withColumn("short_length", expr("length(text) - growth"))
        .selectExpr(
            "id",
            "text",
            *blocking_columns,
            f"{side} AS side",
            f"xxhash64({join_key}) AS bucket",
        )
    )
