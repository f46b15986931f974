"""Uniform sampling of matching record pairs without enumerating all pairs."""

from __future__ import annotations

import random
from collections.abc import Collection, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, expr, lit

from twinsift.functions.scores import highest_threshold_met
from twinsift.kernels.keep import (
    MATCH_COUNTS_SCHEMA,
    restrict_to_smaller_ids,
    make_bidirectional,
    count_matches_by_threshold,
)
from twinsift.operators.copies import DuplicateGroups
from twinsift.operators.frames import prefix_columns
from twinsift.operators.numbering import with_row_number, with_running_total
from twinsift.operators.prefix_join import prefix_join
from twinsift.operators.token_index import TokenIndex
from twinsift.scratch import materialize

# Number of record pairs between two groups, or within a group that is paired with itself.
RECORD_PAIR_COUNT_EXPR = "if(left_id = right_id, left_copies * (left_copies - 1) DIV 2, left_copies * right_copies)"


def sample_record_pairs(
    index: TokenIndex, bands: Sequence[float], sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` distinct record pairs per score ``band``, or all if there are fewer.

    Pairs are counted under the group with the larger id and indexed arithmetically. Indices are then
    sampled, and matches are enumerated only for the groups containing them. ``band_pairs`` is a band's
    exact pair count. The sample is deterministic regardless of input row order.
    """
    counts = _with_cumulative_pair_count(
        _count_pairs_per_group(index, sorted(bands)), ["band", "left_id"]
    )
    band_size_by_draw: dict[int, int] = {}
    rng, start = random.Random(seed), 0
    for end in sorted(
        row[1] for row in counts.groupBy("band").max("pairs_so_far").collect()
    ):
        band_size_by_draw |= dict.fromkeys(
            rng.sample(range(start, end), min(sample_size, end - start)), end - start
        )
        start = end
    assigned_draws = materialize(_assign_draws_to_rows(counts, band_size_by_draw))

    # Reindex the draws over the sampled groups only, skipping the pairs of all other groups.
    rows = assigned_draws.collect()
    groups = sorted({(row.band, row.left_id, row.record_pairs) for row in rows})
    group_offsets = dict(
        zip(
            (group[:2] for group in groups),
            accumulate((group[2] for group in groups), initial=0),
        )
    )
    draws = {
        group_offsets[row.band, row.left_id] + row.number: band_size_by_draw[row.draw]
        for row in rows
    }
    pairs = (
        prefix_join(
            index.vectors,
            min(bands),
            index.vectors.having(assigned_draws.selectExpr("left_id AS id").distinct()),
        )
        .pairs(carry=["copies"])
        .filter("right_id <= left_id")
        .withColumns(
            {
                "band": highest_threshold_met("score", bands),
                "record_pairs": expr(RECORD_PAIR_COUNT_EXPR),
            }
        )
        .join(broadcast(assigned_draws), ["band", "left_id"], "left_semi")
    )
    return _resolve_record_pairs(
        index.copies,
        _with_cumulative_pair_count(pairs, ["band", "left_id", "right_id"]),
        draws,
    )


def _count_pairs_per_group(index: TokenIndex, bands: Sequence[float]) -> DataFrame:
    """Count ``record_pairs`` per ``band`` and ``left_id``. Pairs that reach a band are subtracted from the band below."""
    lower_band = f"get(array({', '.join(f'{band}D' for band in bands)}), place - 2)"
    inter_group_counts = (
        index.join(bands[0])
        .pairs(
            make_bidirectional(
                restrict_to_smaller_ids(count_matches_by_threshold(bands))
            ),
            ["copies"],
            MATCH_COUNTS_SCHEMA,
        )
        .withColumn(
            "place",
            array_position(lit(list(map(float, bands))), col("score")).cast("int"),
        )
        .withColumn("pairs", expr("left_copies * partners"))
        .selectExpr(
            "left_id", f"stack(2, score, pairs, {lower_band}, -pairs) AS (band, pairs)"
        )
    )
    intra_group_counts = index.own_pairs(["copies"]).selectExpr(
        "left_id", f"{bands[-1]}D", RECORD_PAIR_COUNT_EXPR
    )
    return (
        inter_group_counts.union(intra_group_counts)
        .dropna()
        .groupBy("band", "left_id")
        .agg(F.sum("pairs").alias("record_pairs"))
    )


def _with_cumulative_pair_count(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return with_running_total(materialize(df), order_by, "record_pairs", "pairs_so_far")


def _assign_draws_to_rows(
    cumulative_counts: DataFrame, draws: Collection[int]
) -> DataFrame:
    """Match each ``draw`` to the row whose pair range contains it, adding its offset in that range as ``number``."""
    draws_array = f"cast(array({', '.join(map(str, draws))}) AS array<bigint>)"
    draws_in_range = f"filter({draws_array}, draw -> draw >= pairs_so_far - record_pairs AND draw < pairs_so_far)"
    assigned_draws = cumulative_counts.selectExpr(
        "*", f"explode({draws_in_range}) AS draw"
    )
    return assigned_draws.withColumn(
        "number", expr("draw - pairs_so_far + record_pairs")
    )


def _resolve_record_pairs(
    duplicate_groups: DuplicateGroups,
    cumulative_counts: DataFrame,
    draws: dict[int, int],
) -> DataFrame:
    """Resolve sampled pair indices to record pairs. ``draws`` maps each index to the size of its band."""
    band_sizes = pa.table({"draw": list(draws), "band_pairs": list(draws.values())})
    # Within a group, pairs are indexed by the left member's position and a cyclic offset to the right member.
    cyclic_position = "(left_place + number DIV left_copies + 1) % left_copies"
    sampled_pairs = materialize(
        _assign_draws_to_rows(cumulative_counts, draws)
        .join(
            broadcast(
                cumulative_counts.sparkSession.createDataFrame(
                    band_sizes, "draw bigint, band_pairs bigint"
                )
            ),
            "draw",
        )
        .withColumn("left_place", expr("number % left_copies"))
        .withColumn(
            "right_place",
            expr(f"if(left_id = right_id, {cyclic_position}, number DIV left_copies)"),
        )
    )
    member_positions = _number_group_members(
        duplicate_groups,
        sampled_pairs.selectExpr("explode(array(left_id, right_id)) AS group_id"),
    )
    for side in ("left", "right"):
        sampled_pairs = prefix_columns(member_positions, side).join(
            broadcast(sampled_pairs), [f"{side}_id", f"{side}_place"]
        )
    id_exprs = (
        "least(left_member, right_member) AS left_id",
        "greatest(left_member, right_member) AS right_id",
    )
    return sampled_pairs.selectExpr(*id_exprs, "band", "score", "band_pairs")


def _number_group_members(
    duplicate_groups: DuplicateGroups, group_ids: DataFrame
) -> DataFrame:
    """Return the members of a small set of groups, each with its 0-based position in the group by ascending id."""
    members = (
        duplicate_groups.members()
        .join(broadcast(group_ids), "group_id", "left_semi")
        .select("group_id", "id")
    )
    numbered = with_row_number(members, ["group_id", "id"], "position")
    group_offsets = numbered.filter("id = group_id").selectExpr(
        "group_id", "position AS start"
    )
    offset_df = numbered.join(broadcast(group_offsets), "group_id")
    return offset_df.selectExpr(
        "group_id AS id", "position - start AS place", "id AS member"
    )
