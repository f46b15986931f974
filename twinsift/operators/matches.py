"""Per-record answers from an exact search, reached without listing the pairs of records.

Where a function takes ``among``, a condition on the groups, it sees only the matches in which such
a group takes part. Refresh jobs use that to search from the changed records alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from twinsift.kernels.batches import rebatch_by_key
from twinsift.kernels.keep import (
    MATCH_COUNTS_SCHEMA,
    restrict_to_smaller_ids,
    best,
    make_bidirectional,
    keep_first_by,
    count_matches_by_threshold,
)
from twinsift.kernels.ranking import top_k_pairs
from twinsift.operators.copies import DuplicateGroups
from twinsift.operators.frames import (
    top_n_per_key,
    get_key_type,
    map_sorted,
    repartition_if_large,
)
from twinsift.operators.skew import lookup
from twinsift.operators.token_index import TokenIndex, group_by_terms
from twinsift.scratch import materialize_with_metrics

# What a scored pair of ids takes in memory while it is sorted.
PAIR_BYTES = 64


def match_counts_by_threshold(
    index: TokenIndex, thresholds: Sequence[float]
) -> DataFrame:
    """Per ``threshold`` and group with a match: ``group_id``, ``member_count`` and each member's ``match_count``.

    ``has_earlier`` is true if the group matches one of smaller id.
    """
    outside = index.join(min(thresholds)).pairs(
        make_bidirectional(count_matches_by_threshold(thresholds)),
        ["copies"],
        MATCH_COUNTS_SCHEMA,
    )
    inside = (
        index.own_pairs(["copies"])
        .withColumn("score", explode(lit(list(thresholds))))
        .selectExpr("*", "left_copies - 1 AS partners", "false AS has_earlier")
    )
    return (
        outside.unionByName(inside)
        .groupBy(
            expr("score AS threshold"),
            expr("left_id AS group_id"),
            expr("left_copies AS member_count"),
        )
        .agg(
            F.sum("partners").alias("match_count"),
            bool_or("has_earlier").alias("has_earlier"),
        )
    )


def match_counts(index: TokenIndex, threshold: float) -> DataFrame:
    return match_counts_by_threshold(index, [threshold]).drop("threshold")


def best_earlier_matches(index: TokenIndex, threshold: float) -> DataFrame:
    """Per group that matches a group of smaller id: ``group_id``, the best such ``earlier_id``, and ``score``."""
    return (
        index.pairs(threshold, make_bidirectional(restrict_to_smaller_ids(best(1))))
        .groupBy(expr("left_id AS group_id"))
        .agg(
            expr("min_by(right_id, struct(-score, right_id)) AS earlier_id"),
            F.max("score").alias("score"),
        )
    )


def earliest_matches(
    index: TokenIndex, threshold: float, among: str | None = None
) -> DataFrame:
    """Every record with ``duplicate_of``, its smallest match below its own id, and their ``score``."""
    keep = make_bidirectional(keep_first_by("id"))
    pairs = (
        index.pairs_from(among, threshold, keep)
        if among
        else index.pairs(threshold, keep)
    )
    earliest = (
        pairs.filter("right_id < left_id")
        .groupBy(expr("left_id AS group_id"))
        .agg(
            expr("min(right_id) AS earlier_id"),
            expr("min_by(score, right_id) AS earlier_score"),
        )
    )
    is_copy = "id > group_id AND has_terms"
    return index.copies.members(earliest).selectExpr(
        "* EXCEPT (earlier_id, earlier_score)",
        f"coalesce(earlier_id, if({is_copy}, group_id, NULL)) AS duplicate_of",
        f"coalesce(earlier_score, if({is_copy}, 1D, NULL)) AS score",
    )


def top_k_groups(found: DataFrame, length: int, pair_count: float = 0) -> DataFrame:
    """Of directed pairs of groups, which may repeat, each left group's best ``length`` with their ``place``.

    An estimate of their number, ``pair_count``, keeps the tasks small.
    """
    pairs = found.filter("left_id IS NOT NULL").select("left_id", "right_id", "score")
    schema = f"left_id {get_key_type(found, 'left_id')}, right_id {get_key_type(found, 'right_id')}, score double, place int"

    def cut(batches):
        return (
            top_k_pairs(lists, length) for lists in rebatch_by_key(batches, "left_id")
        )

    return map_sorted(
        pairs, [("left_id", "ascending")], cut, schema, pair_count * PAIR_BYTES
    )


def rank_results(
    found: DataFrame, members: DataFrame, length: int, pair_count: float = 0
) -> DataFrame:
    """Turn directed pairs of groups into each left group's best records, ties to the smaller id.

    Returns ``group_id``, ``place`` from 1 to ``length``, ``score`` and the columns of the right groups'
    ``members``. A pair may be found several times. The searches have cut each group's pairs
    per block, so no left id is hot; a right id can be.
    """
    return _rank_and_limit(
        _expand_group_members(found, members, length, pair_count), ["group_id"], length
    )


def join_ranked_results(
    askers: DataFrame,
    largest_group: int,
    found: DataFrame,
    members: DataFrame,
    length: int,
    pair_count: float,
    size: float,
    for_others: Sequence[str] = (),
) -> DataFrame:
    """``ranked_results`` joined to the ``askers`` on their ``group_id``.

    Ranking and joining share one shuffle of the results, also if large groups of askers have to be salted.
    ``size`` is about what the results of all groups take in memory. The columns ``for_others`` may be null in a
    record's match with itself, which spares that shuffle one copy of most texts.
    """

    def ranking_join(
        rows: DataFrame, records: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        return rows.join(
            _rank_and_limit(repartition_if_large(records, keys, size), keys, length),
            keys,
            how,
        )

    listed = _expand_group_members(found, members, length, pair_count, for_others)
    return lookup(
        askers, listed, "group_id", rows_per_key=largest_group, join=ranking_join
    )


def _expand_group_members(
    found: DataFrame,
    members: DataFrame,
    length: int,
    pair_count: float,
    for_others: Sequence[str] = (),
) -> DataFrame:
    groups, sizes = materialize_with_metrics(
        top_k_groups(found, length, pair_count), lists=expr("count_if(place = 1)")
    )

    def sized_join(
        rows: DataFrame, table: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        return repartition_if_large(
            rows, keys, sizes["lists"] * length * PAIR_BYTES
        ).join(table, keys, how)

    # Only a group's smallest ids can win a tie for the places in a list.
    first_members = top_n_per_key(
        members.withColumnRenamed("group_id", "right_id"), ["right_id"], ["id"], length
    )
    if for_others:
        group = Window.partitionBy("right_id")
        is_alone = (count("*").over(group) < length) & (
            F.max("id").over(group) == col("right_id")
        )
        first_members = first_members.withColumn("_is_alone", is_alone)
    records = lookup(
        groups, first_members, "right_id", rows_per_key=sizes["lists"], join=sized_join
    )
    wanted = {
        name: when(expr("left_id != right_id OR NOT _is_alone"), col(name))
        for name in for_others
    }
    records = records.withColumns(wanted)
    return records.drop("right_id", "place", "_is_alone").withColumnRenamed(
        "left_id", "group_id"
    )


def _rank_and_limit(records: DataFrame, keys: list[str], length: int) -> DataFrame:
    place = row_number().over(Window.partitionBy(*keys).orderBy(desc("score"), "id"))
    return records.withColumn("place", place).filter(f"place <= {length}")


def collect_result_lists(
    found: DataFrame, targets: DuplicateGroups, length: int
) -> DataFrame:
    """``ranked_results`` as one row per ``group_id``, with ``results`` of ``id`` and ``score``, best first."""
    ranked = rank_results(found, targets.members().select("group_id", "id"), length)
    return ranked.groupBy("group_id").agg(
        expr("sort_array(collect_list(struct(place, id, score))) AS results")
    )


def best_matches(
    index: TokenIndex, threshold: float, length: int, among: str | None = None
) -> DataFrame:
    """Every record of the index with ``results``, its best other records at or above the threshold."""
    room = length + 1
    if among:
        found = index.pairs_from(among, threshold, make_bidirectional(best(room)))
    else:
        found = index.pairs(threshold, make_bidirectional(best(room))).unionByName(
            index.own_pairs()
        )
    return _exclude_result_id(
        index.copies.members(collect_result_lists(found, index.copies, room)),
        "id",
        length,
    )


def search(
    index: TokenIndex,
    queries: DataFrame,
    threshold: float,
    length: int,
    other_than: str | None = None,
) -> DataFrame:
    """Every query with ``results``, its best records of the index at or above the threshold.

    ``other_than`` names a query column that holds an id which must not be among its results.
    """
    groups = group_by_terms(queries)
    room = length + bool(other_than)
    found = index.pairs_with(groups, threshold, best(room))
    return _exclude_result_id(
        groups.members(collect_result_lists(found, index.copies, room)),
        other_than or "NULL",
        length,
    )


def _exclude_result_id(listed: DataFrame, unwanted_id: str, length: int) -> DataFrame:
    others = (
        f"filter(coalesce(results, array()), result -> NOT result.id <=> {unwanted_id})"
    )
    return listed.withColumn("results", expr(f"slice({others}, 1, {length})"))
