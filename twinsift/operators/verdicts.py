"""Clustering constrained by match and non-match verdicts on record pairs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from twinsift.kernels.keep import keep_spanning_edges
from twinsift.operators.components import connected_components, merge_nodes, relabel
from twinsift.operators.frames import prefix_columns, normalize_pair_order, union_all
from twinsift.operators.graphs import Graph, constrained_components
from twinsift.operators.skew import lookup, join_pair_records
from twinsift.operators.token_index import TokenIndex
from twinsift.scratch import materialize_with_count, materialize


def cluster_with_verdicts(
    index: TokenIndex, threshold: float, verdicts: DataFrame
) -> DataFrame:
    """Return ``id`` and ``cluster_id``, given one ``is_match`` verdict per (``left_id``, ``right_id``) pair.

    Every cluster is connected and contains no rejected pair. Clusters linked by an edge stay separate only
    because of a rejection. Matching records not involved in any rejection always share a cluster, so their pairs
    are never enumerated. The remaining edges are applied in order: confirmed pairs, then matches by descending score.
    """
    rejected_pairs = verdicts.filter("NOT is_match")
    record_count = index.copies.record_count
    units = materialize(_build_merge_units(index, rejected_pairs))
    disputed_ids = rejected_pairs.selectExpr(
        "explode(array(left_id, right_id)) AS id", "true AS is_disputed"
    ).distinct()
    groups = units.join(disputed_ids, "id", "left").groupBy(expr("group_id AS id"))
    similarity_join = index.join_with(
        groups.agg(expr("count(is_disputed) > 0 AS is_disputed")), threshold
    )
    group_pairs = materialize(
        similarity_join.pairs(keep_spanning_edges("is_disputed"), ["is_disputed"])
    )
    is_disputed = expr("left_is_disputed OR right_is_disputed")
    undisputed_labels = materialize(
        connected_components(group_pairs.filter(~is_disputed)).toDF("id", "label")
    )

    matches = (
        group_pairs.filter(is_disputed)
        .select("left_id", "right_id", "score")
        .unionByName(index.own_pairs())
    )
    group_units = units.filter("id = unit").selectExpr("group_id AS id", "unit")
    for side in ("left", "right"):
        matches = lookup(
            matches,
            prefix_columns(group_units, side),
            f"{side}_id",
            rows_per_key=index.copies.count,
        )
    matches = merge_nodes(
        matches.selectExpr("left_unit AS left_id", "right_unit AS right_id", "score"),
        undisputed_labels,
        record_count,
    )

    units = materialize(
        relabel(
            units.select("id", "unit"),
            undisputed_labels,
            ["unit"],
            index.copies.largest,
        )
    )
    unit_verdicts = join_pair_records(verdicts, units).filter("left_unit != right_unit")
    unit_verdicts = materialize(
        unit_verdicts.selectExpr(
            "left_unit AS left_id", "right_unit AS right_id", "is_match"
        )
    )
    confirmed_pairs = unit_verdicts.filter("is_match").selectExpr(
        "left_id", "right_id", "2D AS score"
    )
    edges = (
        normalize_pair_order(matches.union(confirmed_pairs))
        .groupBy("left_id", "right_id")
        .agg(F.max("score").alias("score"))
    )
    labels = constrained_components(
        Graph.of(edges), unit_verdicts.filter("NOT is_match")
    ).withColumnRenamed("id", "unit")
    labelled_df = lookup(units, labels, "unit", "left", rows_per_key=record_count)
    return labelled_df.selectExpr("id", "coalesce(component, unit) AS cluster_id")


def _build_merge_units(index: TokenIndex, rejected_pairs: DataFrame) -> DataFrame:
    """Return ``id``, ``group_id`` and ``unit``, the smallest id in a set of identical records that stay together.

    Each group is a single unit unless it contains a rejected pair. In that case one record of the pair moves to the
    next subgroup, until no subgroup contains such a pair. This yields few subgroups even for very large groups.
    """
    members = materialize(
        index.copies.members().selectExpr(
            "id", "if(has_terms, group_id, id) AS group_id"
        )
    )
    intra_group_pairs = join_pair_records(
        rejected_pairs.select("left_id", "right_id"), members
    ).filter("left_group_id = right_group_id")
    conflicts, conflict_count = materialize_with_count(
        intra_group_pairs.select("left_id", "right_id")
    )
    if not conflict_count:
        return members.withColumn("unit", col("group_id"))

    moved_id_dfs = []
    for seed in count():
        moved_id_expr = f"if(xxhash64({seed}, left_id) < xxhash64({seed}, right_id), right_id, left_id)"
        moved_id_dfs.append(conflicts.selectExpr(f"{moved_id_expr} AS id").distinct())
        for id_column in ("left_id", "right_id"):
            conflicts = lookup(
                conflicts,
                moved_id_dfs[-1].toDF(id_column),
                id_column,
                "left_semi",
                rows_per_key=conflict_count,
            )
        conflicts, conflict_count = materialize_with_count(conflicts)
        if not conflict_count:
            break
    move_counts = union_all(moved_id_dfs).groupBy("id").count()
    subgroup_members = members.join(move_counts, "id", "left").selectExpr(
        "id", "group_id", "struct(group_id, count) AS part"
    )
    unit_ids = subgroup_members.groupBy("part").agg(F.min("id").alias("unit"))
    return lookup(
        subgroup_members, unit_ids, "part", rows_per_key=index.copies.largest
    ).drop("part")
