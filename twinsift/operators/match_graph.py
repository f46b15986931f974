"""Compute centers and distances in the match graph without enumerating the edges of dense near-duplicate clusters.

While the unresolved records have many matches each, every iteration searches from the records just
resolved, which handles a whole dense cluster at once. The edges of the remaining sparse graph are then
enumerated to resolve chains of any length in one pass. The switchover point does not affect the result.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from twinsift.kernels.keep import (
    MATCH_COUNTS_SCHEMA,
    best,
    make_bidirectional,
    count_matches_by_threshold,
)
from twinsift.operators.clustering import group_components
from twinsift.operators.frames import union_all
from twinsift.operators.graphs import Graph, find_non_center_nodes, hops_from_smallest
from twinsift.operators.prefix_join import prefix_join
from twinsift.operators.term_vectors import TermVectors
from twinsift.operators.token_index import TokenIndex
from twinsift.scratch import materialize, materialize_with_metrics
from twinsift.session import MAX_LISTED_MATCHES

# Keep searching from centers while each iteration leaves at most this fraction of the excess matches.
MAX_REMAINING_MATCH_RATIO = 0.9


def cluster_around_centers(index: TokenIndex, threshold: float) -> DataFrame:
    """Assign each record to a cluster center, returning ``id``, ``center_id`` and ``center_score``.

    A record is a center if it matches no center with a smaller id; centers have a null score.
    Every other record is assigned to its best-matching center, with ties broken by the smaller id.
    """
    unresolved = index.vectors
    covered = []
    previous_excess = math.inf
    while True:
        match_counts, excess_matches = _count_unlisted_matches(unresolved, threshold)
        if not 0 < excess_matches <= MAX_REMAINING_MATCH_RATIO * previous_excess:
            break
        centers = unresolved.having(match_counts.filter("NOT has_earlier").select("id"))
        candidates = unresolved.having(match_counts.filter("has_earlier").select("id"))
        covered.append(_find_adjacent_ids(centers, candidates, threshold))
        unresolved = candidates.without(covered[-1])
        previous_excess = excess_matches
    covered = materialize(
        union_all(
            [
                *covered,
                find_non_center_nodes(
                    Graph.of(prefix_join(unresolved, threshold).pairs())
                ),
            ]
        )
    )
    nearest_centers = (
        prefix_join(
            index.vectors.without(covered), threshold, index.vectors.having(covered)
        )
        .pairs(best(1))
        .groupBy(expr("left_id AS group_id"))
        .agg(
            expr("min_by(right_id, struct(-score, right_id)) AS center"),
            expr("max(score) AS score"),
        )
    )
    return index.copies.members(nearest_centers).selectExpr(
        "id",
        "if(has_terms, coalesce(center, group_id), id) AS center_id",
        "coalesce(score, if(id > group_id AND has_terms, 1D, NULL)) AS center_score",
    )


def hops_to_smallest(index: TokenIndex, threshold: float) -> DataFrame:
    """Return ``id``, ``component`` and the fewest ``hops`` to its minimum id for each group that matches another."""
    labels = materialize(
        group_components(index, threshold).withColumnRenamed("group_id", "id")
    )
    frontier = labels.filter("id = component").select("id")
    unvisited = index.vectors.having(labels.filter("id != component").select("id"))
    levels = []
    while True:
        levels.append(frontier.withColumn("hops", lit(len(levels))))
        frontier = _find_adjacent_ids(
            index.vectors.having(frontier), unvisited, threshold
        )
        if _count_unlisted_matches(unvisited, threshold)[1] <= 0:
            break
        unvisited = unvisited.without(frontier)
    # Replace the path traversed to each frontier node with a single edge from the component's minimum id.
    shortcut_edges = frontier.join(labels, "id").selectExpr(
        "component AS left_id", "id AS right_id"
    )
    graph = Graph.of(
        prefix_join(unvisited, threshold).pairs().drop("score").union(shortcut_edges),
        labels,
    )
    remaining_levels = (
        hops_from_smallest(graph)
        .filter("hops > 0")
        .withColumn("hops", col("hops") + len(levels) - 1)
    )
    return labels.join(union_all([*levels, remaining_levels]), "id")


def _count_unlisted_matches(
    vectors: TermVectors, threshold: float
) -> tuple[DataFrame, int]:
    """Return match counts and ``has_earlier`` per matched vector, and the net excess over the enumeration limit."""
    single_copy_vectors = replace(
        vectors, rows=vectors.rows.withColumn("copies", expr("1L"))
    )
    match_counts, metrics = materialize_with_metrics(
        prefix_join(single_copy_vectors, threshold)
        .pairs(
            make_bidirectional(count_matches_by_threshold([threshold])),
            ["copies"],
            MATCH_COUNTS_SCHEMA,
        )
        .groupBy(expr("left_id AS id"))
        .agg(
            F.sum("partners").alias("partners"),
            bool_or("has_earlier").alias("has_earlier"),
        ),
        surplus=F.sum(
            col("partners") - MAX_LISTED_MATCHES.of(vectors.rows.sparkSession)
        ),
    )
    return match_counts, metrics["surplus"] or 0


def _find_adjacent_ids(
    resolved: TermVectors, candidates: TermVectors, threshold: float
) -> DataFrame:
    """Return the ids of the ``candidates`` that match a vector in ``resolved``."""
    return materialize(
        prefix_join(resolved, threshold, candidates)
        .pairs(best(1))
        .selectExpr("left_id AS id")
        .distinct()
    )
