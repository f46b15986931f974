"""Cluster directly or transitively linked records. A cluster's id is its smallest record id."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    explode,
    expr,
    lit,
    max_by,
    when,
    xxhash64,
)

from twinsift.kernels.keep import spanning_links
from twinsift.kernels.scoring import BOTH, LEFT, RIGHT
from twinsift.operators.components import (
    connected_components_materialized,
    connected_components,
)
from twinsift.operators.frames import symmetrize_pairs
from twinsift.operators.skew import lookup
from twinsift.operators.tiles import measure_and_assign_tiles
from twinsift.operators.token_index import TokenIndex
from twinsift.scratch import materialize_with_count, materialize

# Buckets whose tile grid height exceeds this are scored in two passes instead of all pairs at once.
HUGE_GRID_THRESHOLD = 3


def group_components(index: TokenIndex, threshold: float) -> DataFrame:
    """Return ``group_id`` and ``component`` for each group that matches another group.

    An oversized bucket that splitting could not shrink mostly holds near-duplicates of one record.
    The first pass scores its rows against a single slice, which is enough to connect those duplicates.
    The second pass scores only the rows outside the bucket's largest component against all the others.
    """
    similarity_join = index.join(threshold)
    pair_filter = spanning_links([threshold])
    if similarity_join.largest_grid <= HUGE_GRID_THRESHOLD:
        return connected_components(
            similarity_join.pairs(pair_filter)
        ).withColumnRenamed("id", "group_id")

    first_pass = replace(
        similarity_join,
        tiles=similarity_join.tiles.filter(
            f"grid_row = 0 OR grid_height <= {HUGE_GRID_THRESHOLD}"
        ),
    )
    labels = materialize(connected_components(first_pass.pairs(pair_filter)))
    # The first grid row contains every posting once, excluding the left-side replicas of its own slice.
    oversized_postings = similarity_join.tiles.filter(
        f"grid_height > {HUGE_GRID_THRESHOLD} AND grid_row = 0 AND side != {LEFT}"
    )
    second_pass_postings = _exclude_largest_component_pairs(
        oversized_postings.drop("tile", "grid_row", "grid_height"), labels
    )
    links = (
        replace(similarity_join, tiles=measure_and_assign_tiles(second_pass_postings))
        .pairs(pair_filter)
        .select("left_id", "right_id")
    )
    return connected_components(links.union(labels)).withColumnRenamed("id", "group_id")


def _exclude_largest_component_pairs(
    postings: DataFrame, labels: DataFrame
) -> DataFrame:
    """Assign join sides so that all pairs in a bucket are compared, except those within its largest component."""
    postings = materialize(postings.join(labels, "id", "left"))
    component_sizes = (
        postings.filter("component IS NOT NULL").groupBy("bucket", "component").count()
    )
    largest_components, bucket_count = materialize_with_count(
        component_sizes.groupBy("bucket").agg(
            max_by("component", "count").alias("main")
        )
    )
    postings = lookup(
        postings, largest_components, "bucket", "left", table_rows=bucket_count
    )
    in_largest_component = expr("(component = main) IS TRUE")
    bipartite_postings = postings.withColumn(
        "side", when(in_largest_component, RIGHT).otherwise(LEFT)
    )
    self_join_cols = {"side": lit(BOTH), "bucket": xxhash64("bucket", lit("outside"))}
    return bipartite_postings.union(
        postings.filter(~in_largest_component).withColumns(self_join_cols)
    )


def find_non_survivor_records(index: TokenIndex, threshold: float) -> DataFrame:
    """Return ``id`` and ``cluster_id`` for all but the smallest id in each cluster. Singletons need no lookup."""
    members = index.copies.members(group_components(index, threshold)).filter(
        "copies > 1 OR component < group_id"
    )
    clusters = members.selectExpr(
        "id", "if(has_terms, coalesce(component, group_id), id) AS cluster_id"
    )
    return clusters.filter("id != cluster_id")


def cluster_records(index: TokenIndex, threshold: float) -> DataFrame:
    """Return every record in the index with its ``cluster_id``."""
    members = index.copies.members(group_components(index, threshold))
    return members.selectExpr(
        "* EXCEPT (component)",
        "if(has_terms, coalesce(component, group_id), id) AS cluster_id",
    )


def cluster_by_links(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``id`` and ``cluster_id`` for all ``ids``. Unlinked ids form singleton clusters."""
    labelled = ids.toDF("id").join(connected_components(links), "id", "left")
    return labelled.selectExpr("id", "coalesce(component, id) AS cluster_id")


def with_cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Add ``cluster_size``. Uses a join because a window would shuffle a large cluster into a single task."""
    materialized, row_count = materialize_with_count(clusters)
    sizes = materialized.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup(materialized, sizes, "cluster_id", rows_per_key=row_count).select(
        *clusters.columns, "cluster_size"
    )


def cluster_statistics(index: TokenIndex, thresholds: Sequence[float]) -> DataFrame:
    """Return the cluster count, singleton count, largest cluster size and intra-cluster pair count per threshold.

    All thresholds share one similarity search and one connected components run, on a graph with a node per
    linked group and threshold. The statistics start from a baseline with no links and are adjusted per component.
    """
    links = (
        index.pairs(min(thresholds), spanning_links(thresholds), ["copies"])
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter("score >= threshold")
        .withColumns(
            {
                id_col: concat_ws(" ", "threshold", id_col)
                for id_col in ("left_id", "right_id")
            }
        )
    )
    links, link_count = materialize_with_count(links)
    nodes = (
        symmetrize_pairs(links)
        .selectExpr("left_id AS id", "left_copies AS copies", "threshold")
        .distinct()
    )
    component_adjustments = (
        nodes.join(connected_components_materialized(links, link_count), "id")
        .groupBy("threshold", "component")
        .agg(
            expr("1 - count(*) AS cluster_count"),
            expr("-count_if(copies = 1) AS lone_records"),
            expr("sum(copies) AS largest_cluster"),
            expr(
                "(sum(copies) * sum(copies) - sum(copies * copies)) DIV 2 AS implied_pairs"
            ),
        )
    )
    baseline_stats = (
        index.copies.groups.selectExpr("copies", "if(has_terms, copies, 1) AS size")
        .selectExpr(
            "sum(copies DIV size) AS cluster_count",
            "sum(if(size = 1, copies, 0)) AS lone_records",
            "max(size) AS largest_cluster",
            "sum(size * (size - 1) DIV 2) AS implied_pairs",
        )
        .fillna(0)
        .withColumn("threshold", explode(lit(list(thresholds))))
    )
    aggregations = {
        "cluster_count": F.sum,
        "lone_records": F.sum,
        "largest_cluster": F.max,
        "implied_pairs": F.sum,
    }
    grouped_stats = baseline_stats.unionByName(
        component_adjustments.drop("component")
    ).groupBy("threshold")
    return grouped_stats.agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    )
