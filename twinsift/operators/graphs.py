"""Graph algorithms built on connected components: greedy center selection, hop counts and constrained merging.

Duplicate graphs consist of many small components and possibly a few very large ones. Each algorithm
therefore processes the components that fit in a task in parallel in a single stage, regardless of their
diameter, and falls back to a distributed implementation for the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx

from twinsift.kernels.graphs import count_hops, cover_greedily, merge_with_constraints
from twinsift.operators.components import (
    connected_components_materialized,
    merge_nodes,
    map_components,
)
from twinsift.operators.frames import (
    symmetrize_pairs,
    get_key_type,
    normalize_pair_order,
    union_all,
)
from twinsift.operators.skew import lookup, join_pair_records
from twinsift.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from twinsift.session import TASK_EDGES


@dataclass(frozen=True)
class Graph:
    """A graph with precomputed connected components and component sizes.

    Attributes:
        edges: Edges with the smaller id on the left, their ``component`` and its edge count, ``component_edges``.
        labels: Each node's ``id`` and ``component``.
        largest: The number of edges in the largest component.
    """

    edges: DataFrame
    labels: DataFrame
    largest: int

    @classmethod
    def of(cls, edges: DataFrame, labels: DataFrame | None = None) -> Graph:
        edges, edge_count = materialize_with_count(normalize_pair_order(edges))
        if labels is None:
            labels = materialize(connected_components_materialized(edges, edge_count))
        out_degrees = edges.groupBy(expr("left_id AS id")).count().join(labels, "id")
        component_sizes, metrics = materialize_with_metrics(
            out_degrees.groupBy("component").agg(expr("sum(count) AS component_edges")),
            largest=F.max("component_edges"),
        )
        max_edges = metrics["largest"] or 0
        labels_with_sizes = lookup(
            labels.toDF("left_id", "component"),
            component_sizes,
            "component",
            rows_per_key=max_edges + 1,
        )
        return cls(
            lookup(edges, labels_with_sizes, "left_id", rows_per_key=max_edges),
            labels,
            max_edges,
        )

    @property
    def node_type(self) -> str:
        return get_key_type(self.edges, "left_id")

    @property
    def task_edges(self) -> int:
        return TASK_EDGES.of(self.edges.sparkSession)

    def small_part(self) -> DataFrame:
        """Return the edges of components that fit in a single task."""
        return self.edges.filter(f"component_edges <= {self.task_edges}")

    def large_part(self) -> DataFrame | None:
        """Return the edges of components too large for a single task, or None if there are none."""
        return (
            self.edges.filter(f"component_edges > {self.task_edges}")
            if self.largest > self.task_edges
            else None
        )


def find_non_center_nodes(graph: Graph) -> DataFrame:
    """Return the non-center nodes, where a center is a node not adjacent to any center with a smaller id.

    A node's status depends only on nodes with smaller ids, so large components are processed in ascending
    id ranges. The centers in each range cover their neighbours in the remaining graph, as do all nodes
    without a smaller neighbour. This converges in a few iterations unless the component is chain-like.
    """
    schema = f"id {graph.node_type}"
    covered_dfs = [map_components(graph.small_part(), cover_greedily, schema)]
    while (large_edges := graph.large_part()) is not None:
        quantile = graph.task_edges / graph.largest
        accuracy = max(10_000, round(4 / quantile))
        cutoffs = large_edges.groupBy("component").agg(
            percentile_approx("right_id", quantile, accuracy).alias("cut")
        )
        large_edges = materialize(lookup(large_edges, cutoffs, "component"))
        covered_in_range = materialize(
            map_components(large_edges.filter("right_id < cut"), cover_greedily, schema)
        )
        non_minimum_ids = large_edges.selectExpr("right_id AS left_id").distinct()
        local_minimum_edges = lookup(
            large_edges.filter("left_id >= cut"),
            non_minimum_ids,
            "left_id",
            "left_anti",
        )
        outgoing_edges = large_edges.filter(
            "left_id < cut AND right_id >= cut"
        ).unionByName(local_minimum_edges)
        covered_above_range = materialize(
            lookup(
                outgoing_edges, covered_in_range.toDF("left_id"), "left_id", "left_anti"
            )
            .selectExpr("right_id AS id")
            .distinct()
        )
        remaining_edges = large_edges.filter("left_id >= cut").select(
            "left_id", "right_id"
        )
        for endpoint in ("left_id", "right_id"):
            remaining_edges = lookup(
                remaining_edges,
                covered_above_range.toDF(endpoint),
                endpoint,
                "left_anti",
            )
        graph = Graph.of(remaining_edges)
        covered_dfs += [
            covered_in_range,
            covered_above_range,
            map_components(graph.small_part(), cover_greedily, schema),
        ]
    return union_all(covered_dfs)


def hops_from_smallest(graph: Graph) -> DataFrame:
    """Return each node's ``id`` and ``hops``, its shortest-path distance to the minimum id in its component."""
    levels = [
        map_components(
            graph.small_part(), count_hops, f"id {graph.node_type}, hops int"
        )
    ]
    if (large_edges := graph.large_part()) is not None:
        adjacency = symmetrize_pairs(large_edges.select("left_id", "right_id")).toDF(
            "id", "neighbour"
        )
        frontier, frontier_size = materialize_with_count(
            large_edges.selectExpr("component AS id").distinct()
        )
        while frontier_size:
            levels.append(frontier.withColumn("hops", lit(len(levels) - 1)))
            # Drop edges into visited nodes so that the materialized adjacency list shrinks at each BFS level.
            adjacency = materialize(
                lookup(
                    adjacency,
                    frontier.toDF("neighbour"),
                    "neighbour",
                    "left_anti",
                    table_rows=frontier_size,
                )
            )
            neighbours = lookup(
                adjacency, frontier, "id", "left_semi", table_rows=frontier_size
            ).selectExpr("neighbour AS id")
            frontier, frontier_size = materialize_with_count(neighbours.distinct())
    return union_all(levels)


def constrained_components(graph: Graph, cannot_link_pairs: DataFrame) -> DataFrame:
    """Merge nodes along edges in descending ``score`` order, subject to cannot-link constraints.

    Returns ``id`` and ``component``. Each resulting cluster is connected, and any two clusters with
    an edge between them also have a cannot-link constraint between them.
    """
    columns = ["left_id", "right_id", "score"]
    intra_component_constraints = join_pair_records(
        cannot_link_pairs, graph.labels
    ).filter("left_component = right_component")
    constraint_edges = intra_component_constraints.withColumn("score", lit(None))
    constrained_graph = Graph.of(
        graph.edges.select(*columns).union(constraint_edges.select(*columns)),
        graph.labels,
    )

    schema = f"id {graph.node_type}, label {graph.node_type}"
    labels = map_components(
        constrained_graph.small_part(), merge_with_constraints, schema
    )
    if (large_edges := constrained_graph.large_part()) is not None:
        labels = labels.unionByName(_merge_stars(large_edges.select(*columns)))
    labels, node_count = materialize_with_count(labels)
    component_ids = labels.groupBy("label").agg(expr("min(id) AS component"))
    return lookup(labels, component_ids, "label", rows_per_key=node_count).select(
        "id", "component"
    )


def _merge_stars(edges: DataFrame) -> DataFrame:
    """Run constrained merging on components of any size using star contraction.

    Each iteration hashes every cluster to either a hub or a spoke. A spoke merges into its highest-scoring
    adjacent hub, unless it has a cannot-link constraint with a spoke of smaller id that chose the same hub.
    """
    labels = (
        symmetrize_pairs(edges)
        .selectExpr("left_id AS id", "left_id AS label")
        .distinct()
    )
    for seed in count():
        edges, metrics = materialize_with_metrics(
            edges.groupBy("left_id", "right_id").agg(
                expr("if(count(score) = count(*), max(score), NULL) AS score")
            ),
            links=F.count("score"),
        )
        if not metrics["links"]:
            return labels
        proposed_merges = materialize(
            symmetrize_pairs(edges.filter("score IS NOT NULL"))
            .filter(
                f"xxhash64({seed}, left_id) < 0 AND xxhash64({seed}, right_id) >= 0"
            )
            .groupBy(expr("left_id AS id"))
            .agg(expr("max_by(right_id, struct(score, right_id)) AS label"))
        )
        conflicts = join_pair_records(
            edges.filter("score IS NULL"), proposed_merges
        ).filter("left_label = right_label")
        accepted_merges = materialize(
            proposed_merges.join(
                conflicts.selectExpr("right_id AS id"), "id", "left_anti"
            )
        )
        labels_with_hubs = lookup(
            labels, accepted_merges.toDF("label", "hub"), "label", "left"
        )
        labels = materialize(
            labels_with_hubs.selectExpr("id", "coalesce(hub, label) AS label")
        )
        edges = merge_nodes(edges, accepted_merges)
