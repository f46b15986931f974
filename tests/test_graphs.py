"""Tests for graph algorithms on graphs that exceed the single-task size limit."""

import random

from tests.expected import assert_respects_cannot_links, components, collect_row_counts
from twinsift.operators.components import connected_components
from twinsift.operators.graphs import (
    Graph,
    constrained_components,
    find_non_center_nodes,
    hops_from_smallest,
)


def create_edges_df(spark, edges):
    return spark.createDataFrame(
        [(*edge, 1.0) for edge in edges],
        "left_id bigint, right_id bigint, score double",
    )


def generate_random_graph(node_count, edge_count, seed=0):
    """Return the edges of one dense component and two small ones as (smaller ID, larger ID) pairs."""
    rng = random.Random(seed)
    dense_edges = {
        tuple(sorted(rng.sample(range(node_count), 2))) for _ in range(edge_count)
    }
    return sorted(dense_edges | {(900, 901), (901, 902), (-2, -1)})


def test_connected_components_of_long_chain_and_hub(cramped):
    chain_edges = [(node, node + 1) for node in range(150)]
    hub_edges = [(5000, node) for node in range(1000, 1100)]
    edges = [*chain_edges, *hub_edges, (-1, -1), (3, 2)]
    nodes = {node for edge in edges for node in edge}
    assert dict(
        connected_components(create_edges_df(cramped, edges)).collect()
    ) == components(nodes, edges)


def test_greedy_center_selection_on_chain_with_hub(cramped):
    edges = (
        [(node, node + 1) for node in range(45)]
        + [(node, 99) for node in range(1, 45, 2)]
        + [(-2, -1)]
    )
    non_centers = set()
    for smaller_id, larger_id in sorted(edges):
        if smaller_id not in non_centers:
            non_centers.add(larger_id)
    assert collect_row_counts(
        find_non_center_nodes(Graph.of(create_edges_df(cramped, edges)))
    ) == {(node,): 1 for node in non_centers}


def test_hop_counts_equal_shortest_path_lengths(cramped):
    edges = generate_random_graph(30, 60)
    component_ids = components({node for edge in edges for node in edge}, edges)
    hops = {
        node: 0 if node == root else len(component_ids)
        for node, root in component_ids.items()
    }
    for a, b in edges * len(component_ids):
        hops[a], hops[b] = min(hops[a], hops[b] + 1), min(hops[b], hops[a] + 1)
    assert sorted(
        hops_from_smallest(Graph.of(create_edges_df(cramped, edges))).collect()
    ) == sorted(hops.items())


def test_constrained_components_respect_cannot_link_constraints(cramped):
    edges = generate_random_graph(12, 40)
    cannot_links = [(0, 1), (2, 3), (2, 4), (900, 902), (-2, 5)]
    components_df = constrained_components(
        Graph.of(create_edges_df(cramped, edges)),
        create_edges_df(cramped, cannot_links),
    )
    assert_respects_cannot_links(dict(components_df.collect()), edges, cannot_links)
