"""In-memory graph algorithms for edge lists known to fit in a single task."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pyarrow as pa

from twinsift.kernels.batches import values


def find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """For each node from 0 to ``node_count - 1``, return the smallest node in its connected component."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def label_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids, nodes = np.unique(
        [values(edges, "left_id"), values(edges, "right_id")], return_inverse=True
    )
    return pa.record_batch(
        {
            "id": ids,
            "component": ids[find_component_roots(len(ids), *nodes.reshape(2, -1))],
        }
    )


def cover_greedily(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return the covered nodes: those adjacent to a smaller, uncovered node. Requires ``left_id < right_id``."""
    covered: set[int] = set()
    for smaller_id, larger_id in _edge_list(edges.sort_by("right_id")):
        if smaller_id not in covered:
            covered.add(larger_id)
    return pa.record_batch(
        {"id": pa.array(list(covered), edges.column("left_id").type)}
    )


def count_hops(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each node's distance from its ``component`` root using breadth-first search."""
    adjacency = defaultdict(list)
    for src, dst in _edge_list(edges):
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    hops = dict.fromkeys(values(edges, "component").tolist(), 0)
    queue = deque(hops)
    while queue:
        node = queue.popleft()
        for neighbor in adjacency[node]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    ids = pa.array(list(hops), edges.column("left_id").type)
    return pa.record_batch(
        {"id": ids, "hops": pa.array(list(hops.values()), pa.int32())}
    )


def merge_with_constraints(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Merge clusters along edges in descending score order, respecting cannot-link constraints.

    An edge with a null ``score`` is a cannot-link constraint.
    """
    parent: dict[int, int] = {}
    constraints = defaultdict(set)
    for constraint_id, endpoints in enumerate(
        _edge_list(edges.filter(edges.column("score").is_null()))
    ):
        for node in endpoints:
            constraints[node].add(constraint_id)

    def find(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    sort_keys = [
        ("score", "descending"),
        ("left_id", "ascending"),
        ("right_id", "ascending"),
    ]
    for endpoints in _edge_list(edges.drop_null().sort_by(sort_keys)):
        source_root, target_root = sorted(
            map(find, endpoints), key=lambda root: len(constraints[root])
        )
        if source_root != target_root and constraints[source_root].isdisjoint(
            constraints[target_root]
        ):
            parent[source_root] = target_root
            constraints[target_root] |= constraints.pop(source_root)
    id_type = edges.column("left_id").type
    ids = list(parent)
    return pa.record_batch(
        {"id": pa.array(ids, id_type), "label": pa.array(list(map(find, ids)), id_type)}
    )


def _edge_list(edges: pa.RecordBatch):
    return zip(values(edges, "left_id").tolist(), values(edges, "right_id").tolist())
