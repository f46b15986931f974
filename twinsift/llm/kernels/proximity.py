"""Per-task kernels that cluster a bounded set of vectors and build and search its proximity graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.kernels.batches import (
    Batches,
    to_list_array,
    entries,
    concat_batches,
    matrix_to_list_array,
    row_offsets,
    values,
)
from twinsift.kernels.graphs import find_component_roots

# A candidate is pruned if it is this many times closer to an already selected neighbour than to the node.
PRUNING_ALPHA = 1.2
KMEANS_ITERATIONS = 4
QUERY_BATCH_SIZE = 256
EXPANSION_BATCH_SIZE = 20_000
# The search runs in float32, so it lowers the threshold by this margin. Matches are then verified in float64.
SEARCH_MARGIN = 1e-3
# Boundary probes lie this far above the threshold, so that rounding errors cannot push them below it.
BOUNDARY_PROBE_MARGIN = 1e-6


def fit_centroids(sample: pa.Table, threshold: float) -> pa.Table:
    """Run spherical k-means on a shard's sample, keeping centroids apart to avoid splitting near-duplicate groups."""
    rows = _to_sorted_batch(sample, "draw")
    points = _normalize_vectors(rows).astype(np.float32)
    centroids = _select_separated_points(points, values(rows, "cells")[0], threshold)
    for _ in range(KMEANS_ITERATIONS):
        sums = 1e-3 * centroids
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = _select_separated_points(
            sums / np.linalg.norm(sums, axis=1, keepdims=True), len(sums), threshold
        )
    shard = np.repeat(values(rows, "shard")[0], len(centroids))
    return pa.table(
        {
            "shard": shard,
            "cell": np.arange(len(centroids)),
            "vector": matrix_to_list_array(centroids),
        }
    )


def assign_cells(
    members: pa.Table, centroids: pa.Table, overlap: int, threshold: float
) -> pa.Table:
    """Assign each member to its ``overlap`` nearest cells.

    A member within half the threshold angle of a centroid is in that cell's core and is assigned to no other cell.
    """
    rows = _to_sorted_batch(members, "id")
    cosines = (
        _normalize_vectors(rows)
        @ _normalize_vectors(_to_sorted_batch(centroids, "cell")).T
    )
    nearest = np.argsort(-cosines, axis=1)[:, :overlap]
    in_core = cosines.max(axis=1) >= np.sqrt((1 + threshold) / 2) + 1e-9
    row, rank = np.nonzero(~in_core[:, None] | (np.arange(nearest.shape[1]) == 0))
    columns = {name: values(rows, name)[row] for name in ("id", "shard", "rim")}
    return pa.table({**columns, "cell": nearest[row, rank], "in_core": in_core[row]})


def build_graph(shard: pa.Table, degree: int) -> pa.Table:
    """Build adjacency lists with up to ``degree`` robustly pruned neighbours and ``degree`` reverse edges per node."""
    rows = _to_sorted_batch(shard, "id")
    points = _normalize_vectors(rows).astype(np.float32)
    ids = values(rows, "id")
    nodes = np.arange(len(ids))
    distances = np.maximum(1 - points @ points.T, 0)
    np.fill_diagonal(distances, np.inf)
    nearest = np.argpartition(distances, min(3 * degree, len(ids) - 1), axis=1)[
        :, : 3 * degree
    ]
    random_nodes = np.random.default_rng(0).integers(len(ids), size=(len(ids), degree))
    candidates = np.hstack([nearest, random_nodes])
    candidates = np.take_along_axis(
        candidates, np.argsort(distances[nodes[:, None], candidates], axis=1), axis=1
    )
    node_dists = distances[nodes[:, None], candidates]
    unpruned, edges = np.isfinite(node_dists), []
    for _ in range(degree):
        chosen = candidates[nodes, unpruned.argmax(axis=1)]
        edges.append(np.array([nodes, chosen])[:, unpruned.any(axis=1)])
        unpruned &= (
            PRUNING_ALPHA**2 * distances[chosen[:, None], candidates] > node_dists
        ) & (candidates != chosen[:, None])
    forward = np.hstack(edges)
    backward = forward[::-1, np.argsort(forward[1], kind="stable")]
    backward = backward[:, _positions_in_group(backward[0]) < degree]
    # Edges in a dense cluster all stay inside it, so every node also keeps one random long-range edge.
    source, target = np.hstack([forward, backward, [nodes, random_nodes[:, 0]]])
    source, target = np.divmod(np.unique(source * len(ids) + target), len(ids))
    return pa.table(
        {
            "id": ids,
            "neighbours": to_list_array(row_offsets(source, len(ids)), ids[target]),
        }
    )


def search_tile(tile: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Range-search a tile's graph and return the link count and component root of each matched vector.

    The visitor slice holds the queries and the host slice holds the graph; they may be the same slice.
    A pair is counted only in the first shard that contains both vectors, and never if they share a core.
    Boundary probes are excluded when computing connected components.
    """
    rows = _to_sorted_batch(tile, "id")
    ids = values(rows, "id")
    points = _normalize_vectors(rows)
    copies = values(rows, "copies")
    nodes = np.flatnonzero(values(rows, "slice") == values(rows, "host_slice"))
    queries = np.flatnonzero(values(rows, "slice") == values(rows, "visitor_slice"))
    linked = np.zeros((len(ids), len(ids)), bool)
    if len(nodes):
        graph = _build_adjacency(rows.take(nodes))
        points32 = points.astype(np.float32)
        for batch in np.split(
            queries, range(QUERY_BATCH_SIZE, len(queries), QUERY_BATCH_SIZE)
        ):
            hits = _range_search(
                points32[batch],
                points32[nodes],
                graph,
                batch[:, None] == nodes,
                threshold,
                beam_width,
            )
            linked[np.ix_(batch, nodes)] = hits
    np.fill_diagonal(linked, False)
    matched = np.flatnonzero(linked.any(axis=0) | linked.any(axis=1))
    linked = linked[np.ix_(matched, matched)]
    verified = points[matched] @ points[matched].T >= threshold
    linked = (
        (linked | linked.T)
        & verified
        & verified.T
        & ~_already_counted_mask(rows.take(matched))
    )
    is_real = copies[matched] > 0
    root = find_component_roots(
        len(matched), *np.nonzero(np.triu(linked) & is_real & is_real[:, None])
    )
    return pa.table(
        {
            "id": ids[matched],
            "links": linked @ copies[matched],
            "root": ids[matched[root]],
        }
    )


def count_true_links(
    batches: Batches, probes: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count each probe's ground-truth links within a partition by brute force."""
    groups = {
        group: probes.filter(probes["group"].to_numpy() == group)
        for group in set(probes["group"].to_pylist())
    }
    for batch in batches:
        for group in groups.keys() & set(values(batch, "group").tolist()):
            queries = _to_sorted_batch(groups[group], "id")
            rows = batch.filter(values(batch, "group") == group)
            linked = (
                _normalize_vectors(queries) @ _normalize_vectors(rows).T >= threshold
            ) & (values(queries, "id")[:, None] != values(rows, "id"))
            link_counts = linked @ values(rows, "copies")
            yield pa.record_batch(
                {"id": queries.column("id"), "true_links": link_counts}
            ).filter(link_counts > 0)


def generate_boundary_probes(probes: pa.Table, threshold: float) -> pa.Table:
    """Rotate each probe in a random direction until its similarity to the original is just above the threshold."""
    cosine = threshold + BOUNDARY_PROBE_MARGIN
    rotated = []
    # No such rotation exists for one-dimensional vectors or at a threshold of 1.
    probes = probes.filter(
        (pc.list_value_length(probes["vector"]).to_numpy() > 1) & (cosine < 1)
    )
    for probe in filter(len, probes.to_batches(1)):
        (point,) = _normalize_vectors(probe)
        orthogonal = np.random.default_rng(point.view(np.uint32)).normal(
            size=len(point)
        )
        orthogonal -= (orthogonal @ point) * point
        rotated.append(
            cosine * point
            + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
        )
    vectors = pa.array(rotated, pa.list_(pa.float64())).cast(pa.list_(pa.float32()))
    return probes.select(["id", "group"]).append_column("vector", vectors)


def _range_search(
    queries, points, graph, self_mask: np.ndarray, threshold: float, beam_width: int
) -> np.ndarray:
    """Run a batched beam search from the medoid, then expand in-range nodes until no new ones are found."""
    medoid = (points @ points.sum(axis=0)).argmax()
    visited = np.zeros_like(self_mask)
    in_range = self_mask.copy()
    nodes = np.full((len(queries), beam_width), medoid)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    pending = np.zeros(nodes.shape, bool)
    active = np.arange(len(queries))
    neighbours = nodes[:, :1]
    while len(active):
        cosines = (points[neighbours] @ queries[active][:, :, None])[:, :, 0]
        unvisited = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        in_range[active[:, None], neighbours] = cosines >= threshold - SEARCH_MARGIN
        candidates = np.where(unvisited, cosines, -np.inf)
        best = np.argsort(-np.hstack([scores[active], candidates]), axis=1)[
            :, :beam_width
        ]
        for state, update in (
            (nodes, neighbours),
            (scores, candidates),
            (pending, unvisited),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], update]), best, axis=1
            )
        active = active[pending[active].any(axis=1)]
        closest = pending[active].argmax(axis=1)
        pending[active, closest] = False
        neighbours = graph[nodes[active, closest]]

    query, node = np.nonzero(in_range)
    while len(query):
        candidates = np.zeros_like(visited)
        for start in range(0, len(query), EXPANSION_BATCH_SIZE):
            batch = slice(start, start + EXPANSION_BATCH_SIZE)
            candidates[query[batch, None], graph[node[batch]]] = True
        candidates &= ~visited
        visited |= candidates
        expanding = np.flatnonzero(candidates.any(axis=1))
        query, node = np.nonzero(
            candidates[expanding]
            & (queries[expanding] @ points.T >= threshold - SEARCH_MARGIN)
        )
        query = expanding[query]
        in_range[query, node] = True
    return in_range


def _build_adjacency(rows: pa.RecordBatch) -> np.ndarray:
    """Return each node's neighbours within this batch as row indices, padding short lists with self-loops."""
    ids, (source, neighbour) = values(rows, "id"), entries(rows, "neighbours")
    target = np.minimum(np.searchsorted(ids, neighbour), len(ids) - 1)
    source = source[ids[target] == neighbour]
    target = target[ids[target] == neighbour]
    positions = _positions_in_group(source)
    graph = np.repeat(
        np.arange(len(ids))[:, None], positions.max(initial=0) + 1, axis=1
    )
    graph[source, positions] = target
    return graph


def _already_counted_mask(rows: pa.RecordBatch) -> np.ndarray:
    row, claim = entries(rows, "claims")
    unique_claims, column = np.unique(claim, return_inverse=True)
    incidence = np.zeros((rows.num_rows, len(unique_claims)), np.float32)
    incidence[row, column] = 1
    return incidence @ incidence.T > 0


def _select_separated_points(
    points: np.ndarray, max_points: int, threshold: float
) -> np.ndarray:
    """Greedily select up to ``max_points`` points, skipping near-duplicates of those already selected."""
    eligible = np.ones(len(points), bool)
    selected = []
    while len(selected) < max_points and eligible.any():
        selected.append(eligible.argmax())
        eligible &= points @ points[selected[-1]] < threshold - SEARCH_MARGIN
    return points[selected]


def _positions_in_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _to_sorted_batch(table: pa.Table, sort_key: str) -> pa.RecordBatch:
    return concat_batches(table.sort_by(sort_key).to_batches())


def _normalize_vectors(rows: pa.RecordBatch) -> np.ndarray:
    """Return L2-normalized float64 vectors, rescaling them first so that squaring cannot overflow or underflow."""
    matrix = (
        rows.column("vector")
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(rows.num_rows, -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
