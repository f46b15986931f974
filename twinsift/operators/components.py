"""Connected components of an edge list with ``left_id`` and ``right_id``.

While the graph is large, it is contracted by merging each node into the neighbour with the smallest
hash (Bögeholz et al., "In-database connected component analysis", 2020). This takes a
logarithmic number of iterations regardless of graph diameter, and uses only aggregations and
salted joins, so high-degree nodes do not cause skew. Once the edge count is small enough, a single
task labels the remaining graph.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from twinsift.kernels.batches import rebatch_by_key
from twinsift.kernels.graphs import label_components
from twinsift.operators.frames import (
    symmetrize_pairs,
    get_key_type,
    normalize_pair_order,
)
from twinsift.operators.skew import lookup
from twinsift.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from twinsift.session import TASK_EDGES


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest id in the component) for every node that has an edge."""
    return connected_components_materialized(
        *materialize_with_count(edges.select("left_id", "right_id"))
    )


def connected_components_materialized(edges: DataFrame, edge_count: int) -> DataFrame:
    """Compute ``connected_components`` for edges that are already materialized and counted."""
    edges = edges.select("left_id", "right_id")
    max_node_count = 2 * edge_count
    contractions = []
    while edge_count > TASK_EDGES.of(edges.sparkSession):
        hubs, max_degree = _choose_hubs(edges, seed=len(contractions))
        contractions.append((hubs, max_degree))
        edges, edge_count = materialize_with_count(
            merge_nodes(edges, hubs, max_degree).distinct()
        )

    node_type = get_key_type(edges, "left_id")
    remaining_edges = edges.withColumn("component", lit(0)).coalesce(1)
    labels = _map_component_batches(
        remaining_edges, label_components, f"id {node_type}, component {node_type}"
    )
    if not contractions:
        return labels
    for hubs, max_degree in reversed(contractions):
        propagated_labels = lookup(
            hubs,
            labels.toDF("label", "component"),
            "label",
            "left",
            rows_per_key=max_degree + 1,
        )
        labels = materialize(
            propagated_labels.selectExpr(
                "id", "coalesce(component, label) AS component"
            )
        )
    min_ids = labels.groupBy("component").agg(F.min("id").alias("smallest"))
    return lookup(labels, min_ids, "component", rows_per_key=max_node_count).selectExpr(
        "id", "smallest AS component"
    )


def relabel(
    df: DataFrame,
    labels: DataFrame,
    columns: Sequence[str],
    rows_per_node: int | None = None,
) -> DataFrame:
    """Replace the node ids in ``columns`` with their ``label``, leaving any ``id`` not in ``labels`` unchanged."""
    for name in columns:
        joined = lookup(
            df,
            labels.selectExpr(f"id AS {name}", "label"),
            name,
            "left",
            rows_per_key=rows_per_node,
        )
        df = joined.withColumn(name, coalesce("label", name)).select(*df.columns)
    return df


def merge_nodes(
    edges: DataFrame, labels: DataFrame, max_degree: int | None = None
) -> DataFrame:
    """Relabel both endpoints of each edge and drop the resulting self-loops."""
    return normalize_pair_order(
        relabel(edges, labels, ["left_id", "right_id"], max_degree).filter(
            "left_id != right_id"
        )
    )


def map_components(
    edges: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``kernel`` to batches of whole components. The caller must ensure that each component fits in one task."""
    return _map_component_batches(
        edges.repartition("component").sortWithinPartitions("component"), kernel, schema
    )


def _map_component_batches(
    edges: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    return edges.mapInArrow(
        lambda batches: map(kernel, rebatch_by_key(batches, "component")), schema
    )


def _choose_hubs(edges: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Label each node with the lowest-hash id among itself and its neighbours. Also return the maximum degree."""
    min_hash_endpoint = (
        f"if(xxhash64({seed}, left_id) < xxhash64({seed}, right_id), left_id, right_id)"
    )
    hubs, metrics = materialize_with_metrics(
        symmetrize_pairs(edges.selectExpr("*", f"{min_hash_endpoint} AS hub"))
        .groupBy(col("left_id").alias("id"))
        .agg(
            expr(f"min_by(hub, xxhash64({seed}, hub)) AS label"),
            expr("count(*) AS degree"),
        ),
        degree=F.max("degree"),
    )
    return hubs.drop("degree"), metrics["degree"]
