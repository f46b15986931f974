"""Find near-duplicate embeddings using a flat proximity graph with robust pruning (Subramanya et al., 2019).

1. Deduplicate identical vectors. Cluster each label's vectors into overlapping shards, and recursively
   cluster oversized shards.
2. Build a graph per shard, then merge each vector's adjacency lists across its shards.
3. Search each shard's part of the merged graph from its medoid, widening the search as long as it
   finds vectors in range. Links are verified in double precision and counted within the task.
4. Measure recall by brute-force search on probe vectors, and retry with a wider search if it is too low.
   If few probes have a link, each gets a synthetic neighbour (*decoy*) at the threshold, which the search
   must also find. Decoys are not input rows, so they affect neither link counts nor components.

Vectors within half the threshold angle of a centroid form its *core*; the rest of the shard is the *rim*.
Core vectors are all linked by the triangle inequality, so large near-duplicate groups are counted without
pairwise comparison. A shard that clustering cannot shrink is split into slices that are searched pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    first,
    lit,
    when,
    xxhash64,
)

from twinsift.llm.corpus import adaptive_join, is_finite_vector, limit_arrow_batch_size
from twinsift.llm.kernels.proximity import (
    assign_cells,
    build_graph,
    fit_centroids,
    count_true_links,
    generate_boundary_probes,
    search_tile,
)
from twinsift.operators.components import connected_components
from twinsift.operators.frames import union_all
from twinsift.operators.skew import lookup
from twinsift.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_cleanup,
)
from twinsift.session import get_shuffle_partitions

MAX_CELLS = 256
ASSIGNMENTS_PER_TASK = 8192


@dataclass(frozen=True)
class GraphSettings:
    """Settings for the index and its recall audit. Every vector is indexed; only centroids are fit on a sample."""

    shard_rows: int = 2048
    overlap: int = 3
    degree: int = 12
    beam: int = 12
    sample_rows_per_centre: int = 32
    audit_probes: int = 1000
    min_recall: float = 0.95
    min_linked_probes: int = 200


def embedding_duplicates(
    vectors: DataFrame, threshold: float, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id``, ``kept`` and ``audited_recall``.

    Two rows are linked if they have the same non-null ``label`` and their ``embedding`` cosine similarity
    is at least ``threshold``. Each component is identified by its smallest id, which is the row kept.
    Recall is the mean fraction of true links found per probe, or per decoy if that is lower, and null if
    neither has any links. The search is widened until recall reaches ``min_recall``. Raises
    ``RuntimeError`` if recall is still too low once the beam width reaches the shard size.

    Vectors that are null, empty or zero, or have null or non-finite components, get no links, and only
    vectors of the same dimension are compared. Rows with a null id are dropped. Duplicate ids resolve to
    the row with the greatest label and vector. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    limit_arrow_batch_size(vectors.sparkSession)
    return materialize_with_cleanup(
        vectors.sparkSession, lambda: _find_duplicates(vectors, threshold, settings)
    )


def _find_duplicates(
    vectors: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    is_valid = expr(
        "label IS NOT NULL AND exists(vector, x -> x != 0)"
    ) & is_finite_vector("vector")
    digest = expr(
        "struct(xxhash64(label, size(vector)) AS group, xxhash64(vector) AS high, hash(vector) AS low)"
    )
    rows = materialize(
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(expr("max(struct(label, embedding AS vector)) AS row"))
        .select("vec_id", "row.*")
        .select("vec_id", "vector", when(is_valid, digest).alias("digest"))
    )
    distinct_vectors = materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    links, recall = _find_links_with_recall(
        distinct_vectors.select("id", "digest.group", "copies", "vector"),
        threshold,
        settings,
    )
    components = connected_components(
        links.filter("id != root").selectExpr("root AS left_id", "id AS right_id")
    )
    resolved = (
        distinct_vectors.drop("vector")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(component, id) AS component",
        )
    )
    return (
        adaptive_join(
            rows.drop("vector"), resolved.filter("links > 0"), "digest", "left"
        )
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id = component_id"))
        .withColumn("audited_recall", lit(recall).cast("double"))
    )


def _find_links_with_recall(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    """Return rows of ``id``, a partial ``links`` count and a connected ``root``, plus the recall on the probes."""
    probes = (
        nodes.orderBy(xxhash64("id", lit("audit")), "id")
        .limit(settings.audit_probes)
        .toArrow()
    )
    ground_truth, num_linked_probes = materialize_with_count(
        _count_exact_links(nodes, probes, threshold).withColumn("is_decoy", lit(False))
    )
    search_nodes = nodes
    if num_linked_probes < settings.min_linked_probes and len(
        boundary_probes := generate_boundary_probes(probes, threshold)
    ):
        decoys = nodes.sparkSession.createDataFrame(boundary_probes).coalesce(1)
        decoys = materialize(
            decoys.selectExpr(
                "xxhash64(id, 'decoy') AS id", "group", "0L AS copies", "vector"
            )
        )
        decoy_truth = _count_exact_links(nodes, decoys.toArrow(), threshold).withColumn(
            "is_decoy", lit(True)
        )
        search_nodes = nodes.unionByName(decoys)
        ground_truth = materialize(ground_truth.union(decoy_truth))
    while True:
        links = materialize_with_cleanup(
            nodes.sparkSession, partial(_find_links, search_nodes, threshold, settings)
        )
        probe_links = (
            links.join(broadcast(ground_truth), "id")
            .groupBy("id")
            .agg(F.sum("links").alias("links"))
        )
        mean_recall = expr("avg(coalesce(links, 0) / true_links) AS share")
        recall = (
            ground_truth.join(probe_links, "id", "left")
            .groupBy("is_decoy")
            .agg(mean_recall)
            .agg(F.min("share"))
            .first()[0]
        )
        if recall is None or recall >= settings.min_recall:
            return (
                links.join(
                    broadcast(ground_truth.filter("is_decoy")), "id", "left_anti"
                ),
                recall,
            )
        if settings.beam >= settings.shard_rows:
            raise RuntimeError(
                f"The widest search reached a recall of only {recall:.3f}"
            )
        settings = replace(
            settings, overlap=settings.overlap + 2, beam=2 * settings.beam
        )


def _count_exact_links(
    nodes: DataFrame, probes: pa.Table, threshold: float
) -> DataFrame:
    counts = nodes.mapInArrow(
        partial(count_true_links, probes=probes, threshold=threshold),
        "id long, true_links long",
    )
    return counts.groupBy("id").agg(F.sum("true_links").alias("true_links"))


def _find_links(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    members = _slice_shards(
        _assign_shards(nodes, threshold, settings), settings.shard_rows
    )
    core = expr("min(if(in_core, shard, NULL)) AS core")
    node_shards = materialize(
        members.groupBy("id").agg(collect_list("shard").alias("shards"), core)
    )
    graph = _build_merged_graph(members, nodes, settings.degree)
    # Core slices are numbered from -1 downwards and are paired only with rim slices.
    paired_slices_expr = "filter(sequence(if(slice < 0, 0, -core_slices), rim_slices), other -> other < rim_slices)"
    tile_keys = ("shard", "host_slice", "visitor_slice")
    beam_width = settings.beam
    search_results = (
        members.join(
            nodes.drop("group").join(graph, "id").join(node_shards, "id"), "id"
        )
        .selectExpr("*", f"explode({paired_slices_expr}) AS other")
        .selectExpr(
            *("id", "vector", "copies", "neighbours", "shard", "slice"),
            "least(slice, other) AS host_slice",
            "greatest(slice, other) AS visitor_slice",
            "array_compact(array_append(filter(shards, earlier -> earlier < shard), ~core)) AS claims",
        )
        .repartition(get_shuffle_partitions(nodes.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda rows: search_tile(rows, threshold, beam_width),
            "id long, links long, root long",
        )
    )
    core_members = (
        node_shards.filter("core IS NOT NULL")
        .join(nodes, "id")
        .select("id", "core", "copies")
    )
    root = expr("min(if(copies > 0, id, NULL)) AS root")
    cores = core_members.groupBy("core").agg(F.sum("copies").alias("size"), root)
    return search_results.unionByName(
        adaptive_join(core_members, cores, "core").selectExpr(
            "id", "size - copies AS links", "root"
        )
    )


def _build_merged_graph(members: DataFrame, nodes: DataFrame, degree: int) -> DataFrame:
    return (
        members.select("id", "shard", "slice")
        .join(nodes.select("id", "vector"), "id")
        .repartition(get_shuffle_partitions(nodes.sparkSession), "shard", "slice")
        .groupBy("shard", "slice")
        .applyInArrow(
            lambda shard: build_graph(shard, degree), "id long, neighbours array<long>"
        )
        .groupBy("id")
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
            )
        )
    )


def _assign_shards(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return ``id``, ``shard`` and ``in_core``. An oversized shard is split again if the last split at least halved it."""
    final_members = []
    members = nodes.selectExpr(
        "id", "group AS shard", "false AS in_core", "bigint(NULL) AS parent_size"
    )
    while True:
        oversized_shards, count = materialize_with_count(
            members.groupBy("shard", "parent_size")
            .agg(F.count("*").alias("size"), expr("count_if(NOT in_core) AS rim"))
            .filter(
                f"rim > {settings.shard_rows} AND 2 * rim <= coalesce(parent_size, 2 * rim)"
            )
            .drop("parent_size")
            .selectExpr(
                "*",
                f"least(ceil({3 * settings.overlap} * size / {settings.shard_rows}), {MAX_CELLS}) AS cells",
                f"ceil(size / {ASSIGNMENTS_PER_TASK}) AS salts",
            )
        )
        if not count:
            return union_all([*final_members, members]).drop("parent_size")
        final_members.append(
            lookup(
                members,
                oversized_shards.select("shard"),
                "shard",
                "left_anti",
                table_rows=count,
            )
        )
        to_reassign = lookup(
            members.select("id", "shard"), oversized_shards, "shard", table_rows=count
        )
        members = materialize(
            _split(
                to_reassign.join(nodes.select("id", "vector"), "id"),
                oversized_shards,
                threshold,
                settings,
            )
        )


def _split(
    members: DataFrame,
    oversized_shards: DataFrame,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Fit centroids for each oversized shard and replicate them across its salt buckets to reassign its members."""
    centroids = (
        members.selectExpr("*", "xxhash64(id, shard) / pow(2, 64) + 0.5 AS draw")
        .filter(f"draw * size < cells * {settings.sample_rows_per_centre}")
        .groupBy("shard")
        .applyInArrow(
            lambda sample: fit_centroids(sample, threshold),
            "shard long, cell long, vector array<float>",
        )
    )
    centroids = materialize(
        centroids.join(oversized_shards.select("shard", "salts"), "shard")
    )
    overlap = settings.overlap
    return (
        members.selectExpr(
            "id", "shard", "rim", "vector", "pmod(xxhash64(id), salts) AS salt"
        )
        .groupBy("shard", "salt")
        .cogroup(
            centroids.selectExpr(
                "*", "explode(sequence(0, salts - 1)) AS salt"
            ).groupBy("shard", "salt")
        )
        .applyInArrow(
            lambda rows, cells: assign_cells(rows, cells, overlap, threshold),
            "id long, shard long, rim long, cell long, in_core boolean",
        )
        .selectExpr(
            "id", "xxhash64(shard, cell) AS shard", "in_core", "rim AS parent_size"
        )
    )


def _slice_shards(members: DataFrame, shard_rows: int) -> DataFrame:
    """Hash-partition each shard's core and rim into slices of bounded size. A vector belongs only to its first core."""
    is_first_core = expr(
        "in_core AND shard = min(if(in_core, shard, NULL)) OVER (PARTITION BY id)"
    )
    members = materialize(members.withColumn("in_core", is_first_core))
    slice_counts = members.groupBy("shard").agg(
        expr(f"ceil(count_if(in_core) / {shard_rows}) AS core_slices"),
        expr(f"ceil(count_if(NOT in_core) / {shard_rows}) AS rim_slices"),
    )
    slice_expr = "if(in_core, -1 - pmod(xxhash64(id), core_slices), pmod(xxhash64(id), rim_slices))"
    return adaptive_join(members, slice_counts, "shard").withColumn(
        "slice", expr(slice_expr)
    )
