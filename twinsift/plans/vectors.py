"""Jobs that operate on embeddings from an external text model.

A vector is valid if it has exactly ``VECTOR_DIM`` finite values that are not all zero. Rows with invalid
vectors are excluded from both search queries and search results.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from twinsift.entities import DEFAULT_NUM_RESULTS, PROVIDERS, REPORT_THRESHOLDS, Entity
from twinsift.functions.scores import (
    SCORE_DECIMALS,
    dot_product,
    token_score,
    token_vector,
)
from twinsift.kernels.keep import make_bidirectional, keep_first_by
from twinsift.models.vector_space import Projection, cluster_into_cells
from twinsift.operators.copies import group_exact_duplicates
from twinsift.operators.frames import create_empty_df, create_parameter_grid, union_all
from twinsift.operators.skew import join_pair_records
from twinsift.operators.token_index import TokenIndex
from twinsift.operators.vector_search import (
    DEFAULT_PROBES,
    StoredVectors,
    VectorIndex,
    exact_nearest,
    filter_valid_vectors,
)
from twinsift.parallel import run_concurrently
from twinsift.plans.analyze import analyze
from twinsift.plans.dedupe import dedupe
from twinsift.plans.index import keyed_texts
from twinsift.plans.records import read_tokenized
from twinsift.scratch import materialize, scratch_space
from twinsift.sources.inputs import read_input
from twinsift.sources.target import Target, resolve_target

log = logging.getLogger(__name__)

VECTOR_TABLE = "provider_vectors"
VECTOR_DIM = 64


def _read_provider_vectors(
    spark: SparkSession, data_dir: str, table: str = VECTOR_TABLE
) -> DataFrame:
    return filter_valid_vectors(
        read_input(spark, data_dir, table), PROVIDERS.key, "embedding", VECTOR_DIM
    )


def get_vector_store(target: Target, name: str) -> StoredVectors:
    index_table = target.keyed_table("silver", f"{name}_index", ["id"])
    return StoredVectors(target.table("silver", f"{name}_codebooks"), index_table)


def vector_top_k_exact(
    spark: SparkSession, data_dir: str, num_results: int = DEFAULT_NUM_RESULTS
) -> DataFrame:
    """Return each embedding's exact nearest neighbours, as ground truth for evaluating approximate search."""
    vectors = filter_valid_vectors(
        read_input(spark, data_dir, "embeddings"), "vec_id", "embedding", VECTOR_DIM
    )
    return exact_nearest(group_exact_duplicates(vectors, ["vector"]), num_results)


def vector_detect(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    num_results: int = DEFAULT_NUM_RESULTS,
    probes: int = DEFAULT_PROBES,
    relearn: bool = False,
) -> DataFrame:
    """Find duplicate candidates among all input vectors using approximate search. More ``probes`` improve recall.

    The index is persisted. Later runs update it incrementally, and ``search_cells`` can query it with new vectors.
    """
    target = resolve_target(spark, target)
    indexed = get_vector_store(target, VECTOR_TABLE).refresh(
        _read_provider_vectors(spark, data_dir), probes, relearn
    )
    candidates = VectorIndex.of_placed(indexed).nearest(num_results)
    return target.table("silver", "provider_vector_candidates").store(candidates)


def detect_by_vectors(
    target: Target,
    entity: Entity,
    vectors: DataFrame,
    source: str,
    num_results: int = DEFAULT_NUM_RESULTS,
) -> bool:
    """Run the detection stage on ``vectors`` (``id``, ``vector``). Return False if the entity's table is missing.

    Overwrites the entity's standard candidate table, so downstream stages need no vector-specific handling.
    ``source`` identifies the persisted index. Vectors with no matching record are ignored.
    """
    records = target.records(entity)
    if records is None:
        log.warning("Skipping detection for %s: its table does not exist", entity.name)
        return False
    texts = keyed_texts(records, entity)
    with scratch_space(target.spark):
        indexed = get_vector_store(target, f"{entity.name}_{source}").refresh(
            vectors.join(texts, "id", "left_semi")
        )
        index = VectorIndex.of_placed(indexed.join(texts, "id"))
        target.candidates(entity).overwrite(
            index.nearest(num_results, ["combined_data"])
        )
    return True


def vector_analyze(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    vector_table: str = VECTOR_TABLE,
    thresholds: Sequence[float] = REPORT_THRESHOLDS,
) -> DataFrame:
    """Detect duplicate providers by vector similarity and report the results at each threshold."""
    target = resolve_target(spark, target).reading(data_dir)
    detect_by_vectors(
        target,
        PROVIDERS,
        _read_provider_vectors(spark, data_dir, vector_table),
        vector_table,
    )
    return analyze(target, [PROVIDERS], thresholds)


def vector_threshold_gold(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    vector_table: str = VECTOR_TABLE,
    threshold: float | None = PROVIDERS.threshold,
) -> DataFrame:
    """Write the standard gold table from vector candidates, and count each provider's candidates and gold rows."""
    target = resolve_target(spark, target).reading(data_dir)
    entity = replace(PROVIDERS, threshold=threshold)
    vectors = _read_provider_vectors(spark, data_dir, vector_table)
    empty_df = create_empty_df(
        spark,
        "provider_id bigint, has_vector boolean, candidate_count bigint, gold_copies bigint",
    )
    if not detect_by_vectors(target, entity, vectors, vector_table):
        return empty_df
    original_ids = materialize(target.candidates(entity).read().select("original_id"))
    if not dedupe(target, [entity]):
        return empty_df
    ids_by_source = {
        "bronze": target.records(entity).select(entity.key),
        "vector": vectors.select("id"),
        "candidate": original_ids,
        "gold": target.table("gold", entity.name).read().select(entity.key),
    }
    return (
        union_all(
            ids.toDF(entity.key).withColumn("source", lit(source))
            for source, ids in ids_by_source.items()
        )
        .groupBy(entity.key)
        .agg(
            expr("bool_or(source = 'bronze') AS is_known"),
            expr("bool_or(source = 'vector') AS has_vector"),
            expr("count_if(source = 'candidate') AS candidate_count"),
            expr("count_if(source = 'gold') AS gold_copies"),
        )
        .filter("is_known")
        .drop("is_known")
    )


def vector_dedupe(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    probes: int = DEFAULT_PROBES,
) -> DataFrame:
    """Deduplicate providers by vector similarity and report which lower-ID provider each duplicate matches."""
    providers = read_input(spark, data_dir, PROVIDERS.name)
    vectors = _read_provider_vectors(spark, data_dir).join(
        providers.selectExpr("provider_id AS id"), "id", "left_semi"
    )
    index = VectorIndex.build(vectors, probes)
    earliest_matches = (
        index.pairs(PROVIDERS.threshold, make_bidirectional(keep_first_by("id")))
        .groupBy(expr("right_id AS group_id"))
        .agg(
            expr("min(left_id) AS earliest_id"), expr("min_by(score, left_id) AS score")
        )
    )
    match_results = materialize(
        index.copies.members(earliest_matches).selectExpr(
            "id AS provider_id",
            "true AS has_vector",
            "if(earliest_id < id, earliest_id, NULL) AS duplicate_of",
            "if(earliest_id < id, score, NULL) AS search_score",
        )
    )
    deduplicated = providers.join(
        match_results.filter("duplicate_of IS NOT NULL"), "provider_id", "left_anti"
    )
    resolve_target(spark, target).table("gold", "providers_by_vector").overwrite(
        deduplicated
    )
    return (
        providers.select("provider_id")
        .join(match_results, "provider_id", "left")
        .fillna(False, "has_vector")
    )


def search_recall_audit(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 1000,
    thresholds: Sequence[float] = REPORT_THRESHOLDS,
) -> DataFrame:
    """Measure the recall of approximate search against exact search at each threshold, on a sample of queries."""
    index = VectorIndex.build(_read_provider_vectors(spark, data_dir))
    members = index.copies.members().select("id", "group_id")
    sample = materialize(members.orderBy(expr("md5(string(id))")).limit(sample_size))
    queries = index.placed.join(
        broadcast(sample.selectExpr("group_id AS id")), "id", "left_semi"
    )

    sample_ids = broadcast(sample.selectExpr("id AS original_id"))
    exact, approximate = run_concurrently(
        spark,
        lambda: exact_nearest(index.copies, DEFAULT_NUM_RESULTS, queries).join(
            sample_ids, "original_id"
        ),
        lambda: index.nearest(DEFAULT_NUM_RESULTS, queries=queries).join(
            sample_ids, "original_id"
        ),
    )
    join_keys = ["original_id", "potential_duplicate_id"]
    counts = (
        exact.join(
            approximate.selectExpr(*join_keys, "true AS is_found"), join_keys, "left"
        )
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter("search_score >= threshold")
        .groupBy("threshold")
        .agg(count("*").alias("exact_rows"), count("is_found").alias("found_rows"))
    )
    audit = (
        create_parameter_grid(spark, "threshold", thresholds)
        .join(counts, "threshold", "left")
        .fillna(0)
    )
    return audit.withColumn("search_recall", try_divide("found_rows", "exact_rows"))


def score_model_comparison(
    spark: SparkSession, data_dir: str, threshold: float = PROVIDERS.threshold
) -> DataFrame:
    """Return the provider pairs whose token score or vector score meets the threshold, with both scores.

    Providers with identical text and vectors are scored once. Each search yields one of the two scores,
    so only the other is computed pairwise.
    """
    providers = read_tokenized(spark, data_dir, PROVIDERS).join(
        _read_provider_vectors(spark, data_dir), "id", "left"
    )
    exact_duplicates = group_exact_duplicates(providers, ["terms", "vector"])
    texts = exact_duplicates.groups.select("id", "terms")
    vectors = exact_duplicates.groups.select("id", "vector")

    def find_text_matches() -> DataFrame:
        self_pairs = exact_duplicates.groups.filter(
            "copies > 1 AND size(terms) > 0"
        ).selectExpr("id", "id", "1D")
        vectors_with_norm = vectors.withColumn(
            "length", sqrt(dot_product("vector", "vector", VECTOR_DIM))
        )
        pairs = join_pair_records(
            TokenIndex(texts).record_pairs(threshold).union(self_pairs),
            vectors_with_norm,
        )
        cosine = dot_product("left_vector", "right_vector", VECTOR_DIM) / (
            pairs.left_length * pairs.right_length
        )
        return pairs.withColumns(
            {"text_score": pairs.score, "vector_score": F.round(cosine, SCORE_DECIMALS)}
        )

    def find_vector_only_matches() -> DataFrame:
        self_pairs = exact_duplicates.groups.filter(
            "copies > 1 AND vector IS NOT NULL"
        ).selectExpr("id", "id", "1D")
        token_vectors = texts.select("id", token_vector("terms").alias("tokens"))
        pairs = join_pair_records(
            VectorIndex.build(vectors.dropna())
            .record_pairs(threshold)
            .union(self_pairs),
            token_vectors,
        )
        scores = {
            "text_score": token_score(pairs.left_tokens, pairs.right_tokens),
            "vector_score": pairs.score,
        }
        # Materialize before filtering to avoid computing the expensive score twice.
        scored = materialize(
            pairs.withColumns(scores).drop("left_tokens", "right_tokens")
        )
        return scored.filter(col("text_score") < threshold)

    is_text_match = col("text_score") >= threshold
    is_vector_match = col("vector_score") >= threshold
    found_by = (
        when(is_text_match & is_vector_match, "both")
        .when(is_text_match, "text")
        .otherwise("vector")
    )
    columns = [
        "left_id",
        "right_id",
        "text_score",
        "vector_score",
        found_by.alias("found_by"),
    ]
    match_results = run_concurrently(spark, find_text_matches, find_vector_only_matches)
    return exact_duplicates.record_pairs(
        union_all(pairs.select(*columns) for pairs in match_results)
    )


def vector_index_cells(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    cell_count: int = 32,
) -> DataFrame:
    """Cluster the provider vectors into cells and write them partitioned by cell to allow partition pruning."""
    target = resolve_target(spark, target)
    centroids, assignments = cluster_into_cells(
        _read_provider_vectors(spark, data_dir), cell_count
    )
    target.table("silver", "provider_cell_centers").overwrite(centroids)
    rebalanced = assignments.withColumnRenamed("id", PROVIDERS.key).hint(
        "rebalance", "cell_id"
    )
    stored = target.table("silver", "provider_vectors_by_cell").store(
        rebalanced, partition_by=["cell_id"]
    )
    return stored.select(PROVIDERS.key, "cell_id", "squared_distance")


def vector_compression(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    output_dim: int = 16,
) -> DataFrame:
    """Fit, save and apply the projection that reduces provider vectors to ``output_dim`` with minimal loss."""
    vectors = _read_provider_vectors(spark, data_dir)
    projection = Projection.learn(vectors, VECTOR_DIM, output_dim)
    projection.save(
        resolve_target(spark, target).table("silver", "provider_vector_axes")
    )
    return projection.reduce(vectors).withColumnRenamed("id", PROVIDERS.key)
