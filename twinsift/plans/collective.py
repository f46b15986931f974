"""Collective entity resolution for providers and their child records (based on Bhattacharya and Getoor, 2007).

Each entity is first clustered by text similarity alone. Those clusters become the *nodes* of one graph.
Candidate pairs just below the threshold are generated once, then accepted iteratively as the
links found so far add relational evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr

from twinsift.entities import IDENTIFIERS, LOCATIONS, PROVIDERS, Entity
from twinsift.functions.scores import SCORE_DECIMALS
from twinsift.kernels.keep import restrict_to_different, keep_best_per_group
from twinsift.operators.clustering import cluster_records
from twinsift.operators.components import connected_components, merge_nodes, relabel
from twinsift.operators.frames import create_empty_df, with_entity_name, union_all
from twinsift.operators.overlap import shared_values
from twinsift.operators.skew import lookup
from twinsift.operators.token_index import TokenIndex
from twinsift.parallel import parallel_map
from twinsift.plans.records import read_tokenized
from twinsift.scratch import materialize_with_count, materialize

# Score bonus for two providers that share a resolved child record.
SHARED_CHILD_BONUS = {LOCATIONS: 0.05, IDENTIFIERS: 0.15}
# Score bonus for two child records that belong to the same resolved provider.
SAME_OWNER_BONUS = 0.12


@dataclass(frozen=True)
class Evidence:
    """Candidate pairs and the relational evidence used to link them.

    Attributes:
        provider_pairs: Near-threshold pairs of provider nodes, with their ``score``.
        child_pairs: Child node pairs that match once their ``left_owner`` and ``right_owner`` are merged.
        holdings: Mapping from ``owner`` to child ``node``, with the child's ``entity_name`` and ``rarity``.
        rows: Row count of the largest of the three DataFrames.
    """

    provider_pairs: DataFrame
    child_pairs: DataFrame
    holdings: DataFrame
    rows: int

    def settle(self) -> DataFrame:
        """Link candidate pairs until convergence and return the ``id`` and ``label`` of each linked node."""
        labels = create_empty_df(self.holdings.sparkSession, "id string, label string")
        while True:
            links, link_count = materialize_with_count(
                self._provider_links(labels).union(self._child_links(labels))
            )
            if not link_count:
                return labels
            labels = materialize(
                connected_components(links.union(labels)).toDF("id", "label")
            )

    def _child_links(self, labels: DataFrame) -> DataFrame:
        pairs = relabel(
            self.child_pairs, labels, ["left_owner", "right_owner"], self.rows
        )
        return merge_nodes(
            pairs.filter("left_owner = right_owner").select("left_id", "right_id"),
            labels,
            self.rows,
        )

    def _provider_links(self, labels: DataFrame) -> DataFrame:
        pairs = merge_nodes(self.provider_pairs, labels, self.rows)
        pairs = materialize(
            pairs.groupBy("left_id", "right_id").agg(F.max("score").alias("score"))
        )
        ownership = relabel(self.holdings, labels, ["owner", "node"], self.rows)
        ownership = materialize(
            ownership.selectExpr(
                "owner AS id", "node AS value", "entity_name", "rarity"
            ).distinct()
        )
        bonus_exprs = [
            f"max(if(one_entity_name = '{entity.name}', {bonus}D * least(one_rarity, other_rarity), 0))"
            for entity, bonus in SHARED_CHILD_BONUS.items()
        ]
        return (
            shared_values(pairs, ownership, self.rows)
            .groupBy("left_id", "right_id")
            .agg(
                expr(
                    f"round(max(score) + {' + '.join(bonus_exprs)}, {SCORE_DECIMALS}) AS total"
                )
            )
            .filter(col("total") >= PROVIDERS.threshold)
            .drop("total")
        )


def collective_resolution(
    spark: SparkSession, data_dir: str, rarity_cutoff: int = 10
) -> DataFrame:
    """Resolve providers, locations and identifiers jointly, using matches in one table as evidence for the others.

    Two providers get a score bonus for sharing a resolved location or identifier. It applies in full when at most
    ``rarity_cutoff`` providers share the record, and is inversely proportional to their count above that. Two child
    records get a bonus for belonging to the same resolved provider. Returns every record with its ``cluster_id``
    and its ``text_cluster_id`` from text similarity alone.
    """
    entities = (PROVIDERS, *SHARED_CHILD_BONUS)
    indexes = parallel_map(
        spark,
        lambda entity: TokenIndex(
            read_tokenized(spark, data_dir, entity, "provider_id")
        ),
        entities,
    )
    nodes = parallel_map(
        spark, lambda pair: _build_text_cluster_nodes(*pair), zip(entities, indexes)
    )
    labels = _gather_evidence(
        indexes[0], nodes[0], union_all(nodes[1:]), rarity_cutoff
    ).settle()

    record_count = max(index.copies.record_count for index in indexes)
    records = materialize(
        relabel(union_all(nodes).drop("terms"), labels, ["node"], record_count)
    )
    cluster_ids = records.groupBy("node").agg(F.min("id").alias("cluster_id"))
    resolved_records = lookup(records, cluster_ids, "node", rows_per_key=record_count)
    return resolved_records.selectExpr(
        "entity_name", "id AS record_id", "cluster_id", "text_cluster_id"
    )


def _build_text_cluster_nodes(entity: Entity, index: TokenIndex) -> DataFrame:
    """Cluster an entity's records by text and give each cluster a ``node`` id that is unique across entities."""
    clustered = with_entity_name(
        entity.name, cluster_records(index, entity.threshold)
    ).drop("group_id", "copies")
    nodes = clustered.withColumn("node", concat_ws(" ", "entity_name", "cluster_id"))
    return materialize(nodes.withColumnRenamed("cluster_id", "text_cluster_id"))


def _gather_evidence(
    index: TokenIndex, providers: DataFrame, children: DataFrame, rarity_cutoff: int
) -> Evidence:
    min_score = round(
        PROVIDERS.threshold - sum(SHARED_CHILD_BONUS.values()), SCORE_DECIMALS
    )
    similarity_join = index.join_with(
        providers.select("id", "node"), min_score, large_tiles=True
    )
    provider_candidates = similarity_join.pairs(
        restrict_to_different("node", keep_best_per_group("node")), ["node"]
    )
    provider_pairs, pair_count = materialize_with_count(
        _to_node_edges(provider_candidates, "score")
    )

    # A family is a connected component over all candidate pairs, so it is an upper bound on a provider's cluster.
    families = connected_components(provider_pairs).toDF("owner", "family")
    owners = providers.selectExpr("provider_id", "node AS owner")
    owners = lookup(owners, families, "owner", "left", table_rows=2 * pair_count)
    children, child_count = materialize_with_count(
        lookup(children, owners, "provider_id")
    )

    ownership = children.select("entity_name", "owner", "family", "node").distinct()
    rarity_weights = ownership.groupBy("node").agg(
        expr(f"least({rarity_cutoff} / count(*), 1D) AS rarity")
    )
    weighted_ownership = lookup(
        ownership.filter("family IS NOT NULL"),
        rarity_weights,
        "node",
        rows_per_key=child_count,
    )
    weighted_ownership, ownership_count = materialize_with_count(
        weighted_ownership.drop("family")
    )
    child_candidates = parallel_map(
        children.sparkSession,
        lambda entity: _find_near_threshold_pairs(children, entity),
        SHARED_CHILD_BONUS,
    )
    child_pairs, child_pair_count = materialize_with_count(union_all(child_candidates))
    return Evidence(
        provider_pairs,
        child_pairs,
        weighted_ownership,
        max(pair_count, ownership_count, child_pair_count),
    )


def _find_near_threshold_pairs(children: DataFrame, entity: Entity) -> DataFrame:
    """Find child pairs that would match with the same-owner bonus. Blocks on family, since owners only merge within one."""
    records = children.filter(col("entity_name") == entity.name).withColumn(
        "family", coalesce("family", "owner")
    )
    index = TokenIndex(records, scope=["family"], apart=["owner", "node"])
    pair_filter = restrict_to_different("node", keep_best_per_group("owner", "node"))
    pairs = index.pairs(
        round(entity.threshold - SAME_OWNER_BONUS, SCORE_DECIMALS),
        pair_filter,
        ["owner", "node"],
    )
    return _to_node_edges(pairs, "left_owner", "right_owner").distinct()


def _to_node_edges(pairs: DataFrame, *columns: str) -> DataFrame:
    return pairs.filter("left_node != right_node").selectExpr(
        "left_node AS left_id", "right_node AS right_id", *columns
    )
