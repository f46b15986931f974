"""Incrementally refresh stored search results, using only stale records as queries.

Each ``refresh_*`` function takes the ``stored`` result, the ``current`` records with ``id`` and
``terms``, and the ``changed`` ids: those inserted, updated or deleted since it was stored. It returns
the rows that differ, with ``old_*`` and ``new_*`` columns that are null where a record is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from twinsift.kernels.keep import spanning_links
from twinsift.kernels.scoring import MASS_TOLERANCE
from twinsift.operators.clustering import cluster_records
from twinsift.operators.components import connected_components
from twinsift.operators.frames import prefix_columns
from twinsift.operators.matches import best_matches, earliest_matches
from twinsift.operators.skew import lookup
from twinsift.operators.token_index import TokenIndex
from twinsift.scratch import materialize_with_count, materialize
from twinsift.sources.tables import DELETED_COLUMN

# Prune the table to candidate matches only when it is at least this many times the size of the stale set.
PRUNING_RATIO = 20


def find_candidate_records(
    records: DataFrame, ids: DataFrame, id_count: int, threshold: float
) -> DataFrame:
    """Return the records with the given ids and a superset of their possible matches.

    A match must contain one of a record's rarest terms, since the other terms alone cannot reach the
    threshold. Finding those records scans the table, but does not shuffle it when there are few ids.
    """
    if id_count * PRUNING_RATIO > records.count():
        return records
    query_terms = records.join(ids, "id", "left_semi").selectExpr(
        "id", "explode(terms) AS term"
    )
    term_masses, term_count = materialize_with_count(
        query_terms.groupBy("id", "term").agg(F.expr("count(*) * count(*) AS mass"))
    )
    record_terms = records.selectExpr("id", "explode(terms) AS term")
    shared_terms = lookup(
        record_terms,
        term_masses.select("term").distinct(),
        "term",
        "left_semi",
        table_rows=term_count,
    )

    record_window = Window.partitionBy("id")
    cumulative_fraction = F.sum("mass").over(
        record_window.orderBy(desc("count"), "term")
    ) / F.sum("mass").over(record_window)
    ranked = lookup(
        term_masses, shared_terms.groupBy("term").count(), "term", table_rows=term_count
    ).withColumn("share", cumulative_fraction)
    prefix_terms = (
        ranked.filter(col("share") >= threshold**2 - MASS_TOLERANCE)
        .select("term")
        .distinct()
    )
    candidate_ids = lookup(
        record_terms, prefix_terms, "term", "left_semi", table_rows=term_count
    ).select("id")
    return records.join(
        materialize(candidate_ids.union(ids.select("id")).distinct()), "id", "left_semi"
    )


def best_match_table(index: TokenIndex, threshold: float) -> DataFrame:
    """Return the best match as ``id``, ``match_id`` and ``score`` for each record that has one."""
    matched = best_matches(index, threshold, 1).filter("size(results) > 0")
    return matched.selectExpr(
        "id", "results[0].id AS match_id", "results[0].score AS score"
    )


def refresh_best_matches(
    stored: DataFrame, current: DataFrame, changed: DataFrame, threshold: float
) -> DataFrame:
    """Refresh the output of ``best_match_table``.

    A record is stale if it or its match changed. Other records keep their match unless a stale record
    outranks it, which querying the stale records also detects.
    """
    index = _build_stale_index(
        current,
        stored,
        changed.union(_find_referencing_ids(stored, "match_id", changed)),
        threshold,
    )
    new_match = "if(size(results) > 0, struct(-results[0].score AS place, results[0].id AS id), NULL)"
    stored_match = "if(is_stale OR match_id IS NULL, NULL, struct(-score AS place, match_id AS id))"
    best_df = best_matches(index, threshold, 1, "has_stale").selectExpr(
        "id", f"least({new_match}, {stored_match}) AS best"
    )
    new_df = best_df.selectExpr("id", "best.id AS match_id", "-best.place AS score")
    return _diff_results(_get_rows_to_recompute(stored, index, changed), new_df)


def refresh_earlier_matches(
    stored: DataFrame, current: DataFrame, changed: DataFrame, threshold: float
) -> DataFrame:
    """Refresh a table mapping ``id`` to ``hidden_by``, any match with a smaller id, for records that have one."""
    index = _build_stale_index(
        current,
        stored,
        changed.union(_find_referencing_ids(stored, "hidden_by", changed)),
        threshold,
    )
    new_df = earliest_matches(index, threshold, "has_stale").selectExpr(
        "id", "coalesce(if(is_stale, NULL, hidden_by), duplicate_of) AS hidden_by"
    )
    return _diff_results(_get_rows_to_recompute(stored, index, changed), new_df)


def build_cluster_table(index: TokenIndex, threshold: float) -> DataFrame:
    """Return ``id`` and ``cluster_id`` for every record."""
    return cluster_records(index, threshold).select("id", "cluster_id")


def refresh_clusters(
    stored: DataFrame, current: DataFrame, changed: DataFrame, threshold: float
) -> DataFrame:
    """Refresh the output of ``build_cluster_table``.

    A cluster with a changed member may split, so all its members are stale. Other clusters can only
    merge, so each is treated as a single node identified by its old cluster id.
    """
    stale_clusters = (
        stored.join(changed, "id", "left_semi").select("cluster_id").distinct()
    )
    stale_ids = changed.union(
        _find_referencing_ids(stored, "cluster_id", materialize(stale_clusters))
    )
    node_expr = "if(is_stale, id, cluster_id)"
    index = _build_stale_index(
        current, stored, stale_ids, threshold, f"min({node_expr}) AS node"
    )
    records = index.copies.members(
        index.copies.groups.selectExpr("id AS group_id", "node AS group_node")
    )
    intra_group_edges = records.filter("has_terms").selectExpr(
        "group_node AS left_id", f"{node_expr} AS right_id"
    )
    inter_group_edges = index.pairs_from(
        "has_stale", threshold, spanning_links([threshold]), ["node"]
    )
    edges = intra_group_edges.union(
        inter_group_edges.select("left_node", "right_node")
    ).filter("left_id != right_id")
    reassignments, reassignment_count = materialize_with_count(
        connected_components(edges).filter("id != component")
    )

    stale_records = index.copies.records.filter("is_stale").select("id")
    reclustered = stale_records.join(reassignments, "id", "left").selectExpr(
        "id", "coalesce(component, id) AS cluster_id"
    )
    merged_clusters = reassignments.join(stale_records, "id", "left_anti").toDF(
        "cluster_id", "new_cluster_id"
    )
    merged_members = lookup(
        stored, merged_clusters, "cluster_id", table_rows=reassignment_count
    ).select("id", "cluster_id", "new_cluster_id")
    return _diff_results(
        stored.join(stale_records.union(changed), "id", "left_semi"), reclustered
    ).union(merged_members)


def to_merge_changes(diff_df: DataFrame) -> DataFrame:
    """Convert a refresh diff into upserts and deletes for the keyed table that stores the results."""
    new_columns = [name for name in diff_df.columns if name.startswith("new_")]
    value_exprs = [f"{name} AS {name.removeprefix('new_')}" for name in new_columns]
    return diff_df.selectExpr(
        "id", *value_exprs, f"{new_columns[0]} IS NULL AS {DELETED_COLUMN}"
    )


def _find_referencing_ids(stored: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    return lookup(
        stored, ids.toDF(column), column, "left_semi", table_rows=ids.count()
    ).select("id")


def _build_stale_index(
    current: DataFrame,
    stored: DataFrame,
    stale_ids: DataFrame,
    threshold: float,
    *aggregates: str,
) -> TokenIndex:
    """Index stale records and their candidate matches with stored results and ``is_stale``; groups get ``has_stale``."""
    stale_ids, stale_count = materialize_with_count(
        stale_ids.distinct().withColumn("is_stale", lit(True))
    )
    candidates = find_candidate_records(current, stale_ids, stale_count, threshold)
    candidates = materialize(
        candidates.join(stale_ids, "id", "left").fillna(False, "is_stale")
    )
    records = materialize(
        candidates.join(stored.join(candidates, "id", "left_semi"), "id", "left")
    )
    return TokenIndex(
        records,
        aggregates=[
            F.expr(expr) for expr in ("bool_or(is_stale) AS has_stale", *aggregates)
        ],
    )


def _get_rows_to_recompute(
    stored: DataFrame, index: TokenIndex, changed: DataFrame
) -> DataFrame:
    """Return the stored rows that a refresh recomputes: those of indexed and deleted records."""
    return stored.join(
        index.copies.records.select("id").union(changed), "id", "left_semi"
    )


def _diff_results(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    sides = [
        prefix_columns(df, prefix).withColumnRenamed(f"{prefix}_id", "id")
        for df, prefix in ((old_df, "old"), (new_df, "new"))
    ]
    has_changed = " OR ".join(
        f"NOT old_{name} <=> new_{name}" for name in old_df.columns if name != "id"
    )
    return sides[0].join(sides[1], "id", "full").filter(has_changed)
