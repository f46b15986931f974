"""Incrementally update the customer table and its derived tables from the change data capture (CDC) feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, coalesce, expr, lit

from twinsift.entities import CUSTOMERS, Entity
from twinsift.operators.changes import (
    apply_changes,
    compare_snapshots,
    get_latest_changes,
    filter_unapplied_changes,
    init_cdc_state,
)
from twinsift.operators.matches import search
from twinsift.operators.refresh import (
    to_merge_changes,
    best_match_table,
    build_cluster_table,
    refresh_best_matches,
    refresh_clusters,
)
from twinsift.operators.token_index import TokenIndex, tokenize_records
from twinsift.plans.index import stored_token_index
from twinsift.scratch import materialize
from twinsift.sources.inputs import read_input
from twinsift.sources.tables import DELETED_COLUMN, UpsertTable
from twinsift.sources.target import Target, resolve_target

CHANGE_FEED_TABLE = "customer_changes"


def _read_customers_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    customers = read_input(spark, data_dir, CUSTOMERS.name)
    return customers, get_latest_changes(
        read_input(spark, data_dir, CHANGE_FEED_TABLE), CUSTOMERS.key, customers.columns
    )


def merge_feed(table: UpsertTable, feed: DataFrame) -> None:
    """Merge any subset of a change feed. Tombstones are retained so a late-arriving change cannot undo a newer one."""
    (key,) = table.key
    stored = table.read(keep_deleted=True)
    changes = get_latest_changes(
        feed, key, stored.drop("last_change_id", DELETED_COLUMN).columns
    )
    table.merge(filter_unapplied_changes(changes, stored, key))


def merge_customer_changes(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Initialize the customer table if it does not exist, merge the change feed, and return the current rows."""
    table = resolve_target(spark, target).keyed_table(
        "silver", "current_customers", [CUSTOMERS.key]
    )
    table.create(init_cdc_state(read_input(spark, data_dir, CUSTOMERS.name)))
    merge_feed(table, read_input(spark, data_dir, CHANGE_FEED_TABLE))
    return table.read()


def describe_changes(old_df: DataFrame, new_df: DataFrame, entity: Entity) -> DataFrame:
    """Diff two snapshots of an entity and flag the records that need a new embedding."""
    content_changed = arrays_overlap(
        "changed_columns", lit(entity.content_columns(old_df.columns))
    )
    return compare_snapshots(old_df, new_df, entity.key).withColumns(
        {
            "changed_columns": array_join("changed_columns", ","),
            "needs_new_vector": coalesce(
                content_changed, expr("change_kind = 'inserted'")
            ),
        }
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write and return the net customer changes from the feed. Changes that cancel out are omitted."""
    customers, changes = _read_customers_and_changes(spark, data_dir)
    differences = describe_changes(
        customers, apply_changes(customers, changes, CUSTOMERS.key), CUSTOMERS
    )
    return (
        resolve_target(spark, target)
        .table("silver", "customer_snapshot_changes")
        .store(differences)
    )


def match_new_customers(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    threshold: float = 0.85,
    num_results: int = 4,
) -> DataFrame:
    """Match the feed's new customers against the persisted index of existing customers. Rank 0 means no match."""
    customers, changes = _read_customers_and_changes(spark, data_dir)
    new_customers = (
        changes.filter(f"NOT {DELETED_COLUMN}")
        .join(customers, CUSTOMERS.key, "left_anti")
        .select(*customers.columns)
    )
    existing_index = stored_token_index(
        resolve_target(spark, target), CUSTOMERS, customers
    )
    search_results = search(
        existing_index,
        tokenize_records(new_customers, CUSTOMERS),
        threshold,
        num_results,
    )
    return search_results.selectExpr(
        "id", "posexplode_outer(results) AS (place, result)"
    ).selectExpr(
        "id AS customer_id",
        "coalesce(place + 1, 0) AS match_rank",
        "result.id AS existing_id",
        "result.score AS search_score",
    )


def _refresh_from_feed(
    target: Target,
    data_dir: str,
    table_name: str,
    compute: Callable[[TokenIndex, float], DataFrame],
    refresh: Callable[[DataFrame, DataFrame, DataFrame, float], DataFrame],
) -> DataFrame:
    """Build a search result table if it is missing, refresh it from the change feed, and return the changed rows.

    A companion table stores each record's terms, its last applied change id, and the batch that last
    modified it. Records modified after the result table's last batch are pending, so an interrupted
    run can resume. A change that arrives after a newer one is ignored.
    """
    customers, changes = _read_customers_and_changes(target.spark, data_dir)
    terms_table, results_table = (
        target.keyed_table("analysis", name, ["id"])
        for name in (f"{table_name}_terms", table_name)
    )
    terms_table.create(
        init_cdc_state(tokenize_records(customers, CUSTOMERS, expr("0L AS changed_in")))
    )
    if not results_table.exists():
        results_table.create(
            compute(
                TokenIndex(terms_table.read().select("id", "terms")),
                CUSTOMERS.threshold,
            )
        )

    batch_id = terms_table.log.next_batch()
    stored_terms = terms_table.read(keep_deleted=True)
    tokenized_changes = tokenize_records(
        changes,
        CUSTOMERS.ignoring("last_change_id", DELETED_COLUMN),
        "last_change_id",
        DELETED_COLUMN,
    )
    unapplied_changes = materialize(
        filter_unapplied_changes(tokenized_changes, stored_terms, "id")
    )
    state_expr = f"struct(terms, {DELETED_COLUMN})"
    previous_state = stored_terms.join(unapplied_changes, "id", "left_semi").selectExpr(
        "id", "changed_in", f"{state_expr} AS before"
    )
    changed_in = expr(f"if({state_expr} <=> before, changed_in, {batch_id}L)")
    terms_table.merge(
        unapplied_changes.join(previous_state, "id", "left")
        .withColumn("changed_in", changed_in)
        .drop("before"),
        batch_id,
    )

    changed_ids = (
        terms_table.read(keep_deleted=True)
        .filter(f"changed_in >= {results_table.log.next_batch()}")
        .select("id")
    )
    current_terms = terms_table.read().select("id", "terms")
    result_changes = materialize(
        refresh(
            results_table.read(),
            current_terms,
            materialize(changed_ids),
            CUSTOMERS.threshold,
        )
    )
    results_table.merge(to_merge_changes(result_changes), batch_id)
    return result_changes.withColumnRenamed("id", CUSTOMERS.key)


def incremental_match_refresh(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Refresh the stored best matches from the change feed and return the customers whose match changed."""
    target = resolve_target(spark, target)
    return _refresh_from_feed(
        target,
        data_dir,
        "customer_best_matches",
        best_match_table,
        refresh_best_matches,
    )


def cluster_id_changes(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Refresh the stored clusters from the change feed and return the customers whose cluster id changed."""
    return _refresh_from_feed(
        resolve_target(spark, target),
        data_dir,
        "customer_cluster_ids",
        build_cluster_table,
        refresh_clusters,
    )
