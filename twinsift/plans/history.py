"""SCD Type 2 record history, so that a past match or merge can be traced to its input values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.entities import CUSTOMERS
from twinsift.functions.text import quote_identifier
from twinsift.operators.numbering import with_row_number
from twinsift.operators.skew import lookup
from twinsift.plans.changes import CHANGE_FEED_TABLE
from twinsift.scratch import materialize_with_count, materialize
from twinsift.sources.inputs import read_input
from twinsift.sources.target import Target, resolve_target

ORDER = ("id", "change_id")


def version_history(snapshot: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Return one row per record version, with the ids of the changes that opened and closed it.

    No-op updates and deletes of missing records create no version. Events are numbered globally
    and joined to adjacent events by row number, so a hot key's changes are never all processed
    by a single task.
    """
    state_sql = f"struct({', '.join(quote_identifier(name) for name in snapshot.columns if name != key)})"
    initial = snapshot.selectExpr(
        f"{quote_identifier(key)} AS id",
        "bigint(NULL) AS change_id",
        f"{state_sql} AS state",
    )
    changes = feed.selectExpr(
        quote_identifier(key),
        "change_id",
        f"if(change_type = 'delete', NULL, {state_sql})",
    ).distinct()
    events = with_row_number(initial.union(changes), ORDER, "position")
    previous = events.selectExpr("id", "position + 1 AS position", "state AS before")
    state_changes = (
        events.join(previous, ["id", "position"], "left")
        .filter("NOT state <=> before")
        .select(*ORDER, "state")
    )

    numbered_changes = with_row_number(materialize(state_changes), ORDER, "position")
    ended_by_sql = "if(state IS NULL, 'delete', 'update') AS ended_by"
    next_changes = numbered_changes.selectExpr(
        "id", "position - 1 AS position", "change_id AS to_change_id", ended_by_sql
    )
    intervals = materialize(
        numbered_changes.filter("state IS NOT NULL").join(
            next_changes, ["id", "position"], "left"
        )
    )
    versions, version_count = materialize_with_count(
        with_row_number(intervals, ORDER, "number")
    )
    offsets = versions.groupBy("id").agg(F.min("number").alias("first_number"))
    return lookup(versions, offsets, "id", rows_per_key=version_count).selectExpr(
        f"id AS {quote_identifier(key)}",
        "int(number - first_number + 1) AS version_number",
        "state.*",
        "change_id AS from_change_id",
        "to_change_id",
        "ended_by",
    )


def customer_version_history(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write the version history of all customers from the initial snapshot and the change feed."""
    customers = read_input(spark, data_dir, CUSTOMERS.name)
    feed = read_input(spark, data_dir, CHANGE_FEED_TABLE)
    history = version_history(customers, feed, CUSTOMERS.key)
    return (
        resolve_target(spark, target).table("silver", "customer_history").store(history)
    )
