"""Change data capture (CDC) operators for change feeds and snapshots.

A feed row holds a ``change_id``, a ``change_type`` and the full record after the change. For each key,
the highest ``change_id`` takes precedence: ``delete`` removes the record and any other type upserts it.
Row order, timestamps and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    expr,
    lit,
    struct,
    when,
)

from twinsift.functions.text import quote_identifier
from twinsift.operators.frames import top_n_per_key
from twinsift.sources.inputs import validate_columns
from twinsift.sources.tables import DELETED_COLUMN


def get_latest_changes(feed: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the latest change per key: the record's ``columns``, ``last_change_id`` and ``is_deleted``."""
    latest = top_n_per_key(feed, [key], [desc("change_id")])
    return latest.selectExpr(
        *columns,
        "change_id AS last_change_id",
        f"change_type <=> 'delete' AS {DELETED_COLUMN}",
    )


def init_cdc_state(snapshot: DataFrame) -> DataFrame:
    """Initialize CDC state from a snapshot by adding a null ``last_change_id``."""
    return snapshot.withColumn("last_change_id", lit(None).cast("bigint"))


def filter_unapplied_changes(
    changes: DataFrame, target: DataFrame, key: str
) -> DataFrame:
    """Filter the latest changes to those newer than ``target``, which must include tombstones for deleted keys."""
    applied = target.filter("last_change_id IS NOT NULL").selectExpr(
        key, "last_change_id AS applied_change_id"
    )
    # The semi-join lets a small batch be broadcast, whereas an outer join would shuffle the whole table.
    applied = applied.join(changes.select(key), key, "left_semi")
    return (
        changes.join(applied, key, "left")
        .filter("applied_change_id IS NULL OR applied_change_id < last_change_id")
        .select(*changes.columns)
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply upserts and deletes to the snapshot. ``changes`` must hold only the latest change per key."""
    unchanged = snapshot.join(changes.select(key), key, "left_anti").select(
        *snapshot.columns
    )
    return unchanged.union(
        changes.filter(f"NOT {DELETED_COLUMN}").select(*snapshot.columns)
    )


def compare_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per key that differs between snapshots, with ``change_kind`` and, for updates, ``changed_columns``."""
    validate_columns("The new snapshot", sorted(new.dtypes), sorted(old.dtypes))
    record = struct(*map(quote_identifier, old.columns))
    before = old.select(quote_identifier(key), record.alias("old"))
    after = new.select(quote_identifier(key), record.alias("new"))
    change_kind_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"
    changed_cols = [
        when(
            expr(f"NOT old.{quote_identifier(name)} <=> new.{quote_identifier(name)}"),
            name,
        )
        for name in old.columns
    ]
    return (
        before.join(after, key, "full")
        .filter("NOT old <=> new")
        .withColumn("change_kind", expr(change_kind_expr))
        .withColumn(
            "changed_columns",
            when(col("change_kind") == "updated", array_compact(array(*changed_cols))),
        )
        .drop("old", "new")
    )
