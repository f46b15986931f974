"""Detect duplicates that need no similarity search: identical rows and double-posted transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.entities import TRANSACTIONS, Entity
from twinsift.functions.text import quote_identifier
from twinsift.operators.frames import with_entity_name, union_all
from twinsift.operators.series import find_rows_within_gap
from twinsift.parallel import parallel_map
from twinsift.plans.records import get_available_entities
from twinsift.scratch import materialize
from twinsift.sources.inputs import read_input
from twinsift.sources.target import Target, resolve_target

PAYMENT_SERIES = (
    "customer_id",
    "transaction_amount",
    "transaction_type",
    "payment_method",
)


def deduplicate_by_content(
    df: DataFrame, key: str, content_columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Deduplicate on ``content_columns``, keeping the row with the smallest key and adding the given SQL aggregates."""
    # Grouping normalizes -0.0 to 0.0, so take float values from the surviving row instead.
    float_columns = [
        name
        for name, dtype in df.dtypes
        if name in content_columns and dtype in ("float", "double")
    ]
    survivor_exprs = {
        name: f"min_by({quote_identifier(name)}, {quote_identifier(key)})"
        for name in float_columns
    } | {key: f"min({quote_identifier(key)})"}
    groups = df.groupBy(*map(quote_identifier, content_columns)).agg(
        *[
            F.expr(expr).alias(f"_{name}")
            for name, expr in (survivor_exprs | aggregates).items()
        ]
    )
    source_columns = {
        name: f"_{name}" if name in survivor_exprs | aggregates else name
        for name in (key, *content_columns, *aggregates)
    }
    return groups.selectExpr(
        *[
            f"{quote_identifier(source)} AS {quote_identifier(name)}"
            for name, source in source_columns.items()
        ]
    )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write each table without the exact duplicates left by repeated loads, and return the duplicate groups."""
    target = resolve_target(spark, target)

    def deduplicate_entity(entity: Entity) -> DataFrame:
        df = read_input(spark, data_dir, entity.name)
        content_columns = [name for name in df.columns if name != entity.key]
        groups = deduplicate_by_content(
            df,
            entity.key,
            content_columns,
            last_id=f"max({entity.key})",
            copies="count(*)",
        )
        groups = materialize(groups)
        target.table("gold", f"{entity.name}_distinct").overwrite(
            groups.select(*df.columns)
        )
        duplicate_groups = groups.filter("copies > 1").selectExpr(
            f"{entity.key} AS kept_id", "last_id", "copies"
        )
        return with_entity_name(entity.name, duplicate_groups)

    return union_all(
        parallel_map(spark, deduplicate_entity, get_available_entities(spark, data_dir))
    )


def double_posted_transactions(
    spark: SparkSession, data_dir: str, max_days: int = 3
) -> DataFrame:
    """Find transactions within ``max_days`` of the previous one with the same customer, amount, type and payment method."""
    payments = (
        read_input(spark, data_dir, TRANSACTIONS.name)
        .filter(
            "customer_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount IS NOT NULL"
        )
        .withColumnsRenamed({"transaction_id": "id", "transaction_date": "day"})
    )
    duplicates = find_rows_within_gap(payments, PAYMENT_SERIES, max_days)
    return duplicates.selectExpr(
        "id AS transaction_id", "customer_id", "previous_id", "days_apart", "first_id"
    )
