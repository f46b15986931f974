"""Gold-layer deduplication rules that write each record at most once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from twinsift.entities import ADDRESSES, CUSTOMERS, Entity
from twinsift.functions.text import quote_identifier
from twinsift.operators.clustering import find_non_survivor_records
from twinsift.operators.frames import with_entity_name, union_all
from twinsift.operators.matches import earliest_matches, match_counts
from twinsift.operators.token_index import TokenIndex, tokenize_records
from twinsift.parallel import parallel_map, run_concurrently
from twinsift.plans.records import get_available_entities
from twinsift.scratch import materialize
from twinsift.sources.inputs import read_input
from twinsift.sources.target import Target, resolve_target


def dedupe_strict(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Keep only customers with no matches. Both sides of every match are written to a separate table for review."""
    target = resolve_target(spark, target)
    customers = read_input(spark, data_dir, CUSTOMERS.name)
    index = TokenIndex(tokenize_records(customers, CUSTOMERS))
    matched = index.copies.members(match_counts(index, CUSTOMERS.threshold)).filter(
        "match_count > 0"
    )
    matched_ids = materialize(matched.selectExpr("id AS customer_id"))
    unmatched, _ = run_concurrently(
        spark,
        lambda: target.table("gold", "unmatched_customers").store(
            customers.join(matched_ids, "customer_id", "left_anti")
        ),
        lambda: target.table("gold", "held_back_customers").store(
            customers.join(matched_ids, "customer_id", "left_semi")
        ),
    )
    return unmatched


def address_dedupe_within_customer(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Deduplicate addresses within each customer and report which earlier address each duplicate matches."""
    addresses = read_input(spark, data_dir, ADDRESSES.name)
    tokenized = tokenize_records(
        addresses.filter("customer_id IS NOT NULL"), ADDRESSES, "customer_id"
    )
    duplicates = materialize(
        earliest_matches(
            TokenIndex(tokenized, scope=["customer_id"]), ADDRESSES.threshold
        )
        .filter("duplicate_of IS NOT NULL")
        .selectExpr("id AS address_id", "duplicate_of", "score AS search_score")
    )
    deduplicated = addresses.join(duplicates, "address_id", "left_anti")
    resolve_target(spark, target).table("gold", "first_addresses").overwrite(
        deduplicated
    )
    return addresses.select("address_id", "customer_id").join(
        duplicates, "address_id", "left"
    )


def select_survivors(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the record with the smallest key in each cluster, along with its ``group_size``.

    Child records are only matched within the same parent; those with a null parent key remain singletons.
    """
    if entity.owner:
        parent_key = col(quote_identifier(entity.owner))
        index = TokenIndex(
            tokenize_records(
                records.filter(parent_key.isNotNull()),
                entity,
                parent_key.alias("owner"),
            ),
            scope=["owner"],
        )
    else:
        index = TokenIndex(tokenize_records(records, entity))
    non_survivors = materialize(find_non_survivor_records(index, entity.threshold))
    group_sizes = non_survivors.groupBy(col("cluster_id").alias(entity.key)).agg(
        expr("count(*) + 1 AS group_size")
    )
    survivors = records.join(
        non_survivors.select(col("id").alias(entity.key)), entity.key, "left_anti"
    )
    survivors_with_size = survivors.join(group_sizes, entity.key, "left").fillna(
        1, "group_size"
    )
    return survivors_with_size.select(
        *map(quote_identifier, records.columns), "group_size"
    )


def dedupe_survivors(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    entities: Sequence[Entity] = (),
) -> DataFrame:
    """Write gold tables with exactly one survivor per duplicate cluster, and return the survivor IDs and group sizes.

    ``entities`` defaults to all built-in entities found in the data directory.
    """
    target = resolve_target(spark, target)

    def write_survivors(entity: Entity) -> DataFrame:
        survivors = select_survivors(read_input(spark, data_dir, entity.name), entity)
        target.table("gold", f"{entity.name}_survivors").overwrite(
            survivors.drop("group_size")
        )
        return with_entity_name(
            entity.name,
            survivors.selectExpr(
                f"{quote_identifier(entity.key)} AS record_id", "group_size"
            ),
        )

    return union_all(
        parallel_map(
            spark, write_survivors, entities or get_available_entities(spark, data_dir)
        )
    )
