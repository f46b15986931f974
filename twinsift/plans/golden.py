"""Merge each cluster of duplicates, and the child rows of its members, into one golden record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, explode, expr, lower

from twinsift.entities import (
    ADDRESSES,
    CONTACTS,
    CUSTOMER_DOMAIN,
    CUSTOMERS,
    IDENTIFIERS,
    LOCATIONS,
    PREFERENCES,
    PROVIDERS,
    TRANSACTIONS,
    Entity,
)
from twinsift.functions.text import split_comma_list
from twinsift.operators.frames import with_entity_name, union_all
from twinsift.operators.skew import lookup
from twinsift.parallel import parallel_map
from twinsift.plans.records import read_clustered
from twinsift.scratch import materialize_with_count, materialize
from twinsift.sources.inputs import read_input
from twinsift.sources.schemas import column_names
from twinsift.sources.target import Target, resolve_target


def _recency_sort_key(entity: Entity) -> str:
    """Return a SQL sort key that orders members by last update (newest first, nulls last), then by key."""
    return f"struct(last_updated_date IS NULL, -unix_date(last_updated_date), {entity.key})"


def _join_to_clusters(clusters: DataFrame, *aggregates: DataFrame) -> DataFrame:
    for aggregate in aggregates:
        clusters = clusters.join(aggregate, "cluster_id", "left")
    return clusters


def golden_customers(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write one golden record per customer cluster.

    Each field takes the latest non-blank value among the members; ``created_date`` takes the earliest.
    """
    target = resolve_target(spark, target)
    clustered = read_clustered(spark, data_dir, CUSTOMERS).select(
        "customer_id", "cluster_id"
    )
    clusters = target.table("gold", "golden_customer_ids").store(clustered)

    def merge_field(name: str) -> Column:
        if agg_func := {"created_date": F.min, "last_updated_date": F.max}.get(name):
            return agg_func(name)
        return expr(
            f"min_by({name}, {_recency_sort_key(CUSTOMERS)}) FILTER (WHERE trim(string({name})) != '')"
        )

    fields = [
        merge_field(name).alias(name) for name in column_names(CUSTOMERS.name)[1:]
    ]
    golden = (
        read_input(spark, data_dir, CUSTOMERS.name)
        .join(clusters, "customer_id")
        .groupBy("cluster_id")
        .agg(*fields, count("*").alias("member_count"))
    )
    return target.table("gold", "golden_customers").store(golden)


def provider_directory(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write one entry per provider cluster, with its members' languages and location and identifier counts."""
    members = materialize(
        read_clustered(spark, data_dir, PROVIDERS).select(
            "provider_id",
            "cluster_id",
            "full_name",
            "npi_number",
            "languages_spoken",
            "last_updated_date",
        )
    )
    clusters = members.select("provider_id", "cluster_id")
    entries = members.groupBy("cluster_id").agg(
        count("*").alias("member_count"),
        *[
            expr(f"min_by({name}, {_recency_sort_key(PROVIDERS)}) AS {name}")
            for name in ("full_name", "npi_number")
        ],
    )
    languages = (
        members.select(
            "cluster_id",
            explode(split_comma_list(lower("languages_spoken"))).alias("language"),
        )
        .filter("language != ''")
        .groupBy("cluster_id")
        .agg(expr("array_join(sort_array(collect_set(language)), ',') AS languages"))
    )
    location_counts = (
        read_input(spark, data_dir, LOCATIONS.name)
        .groupBy("provider_id")
        .count()
        .join(clusters, "provider_id")
        .groupBy("cluster_id")
        .agg(F.sum("count").alias("location_count"))
    )
    identifiers = read_input(spark, data_dir, IDENTIFIERS.name).select(
        "provider_id", "identifier_type", "identifier_value"
    )
    identifier_counts = (
        lookup(identifiers.dropna().distinct(), clusters, "provider_id")
        .groupBy("cluster_id")
        .agg(
            count_distinct("identifier_type", "identifier_value").alias(
                "identifier_count"
            )
        )
    )
    directory = _join_to_clusters(
        entries, languages, location_counts, identifier_counts
    )
    directory = directory.fillna(
        {"languages": "", "location_count": 0, "identifier_count": 0}
    )
    return (
        resolve_target(spark, target)
        .table("gold", "provider_directory")
        .store(directory)
    )


def rekey_child_tables(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Keep one customer per cluster and remap child foreign keys to it. Returns the remapped rows."""
    target = resolve_target(spark, target)
    duplicates = read_clustered(spark, data_dir, CUSTOMERS).filter(
        "customer_id != cluster_id"
    )
    duplicates, duplicate_count = materialize_with_count(
        duplicates.select("customer_id", "cluster_id")
    )

    def rekey(entity: Entity) -> DataFrame | None:
        records = read_input(spark, data_dir, entity.name)
        joined = lookup(
            records, duplicates, "customer_id", "left", table_rows=duplicate_count
        )
        gold = target.table("gold", f"{entity.name}_rekeyed")
        if not entity.parent:
            gold.overwrite(joined.filter("cluster_id IS NULL").select(*records.columns))
            return None
        gold.overwrite(
            joined.withColumn(
                "customer_id", coalesce("cluster_id", "customer_id")
            ).select(*records.columns)
        )
        remapped = joined.filter("cluster_id IS NOT NULL").select(
            entity.key, "customer_id", "cluster_id"
        )
        return with_entity_name(
            entity.name,
            remapped.toDF("record_id", "old_customer_id", "new_customer_id"),
        )

    return union_all(
        remapped
        for remapped in parallel_map(spark, rekey, CUSTOMER_DOMAIN)
        if remapped is not None
    )


def merged_preferences(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write one preference per cluster and type. An opt-out on any of the duplicates takes precedence."""
    clusters = read_clustered(spark, data_dir, CUSTOMERS).select(
        "customer_id", "cluster_id"
    )
    preferences = (
        read_input(spark, data_dir, PREFERENCES.name)
        .filter("preference_type IS NOT NULL")
        .selectExpr(
            "customer_id",
            "preference_type",
            "opted_in",
            "opted_in AS ever_in",
            "if(preference_value IS NULL, NULL, struct(preference_id, preference_value)) AS latest",
            "1L AS source_rows",
        )
    )

    def merge_by(df: DataFrame, key: str) -> DataFrame:
        agg_funcs = {
            "opted_in": F.min,
            "ever_in": F.max,
            "latest": F.max,
            "source_rows": F.sum,
        }
        return df.groupBy(key, "preference_type").agg(
            *[func(name).alias(name) for name, func in agg_funcs.items()]
        )

    # Pre-aggregate per customer to avoid join skew: a hot key contributes only one row per type.
    merged = merge_by(
        merge_by(preferences, "customer_id").join(clusters, "customer_id"), "cluster_id"
    ).selectExpr(
        "cluster_id",
        "preference_type",
        "opted_in",
        "latest.preference_value",
        "source_rows",
        "NOT opted_in <=> ever_in AS has_conflict",
    )
    return (
        resolve_target(spark, target).table("gold", "merged_preferences").store(merged)
    )


def unified_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main address, contact count and transaction totals for each customer cluster.

    Child rows are pre-aggregated per customer before the join to clusters, to avoid skew from hot keys.
    """
    clusters = materialize(
        read_clustered(spark, data_dir, CUSTOMERS).select("customer_id", "cluster_id")
    )
    addresses = (
        read_input(spark, data_dir, ADDRESSES.name)
        .groupBy("customer_id")
        .agg(
            expr("max(if(is_primary, address_id, NULL)) AS primary_id"),
            expr("max(address_id) AS any_id"),
        )
    )
    cents_sql = "round(if(abs(transaction_amount) < double('inf'), double(transaction_amount) * 100, 0))"
    transaction_stats = (
        read_input(spark, data_dir, TRANSACTIONS.name)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS payments"),
            expr(f"try_sum(try_cast({cents_sql} AS decimal(28))) AS cents"),
            expr(f"max(abs({cents_sql})) AS largest"),
            expr("max(transaction_date) AS latest"),
        )
    )
    totals = (
        clusters.join(addresses, "customer_id", "left")
        .join(transaction_stats, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            expr("count(*) AS member_count"),
            expr("coalesce(max(primary_id), max(any_id)) AS main_address_id"),
            expr("coalesce(sum(payments), 0) AS transaction_count"),
            # Cast after the join, so a 64-bit overflow fails for known customers but not for orphaned transactions.
            expr(
                "bigint(coalesce(sum(if(bigint(largest) > 0, cents, 0)), 0)) AS total_cents"
            ),
            expr("max(latest) AS last_transaction_date"),
        )
    )
    contacts = read_input(spark, data_dir, CONTACTS.name).selectExpr(
        "customer_id", "lower(contact_value) AS value"
    )
    contact_counts = (
        lookup(contacts.dropna().distinct(), clusters, "customer_id")
        .groupBy("cluster_id")
        .agg(count_distinct("value").alias("contact_count"))
    )
    view = _join_to_clusters(totals, contact_counts).fillna(0, "contact_count")
    return view.select(*totals.columns[:3], "contact_count", *totals.columns[3:])
