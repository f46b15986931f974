"""Group distinct customers who share a primary address into households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit

from twinsift.entities import ADDRESSES, CUSTOMERS
from twinsift.functions.text import normalize_alphanumeric
from twinsift.operators.components import connected_components
from twinsift.operators.skew import lookup
from twinsift.plans.records import read_clustered
from twinsift.scratch import materialize_with_count, materialize
from twinsift.sources.inputs import read_input
from twinsift.sources.target import Target, resolve_target


def get_primary_address_keys(addresses: DataFrame) -> DataFrame:
    """Return each customer's distinct ``home`` keys: the normalized lines and postal code of a primary address.

    An address is dropped if its first line or its postal code has no alphanumeric characters.
    """
    street = normalize_alphanumeric("address_line_1")
    postal_code = normalize_alphanumeric("postal_code")
    address_key = concat(
        street,
        coalesce(normalize_alphanumeric("address_line_2"), lit("")),
        lit(" "),
        postal_code,
    )
    return (
        addresses.filter("is_primary")
        .select("customer_id", address_key.alias("home"))
        .dropna()
        .distinct()
    )


def customer_households(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Map every customer to their person (``cluster_id``) and household, with the household's size.

    People who share an address, directly or transitively, form one household. Each is linked only to
    the lowest ``cluster_id`` at that address, so the edge count is linear in the number of residents.
    """
    clusters, record_count = materialize_with_count(
        read_clustered(spark, data_dir, CUSTOMERS).select("customer_id", "cluster_id")
    )
    address_keys, address_count = materialize_with_count(
        get_primary_address_keys(read_input(spark, data_dir, ADDRESSES.name))
    )
    cluster_addresses = materialize(
        lookup(address_keys, clusters, "customer_id", rows_per_key=address_count)
        .drop("customer_id")
        .distinct()
    )
    min_cluster_ids = cluster_addresses.groupBy("home").agg(
        F.min("cluster_id").alias("left_id")
    )
    edges = lookup(
        cluster_addresses, min_cluster_ids, "home", rows_per_key=address_count
    ).selectExpr("left_id", "cluster_id AS right_id")
    components = connected_components(edges.filter("left_id != right_id")).toDF(
        "cluster_id", "household_id"
    )
    mapping = materialize(
        lookup(
            clusters, components, "cluster_id", "left", rows_per_key=record_count
        ).selectExpr(
            "customer_id",
            "cluster_id",
            "coalesce(household_id, cluster_id) AS household_id",
        )
    )
    sizes = mapping.groupBy("household_id").agg(
        expr("count_if(customer_id = cluster_id) AS person_count"),
        expr("count(*) AS record_count"),
    )
    mapping_with_sizes = lookup(
        mapping, sizes, "household_id", rows_per_key=record_count
    )
    households = mapping_with_sizes.select(
        *mapping.columns, "person_count", "record_count"
    )
    return (
        resolve_target(spark, target)
        .table("gold", "customer_households")
        .store(households)
    )
