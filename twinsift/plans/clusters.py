"""Jobs that cluster duplicate records and report on cluster quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from twinsift.entities import CONTACTS, CUSTOMERS, PROVIDERS, REPORT_THRESHOLDS
from twinsift.functions.scores import token_score, token_vector
from twinsift.functions.text import digits
from twinsift.operators.clustering import (
    cluster_by_links,
    cluster_statistics,
    with_cluster_sizes,
)
from twinsift.operators.frames import normalize_pair_order
from twinsift.operators.match_graph import cluster_around_centers, hops_to_smallest
from twinsift.operators.matches import match_counts
from twinsift.operators.overlap import without_placeholders
from twinsift.operators.skew import lookup
from twinsift.operators.token_index import TokenIndex
from twinsift.operators.verdicts import cluster_with_verdicts
from twinsift.plans.records import REVIEWS_TABLE, read_clustered, read_tokenized
from twinsift.scratch import materialize_with_count
from twinsift.sources.inputs import read_input
from twinsift.sources.target import Target, resolve_target

# Space, non-breaking space, tab and line breaks, which are common in pasted email addresses.
WHITESPACE_PATTERN = r"[ \xA0\t\n\r]"
PHONE_DIGITS = 10


def customer_clusters(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Assign each customer to a duplicate cluster using the connected components of the full match graph."""
    clusters = with_cluster_sizes(
        read_clustered(spark, data_dir, CUSTOMERS).select("customer_id", "cluster_id")
    )
    mapping = clusters.withColumn("is_survivor", expr("customer_id = cluster_id"))
    return (
        resolve_target(spark, target).table("gold", "customer_clusters").store(mapping)
    )


def center_clusters(
    spark: SparkSession, data_dir: str, threshold: float = PROVIDERS.threshold
) -> DataFrame:
    """Cluster providers without transitive chaining: each one is a center or directly matches its assigned center."""
    centers = cluster_around_centers(
        TokenIndex(read_tokenized(spark, data_dir, PROVIDERS)), threshold
    )
    return centers.withColumnRenamed("id", PROVIDERS.key)


def cluster_cohesion(
    spark: SparkSession, data_dir: str, threshold: float = PROVIDERS.threshold
) -> DataFrame:
    """Report each provider's link count, and its hops and similarity to the survivor, to detect over-merged clusters."""
    index = TokenIndex(read_tokenized(spark, data_dir, PROVIDERS))
    groups = (
        match_counts(index, threshold)
        .withColumnRenamed("group_id", "id")
        .join(hops_to_smallest(index, threshold), "id", "left")
        .join(index.copies.groups.select("id", "terms"), "id")
        .withColumn("cluster_id", coalesce("component", "id"))
    )
    survivors = index.copies.groups.selectExpr(
        "id AS cluster_id", "terms AS survivor_terms"
    )
    group_metrics = lookup(
        groups, survivors, "cluster_id", rows_per_key=index.copies.count
    ).select(
        expr("id AS group_id"),
        "cluster_id",
        "match_count",
        "hops",
        token_score(token_vector("terms"), token_vector("survivor_terms")).alias(
            "survivor_score"
        ),
    )
    return (
        index.copies.members(group_metrics)
        .filter("cluster_id IS NOT NULL")
        .selectExpr(
            "id AS provider_id",
            "cluster_id",
            "match_count AS link_count",
            "if(id = cluster_id, 0, greatest(hops, 1)) AS hops",
            "survivor_score",
        )
    )


def cluster_threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = REPORT_THRESHOLDS
) -> DataFrame:
    """Compute provider cluster statistics at each similarity threshold."""
    return cluster_statistics(
        TokenIndex(read_tokenized(spark, data_dir, PROVIDERS)), thresholds
    )


def contact_key(column_name: str) -> Column:
    """Normalize a contact to a lowercase email without whitespace or a phone number's last ten digits, else null."""
    email = regexp_replace(lower(column_name), WHITESPACE_PATTERN, "")
    phone = nullif(
        regexp_extract(digits(column_name), f"[0-9]{{{PHONE_DIGITS}}}$", 0), lit("")
    )
    return when(col(column_name).contains("@"), email).otherwise(phone)


def contact_identity_clusters(
    spark: SparkSession, data_dir: str, max_frequency: int = 20
) -> DataFrame:
    """Cluster customers by shared email or phone. Values shared by over ``max_frequency`` customers are ignored as placeholders."""
    customers = read_input(spark, data_dir, CUSTOMERS.name)
    ids = customers.selectExpr("customer_id AS id")
    raw_contacts = customers.selectExpr(
        "customer_id AS id", "explode(array(email, phone)) AS value"
    ).union(
        read_input(spark, data_dir, CONTACTS.name).select(
            "customer_id", "contact_value"
        )
    )
    contacts, contact_count = materialize_with_count(
        raw_contacts.withColumn("value", contact_key("value")).distinct()
    )
    valid_contacts = lookup(
        contacts.dropna(), ids, "id", "left_semi", rows_per_key=contact_count
    )
    star_edges = without_placeholders(valid_contacts, max_frequency).selectExpr(
        "ids[0] AS left_id", "explode(ids) AS right_id"
    )
    return with_cluster_sizes(cluster_by_links(ids, star_edges)).withColumnRenamed(
        "id", CUSTOMERS.key
    )


def review_constrained_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by score, using each pair's latest review verdict as a must-link or cannot-link constraint."""
    labeled_pairs = read_input(spark, data_dir, REVIEWS_TABLE).filter(
        "is_match IS NOT NULL AND left_id != right_id"
    )
    latest_verdict = max_by("is_match", "review_id").alias("is_match")
    verdicts = (
        normalize_pair_order(labeled_pairs)
        .groupBy("left_id", "right_id")
        .agg(latest_verdict)
    )
    index = TokenIndex(read_tokenized(spark, data_dir, CUSTOMERS))
    return cluster_with_verdicts(
        index, CUSTOMERS.threshold, verdicts
    ).withColumnRenamed("id", CUSTOMERS.key)
