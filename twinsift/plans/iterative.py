"""Iterative entity resolution: match and merge records until convergence."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, struct, when

from twinsift.entities import CUSTOMERS
from twinsift.functions.text import TOKEN_PATTERN, cast_columns_to_string, terms
from twinsift.operators.clustering import cluster_records
from twinsift.operators.refresh import find_candidate_records
from twinsift.operators.skew import lookup
from twinsift.operators.token_index import TokenIndex
from twinsift.scratch import materialize_with_count, materialize
from twinsift.sources.inputs import read_input


def merge_until_stable(
    spark: SparkSession, data_dir: str, threshold: float = CUSTOMERS.threshold
) -> DataFrame:
    """Merge matching customers, then match the merged records again, until no two records match.

    A merged record takes each field from the lowest-id member with a token in that field, so it can match
    records that none of its members did. Only merged records can produce new matches, so later iterations
    search only their candidates. ``last_round`` is the last iteration in which a customer's cluster grew.
    """
    customers = read_input(spark, data_dir, CUSTOMERS.name)
    fields = CUSTOMERS.content_columns(customers.columns)
    # Tag each value with its customer_id, so that min() over a cluster selects the lowest-id member's value.
    tagged_fields = [
        when(
            text.rlike(TOKEN_PATTERN), struct("customer_id", text.alias("text"))
        ).alias(name)
        for name, text in zip(fields, cast_columns_to_string(customers, fields))
    ]
    merge_exprs = [F.min(name).alias(name) for name in fields]
    record_terms = terms(concat_ws(",", *[f"{name}.text" for name in fields]))

    records = materialize(
        customers.select(expr("customer_id AS id"), *tagged_fields).withColumn(
            "terms", record_terms
        )
    )
    clusters = customers.selectExpr(
        "customer_id", "customer_id AS id", "0 AS last_round"
    )
    candidates = records.select("id", "terms")
    for iteration in count(1):
        duplicates = cluster_records(TokenIndex(candidates), threshold).filter(
            "id != cluster_id"
        )
        assignments = duplicates.selectExpr(
            "explode(array(id, cluster_id)) AS id", "cluster_id"
        ).distinct()
        assignments, assignment_count = materialize_with_count(assignments)
        if not assignment_count:
            break
        merged = (
            records.join(assignments, "id")
            .groupBy(expr("cluster_id AS id"))
            .agg(*merge_exprs)
        )
        merged, merged_count = materialize_with_count(
            merged.withColumn("terms", record_terms)
        )
        records = materialize(
            records.join(assignments, "id", "left_anti").unionByName(merged)
        )
        candidates = find_candidate_records(
            records.select("id", "terms"), merged, merged_count, threshold
        )
        joined = lookup(
            clusters, assignments, "id", "left", table_rows=assignment_count
        )
        last_round_sql = (
            f"if(cluster_id IS NULL, last_round, {iteration}) AS last_round"
        )
        clusters = materialize(
            joined.selectExpr(
                "customer_id", "coalesce(cluster_id, id) AS id", last_round_sql
            )
        )
    return clusters.withColumnRenamed("id", "cluster_id")
