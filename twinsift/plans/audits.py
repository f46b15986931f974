"""Audit reports on duplicate rates, field-level differences, and records lost to deduplication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    get,
    lit,
    sort_array,
    transform,
    trunc,
    when,
    xxhash64,
)

from twinsift.entities import CUSTOMERS, DEFAULT_NUM_RESULTS, PROVIDERS
from twinsift.functions.text import cast_columns_to_string, tokens
from twinsift.kernels.keep import (
    FIELD_AGREEMENT_SCHEMA,
    make_bidirectional,
    count_field_agreements,
    keep_first_by,
)
from twinsift.operators.clustering import group_components
from twinsift.operators.frames import create_parameter_grid, ensure_min_parallelism
from twinsift.operators.matches import match_counts
from twinsift.operators.token_index import TokenIndex, tokenize_records
from twinsift.plans.records import read_tokenized
from twinsift.sources.inputs import read_input

NULL_DAY_SENTINEL = 2**31


def lost_records_audit(
    spark: SparkSession, data_dir: str, num_results: int = DEFAULT_NUM_RESULTS
) -> DataFrame:
    """Return the customer clusters that lose some or all of their records under the standard gold rule.

    A customer is dropped from gold when matches fill their entire search result list.
    """
    index = TokenIndex(read_tokenized(spark, data_dir, CUSTOMERS))
    return (
        match_counts(index, CUSTOMERS.threshold)
        .join(group_components(index, CUSTOMERS.threshold), "group_id", "left")
        .withColumn("vanishes", expr(f"match_count >= {num_results - 1}"))
        .groupBy(expr("coalesce(component, group_id) AS cluster_id"))
        .agg(
            expr("sum(member_count) AS member_count"),
            expr("sum(if(vanishes, member_count, 0)) AS vanished_count"),
            expr("bool_and(vanishes) AS is_lost"),
            expr("min(if(vanishes, NULL, group_id)) AS first_kept_id"),
        )
        .filter("vanished_count > 0")
    )


def field_disagreement(
    spark: SparkSession, data_dir: str, threshold: float = 0.90
) -> DataFrame:
    """Summarize per-column agreement between matching providers to identify unreliable fields.

    Counts are aggregated within each task, so the pairs are never materialized.
    """
    providers = ensure_min_parallelism(read_input(spark, data_dir, PROVIDERS.name))
    columns = PROVIDERS.content_columns(providers.columns)

    def hash_columns(name: str, normalize: Callable[[Column], Column]) -> Column:
        texts = array(*cast_columns_to_string(providers, columns))
        return transform(
            texts,
            lambda text: when(text.isNull(), 0).otherwise(xxhash64(normalize(text))),
        ).alias(name)

    normalizers = {
        "text_hashes": lambda text: text,
        "token_hashes": lambda text: sort_array(tokens(text)),
    }
    index = TokenIndex(
        tokenize_records(
            providers, PROVIDERS, *map(hash_columns, normalizers, normalizers.values())
        ),
        apart=list(normalizers),
    )
    inter_group_counts = index.join(threshold).pairs(
        count_field_agreements, ["copies", *normalizers], FIELD_AGREEMENT_SCHEMA
    )
    intra_group_counts = (
        index.copies.groups.filter("has_terms AND copies > 1")
        .selectExpr(
            "copies * (copies - 1) DIV 2 AS pairs",
            "posexplode(text_hashes) AS (field, hash)",
        )
        .selectExpr("field", "pairs", "if(hash = 0, pairs, 0) AS both_null")
        .selectExpr(
            "*", "both_null AS any_null", "pairs AS same_text", "pairs AS same_tokens"
        )
    )
    counts = (
        intra_group_counts.union(inter_group_counts.select(*intra_group_counts.columns))
        .groupBy(get(lit(columns), col("field").cast("int")).alias("column_name"))
        .agg(
            expr("sum(both_null) AS both_null"),
            expr("sum(any_null - both_null) AS one_null"),
            expr("sum(same_text - both_null) AS identical"),
            expr("sum(same_tokens - same_text) AS cosmetic"),
            expr("sum(pairs - same_tokens - any_null + both_null) AS different"),
        )
    )
    return (
        create_parameter_grid(spark, "column_name", columns)
        .join(counts, "column_name", "left")
        .fillna(0)
    )


def duplicate_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new customers that duplicate an existing one, by creation month. Null dates sort last."""
    day = expr(f"coalesce(unix_date(created_date), {NULL_DAY_SENTINEL}) AS day")
    oldest_record_aggs = [
        "min(day) AS day",
        "min_by(id, struct(day, id)) AS oldest",
        "min(created_date) AS created_date",
    ]
    customers = read_tokenized(spark, data_dir, CUSTOMERS, "created_date", day)
    index = TokenIndex(customers, aggregates=list(map(expr, oldest_record_aggs)))
    oldest_matches = index.pairs(
        CUSTOMERS.threshold,
        make_bidirectional(keep_first_by("day", "oldest")),
        ["day", "oldest"],
    )
    ids_with_older_match = oldest_matches.filter(
        "(right_day, right_oldest) < (left_day, left_oldest)"
    ).selectExpr("left_id AS id")
    originals = index.copies.groups.filter("has_terms").join(
        ids_with_older_match.distinct(), "id", "left_anti"
    )

    # Count every record with tokens as a duplicate, then subtract the oldest member of each group with no older match.
    base_counts = index.copies.records.selectExpr(
        "created_date", "1 AS records", "int(has_terms) AS repeats"
    )
    adjustments = originals.selectExpr("created_date", "0 AS records", "-1 AS repeats")
    monthly_counts = (
        base_counts.union(adjustments)
        .groupBy(trunc("created_date", "month").alias("created_month"))
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("repeats").alias("repeat_count"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    return monthly_counts.withColumns(
        {
            "percent_repeats": expr("100 * repeat_count / record_count"),
            "running_repeats": F.sum("repeat_count").over(
                Window.orderBy(asc_nulls_last("created_month"))
            ),
        }
    )
