"""Select pairs for data steward review, and evaluate scores and blocking keys against the review labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    row_number,
)

from twinsift.entities import CUSTOMERS, PROVIDERS, REPORT_THRESHOLDS
from twinsift.functions.scores import token_score, token_vector
from twinsift.functions.text import cast_columns_to_string, normalize_alphanumeric
from twinsift.operators.frames import create_parameter_grid, normalize_pair_order
from twinsift.operators.matches import best_earlier_matches
from twinsift.operators.sampling import sample_record_pairs
from twinsift.operators.token_index import TokenIndex
from twinsift.plans.records import REVIEWS_TABLE, read_tokenized, read_valid_reviews
from twinsift.scratch import materialize_with_count
from twinsift.sources.inputs import read_input

SCORE_BANDS = (0.85, 0.90, 0.95, 0.99)
BLOCKING_COLUMNS = ("first_name", "last_name", "date_of_birth", "email", "phone")


def review_queue(
    spark: SparkSession, data_dir: str, min_score: float = 0.85, length: int = 50
) -> DataFrame:
    """Pair each customer with its best earlier match and return the top unlabelled pairs below the threshold."""
    index = TokenIndex(read_tokenized(spark, data_dir, CUSTOMERS))
    labelled = normalize_pair_order(
        read_input(spark, data_dir, REVIEWS_TABLE).filter("is_match IS NOT NULL")
    )
    # An exact duplicate scores 1 against its group's first member, so only first members can be in the queue.
    best_earlier = best_earlier_matches(index, min_score).toDF(
        "right_id", "left_id", "search_score"
    )
    sort_order = [desc("search_score"), "left_id", "right_id"]
    queue = (
        best_earlier.filter(col("search_score") < CUSTOMERS.threshold)
        .join(labelled, ["left_id", "right_id"], "left_anti")
        .orderBy(*sort_order)
        .limit(length)
    )
    position = row_number().over(Window.orderBy(*sort_order)).alias("queue_position")
    return queue.select(position, "left_id", "right_id", "search_score")


def review_sample(
    spark: SparkSession,
    data_dir: str,
    bands: Sequence[float] = SCORE_BANDS,
    size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Sample provider pairs uniformly within each score band, so reviewers can tune the threshold."""
    index = TokenIndex(read_tokenized(spark, data_dir, PROVIDERS))
    return sample_record_pairs(index, bands, size, seed).withColumnRenamed(
        "score", "search_score"
    )


def _count_reviews_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid reviews by token ``score`` into ``review_count`` and ``match_count``."""
    customers = read_tokenized(spark, data_dir, CUSTOMERS).select(
        "id", token_vector("terms").alias("tokens")
    )
    reviews = read_valid_reviews(spark, data_dir, customers)
    return reviews.groupBy(
        token_score(reviews.left_tokens, reviews.right_tokens).alias("score")
    ).agg(count("*").alias("review_count"), count_if("is_match").alias("match_count"))


def threshold_quality(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = REPORT_THRESHOLDS
) -> DataFrame:
    """Compute each threshold's precision and recall against the labels, and recommend the one with the best F1."""
    confusion_counts = (
        _count_reviews_by_score(spark, data_dir)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("threshold")
        .agg(
            expr("sum(if(score >= threshold, match_count, 0)) AS true_positives"),
            expr(
                "sum(if(score >= threshold, review_count - match_count, 0)) AS false_positives"
            ),
            expr("sum(if(score < threshold, match_count, 0)) AS false_negatives"),
            expr(
                "sum(if(score < threshold, review_count - match_count, 0)) AS true_negatives"
            ),
        )
    )
    return (
        create_parameter_grid(spark, "threshold", thresholds)
        .join(confusion_counts, "threshold", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS match_precision",
            "try_divide(true_positives, true_positives + false_negatives) AS match_recall",
            "try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives) AS f1",
        )
        .withColumn(
            "is_recommended",
            expr("row_number() OVER (ORDER BY f1 DESC NULLS LAST, threshold DESC) = 1"),
        )
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match probability for each one-percent score bin using isotonic regression."""
    score_bins, bin_count = materialize_with_count(
        _count_reviews_by_score(spark, data_dir)
        .groupBy(
            expr("int(floor(cast(score AS decimal(10, 9)) * 100)) AS score_percent")
        )
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("match_count").alias("match_count"),
        )
    )
    if not bin_count:
        return score_bins.withColumn("match_probability", lit(0.0))
    training_data = score_bins.selectExpr(
        "*", "double(score_percent) AS features", "match_count / review_count AS label"
    )
    model = IsotonicRegression(
        weightCol="review_count", predictionCol="match_probability"
    ).fit(training_data)
    return model.transform(training_data).drop("features", "label")


def blocking_key_quality(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = BLOCKING_COLUMNS
) -> DataFrame:
    """Report the candidate pair count and the recall of confirmed matches for each blocking column."""
    customers = read_input(spark, data_dir, CUSTOMERS.name)
    blocking_keys = map_from_arrays(
        lit(list(columns)),
        array(*map(normalize_alphanumeric, cast_columns_to_string(customers, columns))),
    )
    customer_keys = customers.select(
        expr("customer_id AS id"), blocking_keys.alias("keys")
    )
    block_stats = (
        customer_keys.selectExpr("explode(keys) AS (key_column, key)")
        .dropna()
        .groupBy("key_column", "key")
        .count()
        .groupBy("key_column")
        .agg(
            expr("count(*) AS block_count"),
            expr("max(count) AS largest_block"),
            expr("sum(count * (count - 1) DIV 2) AS pair_count"),
        )
    )
    recall_stats = (
        read_valid_reviews(spark, data_dir, customer_keys)
        .filter("is_match")
        .selectExpr(
            "explode(map_zip_with(left_keys, right_keys, (name, a, b) -> a = b)) AS (key_column, is_shared)"
        )
        .groupBy("key_column")
        .agg(
            expr("count_if(is_shared) AS matches_kept"),
            expr("count_if(is_shared) / count(*) AS match_recall"),
        )
    )
    report = (
        create_parameter_grid(spark, "key_column", columns)
        .join(block_stats, "key_column", "left")
        .join(recall_stats, "key_column", "left")
    )
    return report.fillna(
        0, ["block_count", "largest_block", "pair_count", "matches_kept"]
    )
