"""IDF-weighted and Jaccard similarity, built on the exact cosine similarity join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from twinsift.functions.scores import SCORE_DECIMALS
from twinsift.operators.skew import lookup
from twinsift.operators.token_index import TokenIndex
from twinsift.scratch import materialize_with_count, materialize


def compute_document_frequencies(records: DataFrame) -> DataFrame:
    """Return the document frequency (``holders``) of each ``term`` that appears in at least two records."""
    record_terms = records.selectExpr("explode(array_distinct(terms)) AS term")
    return (
        record_terms.groupBy("term")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )


def with_idf_weights(records: DataFrame) -> DataFrame:
    """Weight each term by ln(record count / document frequency). Records with no positive weights are dropped."""
    record_count = records.count()
    doc_freqs, term_count = materialize_with_count(
        compute_document_frequencies(records)
    )
    occurrences = records.selectExpr("id", "explode(terms) AS term")
    weighted_df = (
        lookup(occurrences, doc_freqs, "term", "left", table_rows=term_count)
        .withColumn("weight", expr(f"ln({record_count} / coalesce(holders, 1))"))
        .filter("weight > 0")
        .groupBy("id")
        .agg(expr("sort_array(collect_list(struct(term, weight))) AS entries"))
    )
    return materialize(
        weighted_df.selectExpr(
            "id", "entries.term AS terms", "entries.weight AS weights"
        )
    )


def jaccard_pairs(term_sets: DataFrame, threshold: float) -> DataFrame:
    """Return all record pairs whose distinct ``terms`` have a Jaccard ``similarity`` of at least ``threshold``.

    Sets with Jaccard similarity J have a cosine of at least 2J / (1 + J). The intersection size is derived from the cosine.
    """
    index = TokenIndex(term_sets, aggregates=[expr("max(size(terms)) AS size")])
    min_cosine = 2 * threshold / (1 + threshold) - 1e-6
    pairs = index.pairs(min_cosine, carry=["size"], large_tiles=True).unionByName(
        index.own_pairs(["size"])
    )
    overlap_expr = "round(score * sqrt(double(left_size) * right_size))"
    jaccard_expr = f"round({overlap_expr} / (left_size + right_size - {overlap_expr}), {SCORE_DECIMALS})"
    scored_pairs = pairs.selectExpr(
        "left_id", "right_id", f"{jaccard_expr} AS similarity"
    )
    return index.copies.record_pairs(
        scored_pairs.filter(col("similarity") >= threshold)
    )
