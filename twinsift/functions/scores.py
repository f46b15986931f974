"""Column expressions for pairwise record similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    expr,
    lit,
    named_struct,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

# Scores are rounded before any comparison, so that identical records score exactly 1.
SCORE_DECIMALS = 9


def squared_norm(sorted_terms: Column | str) -> Column:
    """Compute the sum of squared term frequencies in one pass over a sorted array."""

    def accumulate(acc: Column, term: Column) -> Column:
        run_length = when(acc["term"] == term, acc["run"] + 1).otherwise(1)
        return struct(
            term.alias("term"),
            run_length.alias("run"),
            (acc["total"] + 2 * run_length - 1).alias("total"),
        )

    initial_value = expr("named_struct('term', bigint(null), 'run', 0L, 'total', 0L)")
    return aggregate(sorted_terms, initial_value, accumulate, lambda acc: acc["total"])


def token_vector(sorted_terms: Column | str) -> Column:
    """Build a struct of terms and their squared norm, so the norm is computed once per record instead of per pair."""
    return named_struct(
        lit("terms"), sorted_terms, lit("squares"), squared_norm(sorted_terms)
    )


def token_score(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two ``token_vector`` columns, or 0 if either has no tokens."""
    squared_norm_of_sum = squared_norm(
        sort_array(concat(left["terms"], right["terms"]))
    )
    dot = (squared_norm_of_sum - left["squares"] - right["squares"]) / 2
    cosine = try_divide(dot, sqrt(left["squares"].cast("double") * right["squares"]))
    return coalesce(F.round(cosine, SCORE_DECIMALS), lit(0.0))


def dot_product(left: str, right: str, dimensions: int) -> Column:
    """Compute the double-precision dot product of two short array columns. The sum is unrolled to allow codegen."""
    return expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(dimensions))
    )


def highest_threshold_met(score: str, thresholds: Sequence[float]) -> Column:
    """Return the highest threshold that the score column meets, or null if it meets none."""
    when_clauses = " ".join(
        f"WHEN {score} >= {cutoff}D THEN {cutoff}D"
        for cutoff in sorted(thresholds, reverse=True)
    )
    return expr(f"CASE {when_clauses} END")
