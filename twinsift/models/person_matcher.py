"""A matcher for customer records, trained on labelled pairs.

Records are converted to *profiles* of cleaned values, each with a *rarity* weight, so that placeholders
such as "Unknown" or 000-000-0000 carry almost no weight. A logistic regression then scores the field-level
comparisons of two profiles. All features are symmetric, so a pair gets the same probability in either order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    median,
    right,
    struct,
)

from twinsift.functions.text import (
    cast_columns_to_string,
    digits,
    normalize_alphanumeric,
)
from twinsift.operators.frames import create_parameter_grid
from twinsift.operators.skew import lookup
from twinsift.scratch import materialize_with_count, materialize
from twinsift.sources.tables import Table

IDENTIFYING_FIELDS = ("first_name", "last_name", "date_of_birth", "email", "phone")
DESCRIPTIVE_FIELDS = ("middle_name", "gender", "status")
# A value gets full weight up to this multiple of its field's median frequency, and decreasing weight above it.
RARITY_SATURATION = 4
# Values within this edit distance are treated as misspellings of each other.
MAX_TYPO_EDITS = 2
# L2 penalty on the feature weights.
REGULARIZATION_STRENGTH = 0.01


def _get_rarity_field(field: str) -> str:
    return "name" if field.endswith("_name") else field


def _build_feature_definitions() -> dict[str, tuple[str, str]]:
    """Map each feature name to a SQL condition on ``left_profile`` and ``right_profile`` and its value when true."""

    def fuzzy_match_expr(left_field: str, right_field: str) -> str:
        return f"levenshtein(left_profile.{left_field}, right_profile.{right_field}, {MAX_TYPO_EDITS}) >= 0"

    def value_expr(name: str) -> str:
        rarity_col = f"{_get_rarity_field(name)}_rarity"
        return (
            f"least(left_profile.{rarity_col}, right_profile.{rarity_col})"
            if name in IDENTIFYING_FIELDS
            else "1D"
        )

    features = {}
    for name in IDENTIFYING_FIELDS + DESCRIPTIVE_FIELDS:
        features[f"{name}_equal"] = (
            f"left_profile.{name} = right_profile.{name}",
            value_expr(name),
        )
        features[f"{name}_differs"] = (
            f"left_profile.{name} != right_profile.{name}",
            value_expr(name),
        )
    features |= {
        f"{name}_near": (fuzzy_match_expr(name, name), value_expr(name))
        for name in IDENTIFYING_FIELDS
    }
    names_swapped = f"{fuzzy_match_expr('first_name', 'last_name')} AND {fuzzy_match_expr('last_name', 'first_name')}"
    features["names_swapped"] = names_swapped, value_expr("last_name")
    features["middle_initial_equal"] = (
        "left(left_profile.middle_name, 1) = left(right_profile.middle_name, 1)",
        "1D",
    )
    return features


FEATURES = _build_feature_definitions()


def pair_features() -> Column:
    return expr(
        f"array({', '.join(f'if({condition}, {value}, 0D)' for condition, value in FEATURES.values())})"
    )


def _clean_customer_fields(customers: DataFrame) -> DataFrame:
    """Return ``id``, the normalized fields (phones without country code) and the full ``name`` used for rarity."""
    fields = IDENTIFYING_FIELDS + DESCRIPTIVE_FIELDS
    string_cols = dict(zip(fields, cast_columns_to_string(customers, fields))) | {
        "phone": right(digits("phone"), lit(10))
    }
    normalized_cols = [
        normalize_alphanumeric(column).alias(name)
        for name, column in string_cols.items()
    ]
    cleaned = customers.select(expr("customer_id AS id"), *normalized_cols)
    return cleaned.withColumn("name", concat_ws(" ", "first_name", "last_name"))


def build_profiles(customers: DataFrame) -> DataFrame:
    """Return ``id`` and ``profile``, a struct of the cleaned fields and rarities from 0 to 1, rounded to one decimal.

    Rarity is relative to the field's median value frequency. In a large table, a birth date shared by
    thousands of records can be normal, while an equally frequent phone number is uninformative.
    """
    cleaned = materialize(_clean_customer_fields(customers))
    rarity_fields = sorted(set(map(_get_rarity_field, IDENTIFYING_FIELDS)))
    value_counts = materialize(
        cleaned.unpivot([], rarity_fields, "kind", "value")
        .dropna()
        .groupBy("kind", "value")
        .count()
    )
    median_counts = broadcast(
        value_counts.groupBy("kind").agg(median("count").alias("usual"))
    )
    rarity = expr(f"round({RARITY_SATURATION} * usual / count, 1)")
    frequent_values, frequent_count = materialize_with_count(
        value_counts.join(median_counts, "kind")
        .withColumn("rarity", rarity)
        .filter("rarity < 1")
    )
    for field in rarity_fields:
        rarities = frequent_values.filter(col("kind") == field).selectExpr(
            f"value AS {field}", f"rarity AS {field}_rarity"
        )
        cleaned = lookup(
            cleaned, rarities, field, "left", table_rows=frequent_count
        ).fillna(1.0, f"{field}_rarity")
    profile = struct(
        *IDENTIFYING_FIELDS,
        *DESCRIPTIVE_FIELDS,
        *[f"{field}_rarity" for field in rarity_fields],
    )
    return cleaned.select("id", profile.alias("profile"))


def with_identity_terms(profiles: DataFrame) -> DataFrame:
    """Add a rarity-weighted term per identifying value. First and last names share a hash prefix to tolerate swaps."""
    term_exprs = ", ".join(
        f"""struct(xxhash64('{_get_rarity_field(name)}', profile.{name}) AS term,
                   if(profile.{name} IS NULL, 0, sqrt(profile.{_get_rarity_field(name)}_rarity)) AS weight)"""
        for name in IDENTIFYING_FIELDS
    )
    weighted_terms = expr(
        f"sort_array(array_distinct(filter(array({term_exprs}), value -> value.weight > 0)))"
    )
    return profiles.withColumns(
        {"terms": weighted_terms["term"], "weights": weighted_terms["weight"]}
    )


@dataclass(frozen=True)
class PersonMatcher:
    """A logistic regression match model with an ``intercept`` and per-feature ``weights``."""

    intercept: float
    weights: Sequence[float]

    @classmethod
    def learn(cls, examples: DataFrame) -> PersonMatcher:
        """Fit on rows with ``features`` and ``is_match``. Duplicate examples are aggregated and weighted by count."""
        example_counts = examples.groupBy("features", "is_match").count()
        # One all-zero example per class keeps the coefficients finite when labels are scarce or all of one class.
        classes = create_parameter_grid(
            examples.sparkSession, "is_match", [False, True]
        )
        pseudo_examples = classes.selectExpr(
            f"array_repeat(0D, {len(FEATURES)}) AS features", "is_match", "1L AS count"
        )
        training_data = materialize(example_counts.unionByName(pseudo_examples)).select(
            array_to_vector(col("features")).alias("features"),
            expr("double(is_match) AS label"),
            "count",
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="count",
            regParam=REGULARIZATION_STRENGTH,
            tol=0.01,
        )
        model = regression.fit(training_data)
        return cls(model.intercept, model.coefficients.toArray().tolist())

    @classmethod
    def load(cls, table: Table) -> PersonMatcher:
        row = table.read().first()
        if row.features != list(FEATURES):
            raise ValueError(
                f"{table.name} was learned on other features; learn it again"
            )
        return cls(row.intercept, row.weights)

    def save(self, table: Table) -> None:
        row = asdict(self) | {"features": list(FEATURES)}
        schema = "intercept double, weights array<double>, features array<string>"
        table.overwrite(
            table.spark.createDataFrame(pa.Table.from_pylist([row]), schema)
        )

    def probability(self, features_col: str = "features") -> Column:
        dot_product = " + ".join(
            f"{weight}D * {features_col}[{index}]"
            for index, weight in enumerate(self.weights)
        )
        return expr(f"1 / (1 + exp(-({self.intercept}D + {dot_product})))")
