"""Tests for the machine learning jobs, evaluated on held-out review labels."""

import shutil
from collections import Counter

import numpy as np
import pytest

from tests.expected import f1, collect_row_counts, build_token_bags, tokenize_value
from tests.made_up import read_table, write_table
from twinsift.entities import CUSTOMERS
from twinsift.models.field_agreement import AgreementModel
from twinsift.models.person_matcher import PersonMatcher, pair_features, build_profiles
from twinsift.plans import learning
from twinsift.plans.records import read_valid_reviews
from twinsift.sources.inputs import read_input


def load_review_labels(input_dir, held_out=None):
    """Return the valid reviews as {review_id: (smaller ID, larger ID, is_match)}."""
    customer_ids = {
        row["customer_id"] for row in read_table(input_dir, "customer_profiles")
    }
    labels = {}
    for review in read_table(input_dir, "match_reviews"):
        pair_ids = sorted({review["left_id"], review["right_id"]} & customer_ids)
        if (
            len(pair_ids) == 2
            and review["is_match"] is not None
            and held_out in (None, pair_ids[0] % 5 == 0)
        ):
            labels[review["review_id"]] = (*pair_ids, review["is_match"])
    return labels


def with_altered_reviews(input_dir, output_dir, transform):
    shutil.copy(f"{input_dir}/customer_profiles.parquet", output_dir)
    write_table(
        output_dir,
        "match_reviews",
        map(transform, read_table(input_dir, "match_reviews")),
    )
    return output_dir


def test_classifier_is_accurate_and_can_be_reloaded(spark, target, medium_tables):
    rows = learning.pair_match_classifier(spark, medium_tables, target).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (review_id, review[2])
        for review_id, review in load_review_labels(medium_tables, True).items()
    )
    assert f1((row.predicted_match, row.is_match) for row in rows) >= 0.90

    matcher = PersonMatcher.load(target.table("analysis", learning.MATCHER_TABLE))
    profiles_df = build_profiles(read_input(spark, medium_tables, CUSTOMERS.name))
    pairs_df = read_valid_reviews(spark, medium_tables, profiles_df).withColumn(
        "features", pair_features()
    )
    probabilities = dict(pairs_df.select("review_id", matcher.probability()).collect())
    assert all(row.match_probability == probabilities[row.review_id] for row in rows)


def test_classifier_ignores_pair_order_and_held_out_labels(spark, odd_tables, tmp_path):
    held_out = load_review_labels(odd_tables, True)

    def swap_ids_and_flip_held_out_label(review):
        label = (
            not review["is_match"]
            if review["review_id"] in held_out
            else review["is_match"]
        )
        return review | {
            "left_id": review["right_id"],
            "right_id": review["left_id"],
            "is_match": label,
        }

    baseline_scores, altered_scores = (
        dict(
            learning.pair_match_classifier(spark, input_dir)
            .select("review_id", "match_probability")
            .collect()
        )
        for input_dir in (
            odd_tables,
            with_altered_reviews(
                odd_tables, tmp_path, swap_ids_and_flip_held_out_label
            ),
        )
    )
    assert (
        baseline_scores.keys() == held_out.keys()
        and baseline_scores == pytest.approx(altered_scores)
    )


def test_learned_resolution_is_accurate(spark, medium_tables):
    rows = learning.learned_customer_resolution(spark, medium_tables).collect()
    cluster_ids = {row.customer_id: row.cluster_id for row in rows}
    assert (
        f1(
            (cluster_ids[a] == cluster_ids[b], is_match)
            for a, b, is_match in load_review_labels(medium_tables, True).values()
        )
        >= 0.85
    )
    bags = build_token_bags(read_table(medium_tables, CUSTOMERS.name), CUSTOMERS)
    cluster_sizes = Counter(cluster_ids.values())
    assert len(rows) == len(bags)
    for key, cluster_id, size in rows:
        assert (
            cluster_ids[cluster_id] == cluster_id <= key
            and size == cluster_sizes[cluster_id]
            and (bags[key] or size == 1)
        )


def test_learned_resolution_returns_each_edge_case_customer_once(
    spark, odd_tables, tmp_path
):
    rows = read_table(odd_tables, CUSTOMERS.name)
    rows += [
        {"customer_id": 7000, "first_name": "only"},
        {"customer_id": 7001, "last_name": "only"},
    ]
    write_table(tmp_path, CUSTOMERS.name, rows)
    shutil.copy(f"{odd_tables}/match_reviews.parquet", tmp_path)
    resolved_rows = learning.learned_customer_resolution(spark, tmp_path).collect()
    bags = build_token_bags(rows, CUSTOMERS)
    assert sorted(row.customer_id for row in resolved_rows) == sorted(bags)
    assert all(
        row.cluster_size == 1 for row in resolved_rows if not bags[row.customer_id]
    )


def test_agreement_model_trains_without_labels(spark, target, medium_tables, tmp_path):
    unlabelled_dir = with_altered_reviews(
        medium_tables, tmp_path, lambda review: review | {"is_match": None}
    )
    scored_df = learning.unsupervised_match_model(spark, unlabelled_dir, target)
    rows = scored_df.collect()
    probabilities = {row[:2]: row.match_probability for row in rows}
    assert len(probabilities) == len(rows)
    assert (
        f1(
            (probabilities[a, b] >= 0.5, is_match)
            for a, b, is_match in load_review_labels(medium_tables).values()
        )
        >= 0.85
    )

    model = AgreementModel.load(target.table("analysis", "field_agreement_weights"))
    assert collect_row_counts(
        scored_df.withColumn("match_probability", model.probability())
    ) == collect_row_counts(scored_df)
    customers = read_table(medium_tables, CUSTOMERS.name)
    normalized_fields = {
        row["customer_id"]: [
            "".join(tokenize_value(row[name])) for name in model.fields
        ]
        for row in customers
    }
    for a, b, pattern, _ in rows:
        assert pattern == "".join(
            "01"[x == y] if x and y else "?"
            for x, y in zip(normalized_fields[a], normalized_fields[b])
        )


def test_active_learning_is_accurate_with_few_labels(spark, medium_tables):
    rows = learning.active_review_selection(
        spark, medium_tables, steps=3, questions=30
    ).collect()
    assert Counter(row.step for row in rows) == {1: 30, 2: 30, 3: 30}
    selected_pairs = {(row.left_id, row.right_id, row.is_match) for row in rows}
    assert len(selected_pairs) == 90 and selected_pairs <= set(
        load_review_labels(medium_tables, held_out=False).values()
    )
    assert max(rows).held_out_f1 >= 0.90
