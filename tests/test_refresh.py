"""Tests that incrementally refreshing a stored result matches a full recomputation."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.expected import components, matching_pairs
from tests.made_up import create_terms_df, write_table
from twinsift.operators.refresh import (
    refresh_best_matches,
    refresh_clusters,
    refresh_earlier_matches,
    find_candidate_records,
)
from twinsift.plans.changes import cluster_id_changes

THRESHOLD = 0.9


def link(chain_id, position):
    """Build the token bag for a record that matches only its direct neighbours in the chain."""
    return Counter(
        [f"c{chain_id}w{position + offset}" for offset in range(10)] + ["common"]
    )


OLD_BAGS = {
    10 * chain_id + position: link(chain_id, position)
    for chain_id in range(120)
    for position in (0, 1, 2, 4, 5)
} | {-1: Counter()}
# Covers a cluster split, a merge of two unchanged clusters, a duplicate that displaces a best match,
# and a record that loses all its tokens.
CHANGES = {1: None, 13: link(1, 3), 2000: link(2, 1), 34: Counter()}
NEW_BAGS = {key: bag for key, bag in (OLD_BAGS | CHANGES).items() if bag is not None}


def expected_best_matches(bags):
    scores = matching_pairs(bags, THRESHOLD)
    ranked = sorted(
        (score, -b, a) for pair, score in scores.items() for a, b in (pair, pair[::-1])
    )
    return {a: (-negated_id, score) for score, negated_id, a in ranked}


def expected_suppressors(bags):
    return {b: (a,) for a, b in sorted(matching_pairs(bags, THRESHOLD), reverse=True)}


def expected_clusters(bags):
    return {
        key: (cluster_id,)
        for key, cluster_id in components(bags, matching_pairs(bags, THRESHOLD)).items()
    }


@pytest.fixture
def changed(spark):
    return spark.sql(
        f"SELECT bigint(id) FROM VALUES {', '.join(map(str, CHANGES))} AS (id)"
    )


def test_candidates_are_limited_to_neighbourhood_of_changed_records(spark, changed):
    candidate_ids = {
        row.id
        for row in find_candidate_records(
            create_terms_df(spark, NEW_BAGS), changed, len(CHANGES), THRESHOLD
        ).collect()
    }
    assert {12, 13, 14, 20, 21, 22, 2000, 34} <= candidate_ids and len(
        candidate_ids
    ) < 20


@pytest.mark.parametrize(
    ("refresh", "compute", "columns"),
    [
        (refresh_best_matches, expected_best_matches, ["match_id", "score"]),
        (refresh_earlier_matches, expected_suppressors, ["hidden_by"]),
        (refresh_clusters, expected_clusters, ["cluster_id"]),
    ],
)
def test_refresh_returns_exactly_the_changed_results(
    spark, changed, refresh, compute, columns
):
    old_results = compute(OLD_BAGS)
    new_results = compute(NEW_BAGS)
    null_row = (None,) * len(columns)
    stored_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row), id=key) for key, row in old_results.items()]
        )
    )
    affected_ids = sorted(
        key
        for key in old_results | new_results
        if old_results.get(key) != new_results.get(key)
    )
    actual = refresh(
        stored_df, create_terms_df(spark, NEW_BAGS), changed, THRESHOLD
    ).collect()
    assert sorted(actual) == [
        (key, *old_results.get(key, null_row), *new_results.get(key, null_row))
        for key in affected_ids
    ]


def test_subsequent_run_detects_reverted_change(spark, target, tmp_path):
    write_table(
        tmp_path,
        "customer_profiles",
        [{"customer_id": key, "first_name": "same"} for key in (1, 2)],
    )
    for change_id, (name, expected_row) in enumerate(
        [("other", (2, 1, 2)), ("same", (2, 2, 1))]
    ):
        change = {
            "change_id": change_id,
            "customer_id": 2,
            "change_type": "update",
            "first_name": name,
        }
        write_table(tmp_path, "customer_changes", [change], part=change_id)
        assert cluster_id_changes(spark, tmp_path, target).collect() == [expected_row]
