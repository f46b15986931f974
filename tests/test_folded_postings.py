"""Test that large searches generate postings from vectors within each task and return the same pairs."""

import random
from collections import Counter

import pytest

from tests.expected import collect_row_counts
from tests.made_up import create_terms_df
from twinsift.operators.matches import top_k_groups
from twinsift.operators.token_index import TokenIndex
from twinsift.session import BUNDLE_THRESHOLD_BYTES, TILE_ROWS


def generate_common_word_bags(num_records):
    rng = random.Random(0)
    return {
        key: Counter(f"w{int(rng.triangular(0, 25, 0))}" for _ in range(key % 12))
        for key in range(num_records)
    }


@pytest.mark.parametrize(
    ("tile_rows", "is_crowded"), [(TILE_ROWS.default, False), (2, True)]
)
def test_only_hot_term_postings_are_sent_to_tasks_as_separate_rows(
    spark, task_inputs, tile_rows, is_crowded
):
    session = spark.newSession()
    session.conf.set(TILE_ROWS.setting, tile_rows)
    join = TokenIndex(create_terms_df(session, generate_common_word_bags(1000))).join(
        0.75, large_tiles=True
    )
    expected = collect_row_counts(top_k_groups(join.best_pairs(4, mutual=True), 4))
    task_inputs.clear()
    session.conf.set(BUNDLE_THRESHOLD_BYTES.setting, "1")
    assert (
        collect_row_counts(top_k_groups(join.best_pairs(4, mutual=True), 4)) == expected
    )
    exploded_posting_count = sum(
        df.count() for df in task_inputs if "next_term" in df.columns
    )
    assert (
        0 < exploded_posting_count < join.tiles.count()
        if is_crowded
        else exploded_posting_count == 0
    )
