"""Test that large searches assign vectors to bands within each task and return the same candidates."""

import pytest

from tests.expected import collect_row_counts
from tests.made_up import create_terms_df
from tests.test_folded_postings import generate_common_word_bags
from twinsift.operators import nearest
from twinsift.session import BUNDLE_THRESHOLD_BYTES


@pytest.mark.parametrize("has_queries", [False, True])
def test_vectors_are_sent_to_tasks_without_exploding_by_band(
    spark, task_inputs, monkeypatch, has_queries
):
    monkeypatch.setattr(nearest, "BUCKET_ROWS", 8)
    session = spark.newSession()
    records_df = create_terms_df(session, generate_common_word_bags(400)).selectExpr(
        "nullif(id, 7) AS id", "terms"
    )

    def search():
        if has_queries:
            return collect_row_counts(
                nearest.nearest_to_queries(
                    records_df, records_df.filter("id % 5 = 0"), 4, 0.9
                )
            )
        return collect_row_counts(nearest.nearest_records(records_df, 4, 0.9))

    expected = search()
    task_inputs.clear()
    session.conf.set(BUNDLE_THRESHOLD_BYTES.setting, "1")
    assert search() == expected
    assert not any("band" in df.columns for df in task_inputs)
