"""Tests that text is attached only to matches that appear in another record's results."""

from twinsift.operators.matches import join_ranked_results


def test_self_match_omits_text_for_record_without_duplicates(spark):
    rows = [(1, 1, "alone"), (2, 2, "twin"), (2, 3, "Twin")]
    members_df = spark.createDataFrame(rows, "group_id bigint, id bigint, text string")
    pairs = [(1, 1, 1.0), (1, 2, 0.5), (2, 2, 1.0), (2, 1, 0.5)]
    matches_df = spark.createDataFrame(
        pairs, "left_id bigint, right_id bigint, score double"
    )
    results_df = join_ranked_results(
        members_df.selectExpr("group_id", "id AS asker"),
        2,
        matches_df,
        members_df,
        4,
        0,
        0,
        ["text"],
    )
    expected = {
        (query_id, key): text for query_id in (1, 2, 3) for _, key, text in rows
    } | {(1, 1): None}
    assert {(row.asker, row.id): row.text for row in results_df.collect()} == expected
