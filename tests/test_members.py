"""Tests that the group membership lookup only needs memory for groups with duplicates."""

import pytest

from twinsift.operators.copies import group_exact_duplicates


@pytest.mark.parametrize("copies", [3, 50])
def test_membership_join_excludes_singleton_groups(cramped, monkeypatch, copies):
    records_df = cramped.range(300).selectExpr(
        "id", f"array(1F, float(if(id < {copies}, 0, id))) AS vector"
    )
    groups = group_exact_duplicates(records_df, ["vector"])
    dataframe_cls = type(records_df)
    joined_group_counts = []
    original_join = dataframe_cls.join

    def spy_join(left_df, right_df, *args):
        joined_group_counts.append(right_df.drop("_salt").distinct().count())
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    members = groups.members().select("id", "group_id", "copies").collect()
    assert sorted(members) == [
        (key, 0, copies) if key < copies else (key, key, 1) for key in range(300)
    ]
    assert max(joined_group_counts) == 1
