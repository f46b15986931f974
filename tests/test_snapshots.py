import pytest

from twinsift.entities import Entity
from twinsift.plans.changes import describe_changes
from twinsift.sources.inputs import SchemaMismatchError

TEST_ENTITY = Entity("things", "code", "code,seen")
SCHEMA = "code string, `full name` string, size double, seen int"


def test_diffs_snapshots_with_same_columns_in_any_order(spark):
    unchanged_row = ("same", None, float("nan"), 1)
    old_rows = [
        unchanged_row,
        ("gone", None, None, None),
        ("blank", None, 1.0, 1),
        ("touched", "a", 1.0, 1),
    ]
    new_rows = [
        unchanged_row,
        ("new", None, None, None),
        ("blank", "", 2.0, 1),
        ("touched", "a", 1.0, 2),
    ]
    reordered_df = spark.createDataFrame(new_rows, SCHEMA).select(
        "seen", "size", "full name", "code"
    )
    assert sorted(
        describe_changes(
            spark.createDataFrame(old_rows, SCHEMA), reordered_df, TEST_ENTITY
        ).collect()
    ) == [
        ("blank", "updated", "full name,size", True),
        ("gone", "deleted", None, False),
        ("new", "inserted", None, True),
        ("touched", "updated", "seen", False),
    ]


def test_rejects_snapshots_with_mismatched_schemas(spark):
    old_df = spark.createDataFrame([], SCHEMA)
    with pytest.raises(SchemaMismatchError):
        describe_changes(old_df, old_df.drop("size"), TEST_ENTITY)
