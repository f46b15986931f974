import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.expected import assert_same_rows, collect_row_counts, run_sql
from tests.made_up import write_table
from twinsift.operators.numbering import (
    with_surrogate_keys,
    with_row_number,
    with_running_total,
)
from twinsift.operators.skew import lookup
from twinsift.plans.exact import double_posted_transactions
from twinsift.plans.exact_sql import DOUBLE_POSTINGS


@pytest.fixture
def uncoalesced(cramped):
    """Return a session with AQE and auto-broadcast disabled, so even tiny tables use all shuffle partitions."""
    cramped.conf.set("spark.sql.adaptive.enabled", "false")
    cramped.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return cramped


def skewed(spark):
    return spark.range(1200).selectExpr(
        "CASE id % 6 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 6 END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(uncoalesced, how):
    skewed_df = skewed(uncoalesced)
    lookup_df = uncoalesced.range(600).selectExpr("id AS key", "-id AS value")
    assert collect_row_counts(
        lookup(skewed_df, lookup_df, "key", how)
    ) == collect_row_counts(skewed_df.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_partitions(uncoalesced):
    joined_df = lookup(
        skewed(uncoalesced), uncoalesced.range(1200).toDF("key"), "key", "left"
    )
    assert (
        max(collect_row_counts(joined_df.select(spark_partition_id())).values()) < 400
    )


def test_row_numbers_and_running_totals_span_partitions(uncoalesced):
    keys = random.Random(0).sample(range(-500, 500), 300)
    df = uncoalesced.createDataFrame(
        [(key, abs(key)) for key in keys], "key bigint, weight bigint"
    )
    numbered_df = with_running_total(
        with_row_number(df, ["key"], "place"), ["key"], "weight", "total"
    )
    keys.sort()
    assert sorted(numbered_df.collect()) == list(
        zip(keys, map(abs, keys), range(1, 301), accumulate(map(abs, keys)))
    )


@pytest.mark.parametrize(
    ("existing", "lowest"), [([], 1), ([-7], 1), ([3, 2**40], 2**40 + 1)]
)
def test_surrogate_keys_are_unique_positive_and_above_existing_keys(
    spark, existing, lowest
):
    existing_df = spark.createDataFrame([(key,) for key in existing], "key bigint")
    key_counts = Counter(
        row.key
        for row in with_surrogate_keys(spark.range(50), "key", existing_df).collect()
    )
    assert len(key_counts) == 50 and min(key_counts) == lowest


def test_double_posting_runs_are_preserved_across_range_partitions(
    uncoalesced, tmp_path
):
    rng = random.Random(1)
    dates = [
        date(2024, 1, 1) + timedelta(day_offset)
        for day_offset in [0] * 20 + [3, 7, 8, 11, 15, 30]
    ]
    rows = [
        {
            "transaction_id": key,
            "customer_id": 1,
            "transaction_date": rng.choice(dates),
            "transaction_amount": 5.0,
        }
        for key in rng.sample(range(10**6), 400)
    ]
    write_table(tmp_path, "customer_transactions", rows)
    assert_same_rows(
        double_posted_transactions(uncoalesced, tmp_path),
        run_sql(tmp_path, DOUBLE_POSTINGS),
    )
