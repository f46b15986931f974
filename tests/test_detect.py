import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import array, lit

from tests.expected import (
    assert_same_rows,
    cosine,
    exact_candidates,
    recall,
    collect_row_counts,
    run_sql,
    build_token_bags,
    tokenize_value,
)
from tests.made_up import read_table, create_terms_df, write_table
from twinsift.entities import CUSTOMERS, Entity
from twinsift.operators import nearest
from twinsift.operators.changes import init_cdc_state
from twinsift.operators.search_methods import ModelSearch
from twinsift.plans.changes import merge_feed
from twinsift.plans.changes_sql import MERGED_CUSTOMERS
from twinsift.plans.index import (
    FeedIndex,
    SnapshotIndex,
    describe_token_index,
    search_index,
    stored_index_search,
)
from twinsift.plans.index_sql import COMBINED_TEXTS, CURRENT_INDEX
from twinsift.sources.inputs import read_input


def assert_close_to_exact(rows, bags, num_results, score_threshold, min_recall):
    actual = {
        (row.original_id, row.potential_duplicate_id): row.search_score for row in rows
    }
    exact = exact_candidates(bags, num_results)
    assert Counter(row.original_id for row in rows) == Counter(
        original_id for original_id, _ in exact
    )
    assert len(actual) == len(rows)
    assert all(score == cosine(bags[a], bags[b]) for (a, b), score in actual.items())
    assert recall(actual, exact, 1.0) == 1
    assert recall(actual, exact, score_threshold) >= min_recall
    assert mean(actual.values()) >= mean(exact.values()) - 0.05
    for threshold in (0.75, 0.80, 0.85):
        matched_ids = [
            {a for (a, _), score in pairs.items() if score >= threshold}
            for pairs in (actual, exact)
        ]
        assert len(matched_ids[0]) >= 0.9 * len(matched_ids[1])


def test_index_refresh_embeds_only_changed_texts(spark, target):
    def refresh(version, *rows):
        versioned_search = ModelSearch(
            "marking",
            lambda texts_df: texts_df.withColumn("vector", array(lit(version))),
            1,
        )
        index = SnapshotIndex(
            target, Entity("things", "code", "code"), versioned_search
        )
        index.refresh(spark.createDataFrame(rows, "code string, name string"))
        return index

    refresh(1, ("a", "same"), ("b", "old"), ("c", "gone"))
    refresh(2, ("a", "same"), ("b", "new"), ("d", None), (None, "keyless"))
    index = refresh(3, ("a", "same"), ("b", "new"), ("d", None))
    assert sorted(index.read().select("id", "vector").collect()) == [
        ("a", [1]),
        ("b", [2]),
        ("d", [2]),
    ]
    assert index.table.log.batches() == [0, 1]


def test_change_feed_handles_out_of_order_and_replayed_batches(
    spark, target, odd_tables
):
    customers_df = read_input(spark, odd_tables, CUSTOMERS.name)
    changes_df = read_input(spark, odd_tables, "customer_changes")
    index = FeedIndex(target, CUSTOMERS)
    table = target.keyed_table("silver", "current", [CUSTOMERS.key])
    index.create(customers_df)
    table.create(init_cdc_state(customers_df))
    for batch_filter in (
        "change_id > 700",
        "change_id < 400",
        "change_id BETWEEN 300 AND 800",
    ):
        assert index.sync(changes_df.filter(batch_filter))
        merge_feed(table, changes_df.filter(batch_filter))
    before_replay = collect_row_counts(describe_token_index(index))
    assert (
        index.sync(changes_df) == 0
        and collect_row_counts(describe_token_index(index)) == before_replay
    )
    assert_same_rows(describe_token_index(index), run_sql(odd_tables, CURRENT_INDEX))
    assert_same_rows(table.read(), run_sql(odd_tables, MERGED_CUSTOMERS))


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
def test_stored_index_search_returns_top_k_current_customers(
    spark, target, request, tables
):
    data_dir = request.getfixturevalue(tables)
    texts = {
        row["customer_id"]: row["combined_data"]
        for row in run_sql(data_dir, CURRENT_INDEX).to_pylist()
    }
    bags = {key: Counter(tokenize_value(text)) for key, text in texts.items()}
    expected = set()
    for change in (
        change
        for change in read_table(data_dir, "customer_changes")
        if change["change_type"] != "delete"
    ):
        ((customer_id, query),) = build_token_bags(
            [change], CUSTOMERS.ignoring("change_id", "change_type", "changed_at")
        ).items()
        top_k = sorted((-cosine(query, bag), key) for key, bag in bags.items())[:4]
        expected |= {
            (change["change_id"], customer_id, key, texts[key], -score)
            for score, key in top_k
            if key != customer_id
        }
    assert collect_row_counts(stored_index_search(spark, data_dir, target)) == Counter(
        expected
    )

    log = FeedIndex(target, CUSTOMERS).table.log
    batches = log.batches()
    assert (
        search_index(
            target, CUSTOMERS, spark.sql("SELECT 1L AS id, 'x' AS text"), 2
        ).count()
        == 2
    )
    assert log.batches() == batches


@pytest.mark.parametrize("with_queries", [False, True])
def test_task_local_bucket_splitting_matches_global_splitting(
    spark, monkeypatch, scratch_writes, with_queries
):
    monkeypatch.setattr(nearest, "BUCKET_ROWS", 6)
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.twinsift.tileRows", "16")
    bags = {
        key: Counter(f"w{rng.randrange(80)}" for _ in range(7)) for key in range(1500)
    }
    bags |= {key: Counter({"crowd": 9, f"own{key}": 1}) for key in range(1500, 1800)}
    records_df = create_terms_df(session, bags)

    def search():
        if with_queries:
            return collect_row_counts(
                nearest.nearest_to_queries(
                    records_df, records_df.filter("id % 3 = 0"), 4, 0.99
                )
            )
        return collect_row_counts(nearest.nearest_records(records_df, 4, 0.99))

    actual = search()
    assert (
        sum(row_count for df, row_count in scratch_writes if "side" in df.columns) == 0
    )
    monkeypatch.setattr(nearest, "BUCKETS_PER_TILE", 1)
    assert actual == search()
