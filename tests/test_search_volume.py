"""Shuffle volume tests for duplicate detection when all terms are common, as in a large table of dates and amounts."""

import random
import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations

import pytest

from tests.expected import cosine, exact_candidates, recall
from tests.made_up import create_terms_df
from twinsift.kernels.scoring import BOTH
from twinsift.operators.nearest import BANDS, nearest_records
from twinsift.operators.tiles import (
    POSTING_BYTES,
    OversizedBuckets,
    assign_tiles,
    side_count_aggregates,
)
from twinsift.operators.token_index import TokenIndex
from twinsift.operators.vector_search import search_cells

RECORD_COUNT = 700


@pytest.fixture
def search(cramped, task_inputs):
    """Return a function that runs a search, checks its recall and returns the task input DataFrames."""
    rng = random.Random(0)
    bags = {
        key: Counter(map(str, rng.sample(range(20), 8))) for key in range(RECORD_COUNT)
    }

    def run_search():
        actual_pairs = {
            row[:2]
            for row in nearest_records(
                create_terms_df(cramped, bags), 4, 0.75
            ).collect()
        }
        assert recall(actual_pairs, exact_candidates(bags, 4), 0.75) == 1
        return task_inputs

    return run_search


def test_record_is_shuffled_about_once_per_prefix_term(search):
    (postings_df,) = (df for df in search() if "next_term" in df.columns)
    assert postings_df.count() <= 6 * RECORD_COUNT


def test_task_emits_only_top_k_matches_per_record(cramped, search):
    cramped.conf.set("spark.sql.shuffle.partitions", "1")
    pairs_df = next(df for df in search() if "left_id" in df.columns)
    assert pairs_df.count() <= 4 * RECORD_COUNT


def test_postings_that_cannot_match_each_other_are_not_replicated_across_tiles(cramped):
    postings_df = cramped.range(400).selectExpr("id", f"{BOTH} AS side", "0L AS bucket")
    lead_condition = "id < 5"
    oversized_buckets = OversizedBuckets.among(
        postings_df.groupBy("bucket").agg(*side_count_aggregates(lead_condition))
    )
    rows = assign_tiles(postings_df, oversized_buckets, lead_condition).collect()
    tiles_by_id = [{row.tile for row in rows if row.id == key} for key in range(400)]
    assert all(
        len(tiles) == 1 and all(tiles <= lead_tiles for lead_tiles in tiles_by_id[:5])
        for tiles in tiles_by_id[5:]
    )


def test_sort_stages_exceed_configured_shuffle_partitions_when_needed(cramped, search):
    cramped.conf.set("spark.sql.shuffle.partitions", "1")
    cramped.conf.set("spark.twinsift.taskBytes", "100000")
    assert (
        min(
            df.rdd.getNumPartitions()
            for df in search()
            if {"tile", "left_id"} & set(df.columns)
        )
        > 1
    )


def test_record_with_incomplete_top_k_is_shuffled_once_per_band(spark, task_inputs):
    bags = {key: Counter([f"own{key}", f"shared{key % 50}"]) for key in range(1500)}
    nearest_records(create_terms_df(spark, bags), 4, 0.75)
    (postings_df,) = (
        df
        for df in task_inputs
        if "tile" in df.columns and "next_term" not in df.columns
    )
    assert postings_df.count() == BANDS * len(bags)


def test_long_texts_are_bucketed_without_joining_on_record_id(spark, task_inputs):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    nearest_records(
        create_terms_df(
            session, {key: Counter([f"own{key}", "shared"]) for key in range(50)}
        ),
        4,
        None,
    )
    (postings_df,) = (df for df in task_inputs if "tile" in df.columns)
    assert get_query_plan(postings_df).count("Exchange hashpartitioning") == 1


def test_postings_drop_terms_preceding_their_bucket_term(search):
    (postings_df,) = (df for df in search() if "next_term" in df.columns)
    assert postings_df.selectExpr("avg(size(terms))").first()[0] < 7


def get_query_plan(df):
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def test_large_duplicate_group_adds_no_extra_shuffle_for_large_k(cramped):
    cramped.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    bags = {
        key: Counter([f"own{min(key, 30)}", f"shared{min(key, 30) % 4}", "all"])
        for key in range(80)
    }
    candidates_df = nearest_records(create_terms_df(cramped, bags), 20, None)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((left|group)_id",
                get_query_plan(candidates_df),
            )
        )
        == 2
    )
    assert {row[:2]: row[2] for row in candidates_df.collect()} == exact_candidates(
        bags, 20
    )


def test_cell_search_partitions_stay_within_task_size_limit(spark, task_inputs):
    session, max_task_rows = spark.newSession(), 400
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.twinsift.taskBytes", max_task_rows * (POSTING_BYTES + 8))
    vectors_df = session.range(900).selectExpr(
        "id", "array(1F, float(id)) AS vector", "array(id) AS cells"
    )
    search_cells(vectors_df, vectors_df)
    partition_sizes_df = (
        task_inputs[-1]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= max_task_rows


def test_top_k_ranking_exceeds_configured_shuffle_partitions_when_needed(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.twinsift.taskBytes", "20000")
    bags = {key: Counter([f"own{key}", f"shared{key % 7}"]) for key in range(200)}
    candidates_df = nearest_records(create_terms_df(session, bags), 4, None)
    assert candidates_df.rdd.getNumPartitions() > 1
    assert {row[:2]: row[2] for row in candidates_df.collect()} == exact_candidates(
        bags, 4
    )


def test_records_in_small_scope_are_shuffled_once(cramped):
    rng = random.Random(0)
    bags = {
        key: Counter([f"own{key}", *map(str, rng.sample(range(10), 8))])
        for key in range(300)
    }
    records_df = create_terms_df(cramped, bags).selectExpr(
        "*", "least(id DIV 4, 60) AS owner"
    )
    join = TokenIndex(records_df, scope=["owner"]).join(0.75)
    assert join.tiles.filter("owner < 60").count() == 240
    same_scope_pairs = [
        (a, b) for a, b in combinations(bags, 2) if a // 4 == b // 4 or a >= 240
    ]
    expected = [(a, b) for a, b in same_scope_pairs if cosine(bags[a], bags[b]) >= 0.75]
    assert sorted(tuple(sorted(row[:2])) for row in join.pairs().collect()) == expected
