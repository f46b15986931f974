import math

import numpy as np
import pytest

from tests.llm.frames import create_df, with_conflicting_columns
from tests.made_up import read_table
from twinsift.llm.jobs import highest_inner_products
from twinsift.llm.top_k import exact_top_k


def brute_force_top_k(rows, is_query, k):
    complete_rows = [
        row
        for row in rows
        if row[0] is not None and row[1] and all(x is not None for x in row[1])
    ]
    finite_rows = sorted(
        row for row in complete_rows if all(map(math.isfinite, row[1]))
    )
    vectors = {
        key: [math.floor(256 * x) for x in vector] for key, vector in finite_rows
    }
    results = []
    for key, query in vectors.items():
        if is_query(key):
            candidates = (
                item
                for item in vectors.items()
                if item[0] != key and len(item[1]) == len(query)
            )
            top_k = sorted(
                (-math.sumprod(query, vector), candidate_id)
                for candidate_id, vector in candidates
            )[:k]
            results += [
                (key, rank, candidate_id, -score)
                for rank, (score, candidate_id) in enumerate(top_k, start=1)
            ]
    return results


def search(spark, rows, k):
    vectors_df = with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows)
    )
    return sorted(
        exact_top_k(vectors_df.filter("vec_id % 5 = 0"), vectors_df, k).collect()
    )


@pytest.mark.parametrize("session", ["spark", "tight"])
def test_top_k_matches_brute_force_with_skewed_variance_and_ties(request, session):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 19)) * 0.7 ** np.arange(19)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.round(1).tolist(), start=-50))
    assert search(request.getfixturevalue(session), rows, 7) == brute_force_top_k(
        rows, lambda key: key % 5 == 0, 7
    )


def test_handles_edge_case_rows_and_scores_exceeding_double_precision(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [0.0, 0.0]),
        (2, [-1.0, -1.0]),
        (2, [-2.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (5, None),
        (10, []),
        (15, [None, 1.0]),
        (20, [math.nan, 1.0]),
        (25, [math.inf, 1.0]),
        (30, [1.0]),
    ]
    rows += [(35, [4e6, 4e6, 0.004]), (36, [4e6, 4e6, 0.004]), (37, [4e6, 4e6, 0.008])]
    assert search(spark, rows, 5) == brute_force_top_k(
        rows, lambda key: key % 5 == 0, 5
    )
    assert search(spark, [], 5) == []


def test_inner_product_job_matches_brute_force(spark, medium_tables):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table(medium_tables, "embeddings")
    ]
    expected = brute_force_top_k(rows, lambda key: key % 50 == 0, 5)
    assert sorted(highest_inner_products(spark, medium_tables).collect()) == expected
