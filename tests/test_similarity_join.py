"""Tests for exact similarity joins against brute force, with low limits to force bucket splits, tiling and salting."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.expected import components, cosine, matching_pairs, collect_row_counts
from tests.made_up import create_terms_df
from twinsift.kernels.keep import spanning_links
from twinsift.operators.clustering import HUGE_GRID_THRESHOLD, cluster_records
from twinsift.operators.matches import best_matches, match_counts, search
from twinsift.operators.nearest import nearest_records
from twinsift.operators.prefix_join import _prune_unmatchable_postings, prefix_join
from twinsift.operators.token_index import TokenIndex
from twinsift.operators.weighted_scores import jaccard_pairs


def generate_common_word_bags(record_count, seed=0):
    """Generate token bags from a vocabulary small enough that every term's bucket is oversized."""
    rng = random.Random(seed)
    return {
        key: Counter(rng.choices("abcdefghijkl", k=rng.randrange(9)))
        for key in range(record_count)
    }


@pytest.mark.parametrize("threshold", [0.75, 0.93, 1.0])
def test_every_pair_is_found_exactly_once(cramped, threshold):
    bags = generate_common_word_bags(700)
    expected = Counter(
        (*pair, score) for pair, score in matching_pairs(bags, threshold).items()
    )
    assert (
        collect_row_counts(
            TokenIndex(create_terms_df(cramped, bags)).record_pairs(threshold)
        )
        == expected
    )


def test_oversized_buckets_are_split_into_small_tiles(cramped):
    tiles_df = prefix_join(
        TokenIndex(create_terms_df(cramped, generate_common_word_bags(1500))).vectors,
        0.95,
    ).tiles
    posting_counts = collect_row_counts(tiles_df.selectExpr("tile", "size(path)"))
    assert max(depth for _, depth in posting_counts) > 1
    assert max(posting_counts.values()) <= 40


def test_search_returns_top_k_from_indexed_records_only(cramped):
    indexed_bags = generate_common_word_bags(300)
    query_bags = generate_common_word_bags(100, seed=1)
    results_df = search(
        TokenIndex(create_terms_df(cramped, indexed_bags)),
        create_terms_df(cramped, query_bags),
        0.8,
        3,
    )
    actual = {
        row.id: [(-result.score, result.id) for result in row.results]
        for row in results_df.collect()
    }
    for query_id, query_bag in query_bags.items():
        ranked = sorted(
            (-cosine(query_bag, indexed_bag), indexed_id)
            for indexed_id, indexed_bag in indexed_bags.items()
        )
        assert actual[query_id] == [entry for entry in ranked if entry[0] <= -0.8][:3]


def test_long_text_join_matches_brute_force(cramped):
    starts = random.Random(3).choices(range(400), k=90)
    bags = {
        key: Counter(f"w{start + offset}" for offset in range(200))
        for key, start in enumerate(starts)
    }
    expected = Counter(
        (*pair, score) for pair, score in matching_pairs(bags, 0.9).items()
    )
    assert (
        collect_row_counts(TokenIndex(create_terms_df(cramped, bags)).record_pairs(0.9))
        == expected
    )


def test_large_near_duplicate_group_does_not_materialize_all_pairs(spark):
    shared_terms = Counter(f"w{i}" for i in range(30))
    group_size = 2500
    index = TokenIndex(
        create_terms_df(
            spark,
            {key: shared_terms + Counter([f"own{key}"]) for key in range(group_size)},
        )
    )
    assert index.pairs(0.95, spanning_links([0.95])).count() < 5 * group_size
    assert collect_row_counts(cluster_records(index, 0.95).select("cluster_id")) == {
        (0,): group_size
    }
    assert collect_row_counts(match_counts(index, 0.95).select("match_count")) == {
        (group_size - 1,): group_size
    }
    assert collect_row_counts(
        best_matches(index, 0.95, 1).selectExpr("results[0].id")
    ) == {(0,): group_size - 1, (1,): 1}


def test_clusters_are_exact_when_huge_buckets_skip_exhaustive_scoring(cramped):
    # Fill the buckets with near-duplicates, then add pairs and chains that match only each other.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    bags = {key: Counter([*words, *words, f"own{key}"]) for key in range(100)}
    for key in range(100, 220):
        term_counts = Counter({word: rng.choice([1, 1, 2, 9]) for word in words})
        bags[key] = (
            bags[key - 1] + Counter([rng.choice(words)] * 4) if key % 3 else term_counts
        )
    index = TokenIndex(create_terms_df(cramped, bags))
    assert index.join(0.95).largest_grid > HUGE_GRID_THRESHOLD
    clusters_df = cluster_records(index, 0.95).select("id", "cluster_id")
    assert dict(clusters_df.collect()) == components(bags, matching_pairs(bags, 0.95))


def test_candidates_do_not_depend_on_row_order_or_partitioning(spark):
    bags = generate_common_word_bags(3000)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    other_session.conf.set("spark.sql.shuffle.partitions", "5")
    reordered_df = create_terms_df(other_session, dict(reversed(bags.items())))
    assert collect_row_counts(
        nearest_records(create_terms_df(spark, bags), 4, None)
    ) == collect_row_counts(nearest_records(reordered_df, 4, None))


def test_clustering_supports_string_keys(spark):
    bags = {f"key-{key}": bag for key, bag in generate_common_word_bags(120).items()}
    clusters_df = cluster_records(
        TokenIndex(create_terms_df(spark, bags)), 0.85
    ).select("id", "cluster_id")
    assert dict(clusters_df.collect()) == components(bags, matching_pairs(bags, 0.85))


def test_sets_with_cooccurring_terms_are_shuffled_once_per_prefix_term(
    cramped, task_inputs
):
    addresses = {key: (f"street{key % 7}", f"town{key % 11}") for key in range(400)}
    term_sets = {
        key: {f"{name}x{n}" for name in names for n in range(9)} | {f"n{key}"}
        for key, names in addresses.items()
    }
    pairs_df = jaccard_pairs(
        create_terms_df(
            cramped, {key: Counter(terms) for key, terms in term_sets.items()}
        ),
        0.8,
    )
    assert collect_row_counts(pairs_df) == Counter(
        (a, b, 0.9)
        for a, b in combinations(term_sets, 2)
        if addresses[a] == addresses[b]
    )
    assert task_inputs[-1].count() == 4 * len(term_sets)


def test_only_largest_buckets_are_broadcast_to_prune_unmatchable_postings(spark):
    buckets_df = spark.range(100_000).selectExpr(
        "id AS bucket", "if(id < 3, 900, 2) AS postings", "0.6D AS best_reach"
    )
    remaining_df = _prune_unmatchable_postings(
        buckets_df.selectExpr("bucket", "0.6D AS reach"), buckets_df, 202_694, 0.5625
    )
    assert remaining_df.selectExpr("min(bucket)", "count(*)").first() == (3, 99_997)
