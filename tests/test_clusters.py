"""Test clustering jobs that cannot be expressed in SQL against brute-force references."""

from collections import Counter, defaultdict
from itertools import count

import pytest

from tests.expected import (
    assert_respects_cannot_links,
    components,
    matching_pairs,
    build_token_bags,
    tokenize_value,
)
from tests.made_up import read_table, write_table
from twinsift.entities import CUSTOMERS, PROVIDERS
from twinsift.plans.clusters import center_clusters, review_constrained_clusters
from twinsift.plans.collective import collective_resolution
from twinsift.plans.iterative import merge_until_stable


def words(prefix, num_words):
    return " ".join(f"{prefix}{i}" for i in range(num_words))


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_center_clusters_match_greedy_reference(request, session, odd_tables):
    bags = build_token_bags(read_table(odd_tables, "providers"), PROVIDERS)
    scores = matching_pairs(bags, 0.95)
    centers = []
    for key in sorted(bags):
        if not any((center, key) in scores for center in centers):
            centers.append(key)
    expected = {(center, center, None) for center in centers}
    for key in bags.keys() - set(centers):
        score, center = min(
            (-scores.get((min(key, center), max(key, center)), 0), center)
            for center in centers
        )
        expected.add((key, center, -score))
    assert sorted(
        center_clusters(request.getfixturevalue(session), odd_tables).collect()
    ) == sorted(expected)


def test_clusters_respect_review_constraints(spark, odd_tables):
    bags = build_token_bags(read_table(odd_tables, "customer_profiles"), CUSTOMERS)
    review_labels = {}
    for review in sorted(
        read_table(odd_tables, "match_reviews"), key=lambda review: review["review_id"]
    ):
        pair_ids = {review["left_id"], review["right_id"]} & bags.keys()
        if len(pair_ids) == 2 and review["is_match"] is not None:
            review_labels[tuple(sorted(pair_ids))] = review["is_match"]
    pair_labels = dict.fromkeys(matching_pairs(bags, 0.95), True) | review_labels
    actual = review_constrained_clusters(spark, odd_tables).collect()
    assert sorted(row.customer_id for row in actual) == sorted(bags)
    links = {pair for pair, is_linked in pair_labels.items() if is_linked}
    assert_respects_cannot_links(dict(actual), links, pair_labels.keys() - links)


def test_iterative_merge_runs_until_convergence(spark, odd_tables, tmp_path):
    # The first two records match. Only their merged record, which has both extra fields, matches the third.
    base_row = dict.fromkeys(read_table(odd_tables, "customer_profiles")[0]) | {
        "first_name": words("n", 20)
    }
    extra_fields = [
        {"email": "e"},
        {"phone": "p"},
        {"email": "e", "phone": "p", "status": "s1 s2"},
    ]
    rows = read_table(odd_tables, "customer_profiles")
    rows += [
        base_row | fields | {"customer_id": key}
        for key, fields in enumerate(extra_fields, start=7000)
    ]
    write_table(tmp_path, "customer_profiles", rows)

    clusters = {row["customer_id"]: [row] for row in rows}
    last_merge_iteration = dict.fromkeys(clusters, 0)
    for iteration in count(1):
        merged = [
            {
                column: next(
                    (row[column] for row in members if tokenize_value(row[column])),
                    None,
                )
                for column in members[0]
            }
            for members in (
                sorted(cluster, key=lambda row: row["customer_id"])
                for cluster in clusters.values()
            )
        ]
        if not (links := matching_pairs(build_token_bags(merged, CUSTOMERS), 0.95)):
            break
        for key, component_id in components(list(clusters), links).items():
            if key != component_id:
                clusters[component_id] += clusters.pop(key)
                last_merge_iteration[component_id] = iteration
    expected = [
        (row["customer_id"], key, last_merge_iteration[key])
        for key, cluster in clusters.items()
        for row in cluster
    ]
    assert (7002, 7000, 2) in expected
    assert sorted(merge_until_stable(spark, tmp_path).collect()) == sorted(expected)


def test_matches_propagate_between_providers_and_child_records(spark, tmp_path):
    # Providers 1 to 4 have a pairwise similarity of 0.8; provider 5 is dissimilar to all of them.
    names = {
        key: f"{words('n', 8)} {words(f'own{key}x', 2)}" for key in (1, 2, 3, 4)
    } | {5: "other", 6: None}
    write_table(
        tmp_path,
        "providers",
        [{"provider_id": key, "full_name": name} for key, name in names.items()],
    )
    # Providers 1 and 2 share an identifier, which merges their near-duplicate identifiers 12 and 13.
    # Provider 3 has an exact duplicate of identifier 13.
    shared_prefix = words("v", 9)
    identifiers = [
        (10, 1, "x"),
        (11, 2, "x"),
        (12, 1, f"{shared_prefix} a"),
        (13, 2, f"{shared_prefix} b"),
        (14, 3, f"{shared_prefix} b"),
    ]
    identifiers += [
        (15, 4, f"{shared_prefix} c"),
        (16, 5, "x"),
        (17, None, "y"),
        (18, 77, None),
    ]
    columns = ("identifier_id", "provider_id", "identifier_value")
    write_table(
        tmp_path,
        "provider_identifiers",
        [dict(zip(columns, row)) for row in identifiers],
    )
    # A shared location alone is not enough evidence to merge provider 4.
    locations = [
        (20, 1, f"{words('s', 4)} a"),
        (21, 3, f"{words('s', 4)} b"),
        (22, 4, f"{words('s', 4)} b"),
    ]
    columns = ("address_location_id", "provider_id", "facility_name")
    write_table(
        tmp_path, "provider_locations", [dict(zip(columns, row)) for row in locations]
    )

    actual = collective_resolution(spark, tmp_path).collect()
    clusters = defaultdict(set)
    for row in actual:
        clusters[row.cluster_id].add(row.record_id)
    assert {key: members for key, members in clusters.items() if len(members) > 1} == {
        1: {1, 2, 3},
        10: {10, 11, 16},
        12: {12, 13, 14},
        20: {20, 21, 22},
    }
    expected_counts = {
        "providers": 6,
        "provider_identifiers": 9,
        "provider_locations": 3,
    }
    assert Counter(row.entity_name for row in actual) == expected_counts
    assert {
        row.record_id for row in actual if row.text_cluster_id != row.record_id
    } == {11, 16, 14, 22}
