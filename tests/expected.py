"""Reference implementations that compute expected job output with DuckDB SQL or brute-force Python."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import regex


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or Arrow table has the expected column names, types and rows, ignoring row order."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        expected_values = expected[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            expected_values = [
                value and pytest.approx(value, rel=0, abs=1e-11, nan_ok=True)
                for value in expected_values
            ]
        assert actual[field.name].to_pylist() == expected_values, field.name


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def tokenize_value(value):
    text = (
        ""
        if value is None
        else str(np.float32(value) if isinstance(value, float) else value)
    )
    return regex.findall(r"[\p{L}0-9]+", text.lower())


def build_token_bags(rows, entity):
    return {
        row[entity.key]: Counter(
            token
            for name in entity.content_columns(list(row))
            for token in tokenize_value(row[name])
        )
        for row in rows
    }


def cosine(left, right):
    dot = sum(count * right[token] for token, count in left.items())
    return dot and round(
        dot / (math.hypot(*left.values()) * math.hypot(*right.values())), 9
    )


def matching_pairs(bags, threshold):
    scored_pairs = (
        ((a, b), cosine(bags[a], bags[b])) for a, b in combinations(sorted(bags), 2)
    )
    return {pair: score for pair, score in scored_pairs if score >= threshold}


def components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_respects_cannot_links(labels, links, cannot_links):
    assert all(labels[a] != labels[b] for a, b in cannot_links)
    assert (
        components(labels, [(a, b) for a, b in links if labels[a] == labels[b]])
        == labels
    )
    forbidden_merges = {frozenset((labels[a], labels[b])) for a, b in cannot_links}
    assert all(
        labels[a] == labels[b] or frozenset((labels[a], labels[b])) in forbidden_merges
        for a, b in links
    )


def _select_top_k(ids, score_rows, num_results):
    top_k = {}
    for record_id, scores in zip(ids, score_rows):
        scores = scores.round(9)
        for index in np.argsort(-scores, kind="stable")[:num_results]:
            if ids[index] != record_id:
                top_k[record_id, ids[index]] = scores[index]
    return top_k


def exact_candidates(bags, num_results):
    """Return the brute-force top-k cosine neighbours as {(record_id, neighbour_id): score}."""
    ids, inverted_index = sorted(bags), defaultdict(list)
    norms = np.array([math.hypot(*bags[record_id].values()) or 1 for record_id in ids])
    for index, record_id in enumerate(ids):
        for token, count in bags[record_id].items():
            inverted_index[token].append((index, count))
    inverted_index = {
        token: np.array(postings).T for token, postings in inverted_index.items()
    }

    def compute_scores(index):
        dot_products = np.zeros(len(ids))
        for token, count in bags[ids[index]].items():
            dot_products[inverted_index[token][0]] += count * inverted_index[token][1]
        return dot_products / norms / norms[index]

    return _select_top_k(ids, map(compute_scores, range(len(ids))), num_results)


def unit_vectors(rows, key):
    vectors = {row[key]: np.array(row["embedding"] or [], float) for row in rows}
    valid_vectors = {
        record_id: vector
        for record_id, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    return {
        record_id: vector / np.linalg.norm(vector)
        for record_id, vector in sorted(valid_vectors.items())
        if vector.any()
    }


def exact_vector_candidates(vectors, num_results):
    matrix = np.array(list(vectors.values()))
    return _select_top_k(
        list(vectors), (matrix @ vector for vector in matrix), num_results
    )


def recall(retrieved_pairs, exact_scores, min_score):
    relevant_pairs = [
        pair for pair, score in exact_scores.items() if score >= min_score
    ]
    return (
        sum(pair in retrieved_pairs for pair in relevant_pairs) / len(relevant_pairs)
        if relevant_pairs
        else 1.0
    )


def f1(outcomes):
    """Compute the F1 score from (predicted, actual) pairs."""
    counts = Counter(outcomes)
    return (
        2
        * counts[True, True]
        / (2 * counts[True, True] + counts[True, False] + counts[False, True])
    )
