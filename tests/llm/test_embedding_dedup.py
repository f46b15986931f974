import math

import numpy as np
import pytest

from tests.llm.frames import create_df, with_conflicting_columns
from twinsift.kernels.graphs import find_component_roots
from twinsift.llm.embedding_dedup import GraphSettings, embedding_duplicates
from twinsift.llm.jobs import near_duplicate_embeddings


def search(spark, rows, settings=GraphSettings()):
    vectors_df = with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>, label int", rows)
    )
    return sorted(embedding_duplicates(vectors_df, 0.93, settings).collect())


@pytest.fixture(scope="module")
def planted():
    """Generate isolated vectors, pairs on both sides of the threshold, dense and sparse clusters, and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1500, 64))
    noise_scales = np.repeat([0.37, 0.08, 0.27, 0.0], [700, 600, 300, 50])[:, None]
    source_indices = np.concatenate(
        [np.arange(700), np.full(600, 700), np.full(300, 701), np.arange(50) % 5]
    )
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[source_indices]
            + noise_scales * rng.normal(size=(len(source_indices), 64)),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), adjacency


@pytest.mark.parametrize(
    ("session", "settings"),
    [("spark", GraphSettings()), ("tight", GraphSettings(shard_rows=128, overlap=2))],
)
def test_links_have_high_recall_and_no_false_positives(
    request, planted, session, settings
):
    rows, adjacency = planted
    ids, degrees, roots, is_kept, recall = map(
        np.array, zip(*search(request.getfixturevalue(session), rows, settings))
    )
    true_degrees = adjacency.sum(axis=1)
    true_roots = find_component_roots(len(ids), *np.nonzero(adjacency))
    measured_recall = np.mean(
        degrees[true_degrees > 0] / true_degrees[true_degrees > 0]
    )
    assert (
        (degrees <= true_degrees).all()
        and degrees.sum() % 2 == 0
        and degrees.sum() >= 0.97 * true_degrees.sum()
    )
    assert measured_recall >= 0.95 and recall[0] == pytest.approx(
        measured_recall, abs=0.02
    )
    assert np.mean(degrees[true_degrees == 1]) >= 0.93
    assert (true_roots[roots] == true_roots).all() and (is_kept == (ids == roots)).all()
    assert ((np.bincount(roots)[roots] > 1) == (degrees > 0)).all()


def test_recall_audit_of_sparse_graph_excludes_synthetic_vectors_from_output(spark):
    # Adjacent vectors on this circle are just below the threshold, so a synthetic vector between them links to both.
    circle_rows = [
        (vec_id, [math.cos(vec_id * math.pi / 8), math.sin(vec_id * math.pi / 8)], 0)
        for vec_id in range(16)
    ]
    assert search(spark, circle_rows) == [
        (vec_id, 0, vec_id, True, 1.0) for vec_id in range(16)
    ]


def test_raises_when_min_recall_is_unreachable(spark):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            np.random.default_rng(0).normal(size=(50, 64)).tolist()
        )
    ]
    with pytest.raises(RuntimeError, match="recall"):
        search(spark, rows, GraphSettings(shard_rows=128, beam=128, min_recall=1.01))


def test_handles_edge_case_rows(spark):
    matching_rows = [
        (vec_id, [x, 2 * x], 0)
        for vec_id, x in [(1, 1.0), (1, 1.0), (2, 1.0), (3, 1e-200), (4, 1e200)]
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 2.0],
        [math.nan, 2.0],
        [math.inf, 2.0],
    ] * 2
    unmatched_rows = [
        (5, [1.0, 2.0], 1),
        (6, [1.0, 2.0], None),
        (7, [1.0, 2.0], None),
        (8, [1.0, 2.0, 0.0], 0),
    ]
    unmatched_rows += [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, start=9)
    ]
    actual = search(spark, [*matching_rows, *unmatched_rows, (None, [1.0, 2.0], 0)])
    expected = [(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 3, 4)] + [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows
    ]
    assert [row[:4] for row in actual] == expected
    assert search(spark, []) == []


def test_unrelated_embeddings_are_all_kept(spark, small_tables):
    assert near_duplicate_embeddings(spark, small_tables).select(
        "n_links", "kept"
    ).distinct().collect() == [(0, True)]
