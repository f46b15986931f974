import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.expected import components
from twinsift.kernels.batches import rebatch_by_size, rebatch_by_key
from twinsift.kernels.cells import find_nearest_cells
from twinsift.kernels.cosines import sparse_cosines
from twinsift.kernels.graphs import find_component_roots
from twinsift.kernels.keep import ScoreBlock, best, keep_first_by
from twinsift.kernels.weighing import build_term_vectors
from twinsift.operators.edit_distance import alignments

deterministic_settings = settings(derandomize=True, database=None, deadline=None)


def split_into_batches(keys, batch_size):
    return pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)


@deterministic_settings
@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 5))
def test_rebatch_by_key_preserves_rows_without_splitting_groups(keys, batch_size):
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(split_into_batches(keys, batch_size), "key")
    ]
    assert sum(batches, []) == keys
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


@deterministic_settings
@given(st.integers(0, 30), st.integers(1, 9), st.integers(1, 9))
def test_rebatch_by_size_preserves_rows(row_count, input_size, output_size):
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_size(
            split_into_batches(range(row_count), input_size), output_size
        )
    ]
    assert sum(batches, []) == list(range(row_count))
    assert all(len(batch) == output_size for batch in batches[:-1])


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_root_is_smallest_node_in_component(edges):
    roots = find_component_roots(31, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == components(range(31), edges)


def test_sparse_cosines_match_dense_matrix_product():
    rng = np.random.default_rng(1)
    bags = [sorted(rng.zipf(1.3, rng.integers(0, 15)) % 5000) for _ in range(300)]
    vectors = build_term_vectors(
        pa.record_batch({"terms": bags}), pd.Series({1: 200, 2: 100}), len(bags)
    )
    term_counts = np.array(
        [np.bincount(np.array(bag, int), minlength=5000) for bag in bags]
    )
    unit_vectors = term_counts / np.maximum(
        np.linalg.norm(term_counts, axis=1, keepdims=True), 1
    )
    np.testing.assert_allclose(
        sparse_cosines(vectors.slice(100), vectors),
        unit_vectors[100:] @ unit_vectors.T,
        atol=1e-12,
    )


def test_ties_break_by_smaller_id_despite_floating_point_error():
    cosines = np.array([[0.5 + 1e-15, 0.5, 0.9, 0.5 - 1e-15, 0.99]])
    ids = np.array([40, 30, 50, 20, 10])
    block = ScoreBlock(
        pa.record_batch({"id": ids}),
        np.array([0]),
        np.arange(5),
        cosines,
        cosines < 0.95,
    )
    assert sorted(ids[best(2)(block)["right"]]) == [20, 50]
    assert list(ids[keep_first_by("id")(block)["right"]]) == [20]


def test_wide_beam_search_finds_nearest_cell():
    rng = np.random.default_rng(2)
    vectors, coarse_codebook, fine_codebook = rng.normal(size=(3, 6, 5))
    centroids = (coarse_codebook[:, None] + fine_codebook).reshape(-1, 5)
    cells, residuals = find_nearest_cells(vectors, [coarse_codebook, fine_codebook], 6)
    assert (
        cells[:, 0].tolist()
        == np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(1).tolist()
    )
    np.testing.assert_allclose(residuals, vectors - centroids[cells[:, 0]])


@settings(deterministic_settings, max_examples=2000)
@given(
    st.integers(0, 14),
    st.lists(
        st.tuples(st.integers(0, 15), st.integers(0, 1), st.booleans()), max_size=3
    ),
)
def test_at_least_one_alignment_matches_after_edits(length, edits):
    text = edited = "abcdefghijklmn"[:length]
    for position, delete_count, has_insertion in edits:
        edited = (
            edited[:position] + "x" * has_insertion + edited[position + delete_count :]
        )
    shorter, longer = sorted([text, edited], key=len)

    def segment_matches(segment, shift):
        start, end = (
            len(shorter) * boundary // (len(edits) + 2)
            for boundary in (segment, segment + 1)
        )
        return shorter[start:end] == longer[max(start + shift, 0) : max(end + shift, 0)]

    candidates = [
        alignment
        for alignment in alignments(len(edits))
        if alignment.growth == len(longer) - len(shorter)
    ]
    assert any(
        segment_matches(alignment.first, alignment.first_shift)
        and segment_matches(alignment.second, alignment.second_shift)
        for alignment in candidates
    )
