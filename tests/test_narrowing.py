"""Tests for per-task scoring of large exact-join tiles, checked against brute-force pairwise cosines."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from twinsift.kernels import narrowing, ranking
from twinsift.kernels.keep import best, make_bidirectional, keep_all_pairs
from twinsift.kernels.scoring import BOTH, LEFT, RIGHT, blocks, find_candidate_ranges
from twinsift.kernels.weighing import build_term_vectors


def build_single_tile(bags, sides):
    """Return one unsplit tile of postings and the pairwise cosine matrix for bags of term IDs."""
    vectors = build_term_vectors(
        pa.record_batch({"terms": list(map(sorted, bags))}),
        pd.Series({0: 9, 1: 5}),
        len(bags),
    )
    constant_values = {
        "tile": 0,
        "reach": 1.0,
        "next_term": 0,
        "path": pa.scalar([], pa.list_(pa.int32())),
    }
    columns = {
        name: pa.repeat(value, len(bags)) for name, value in constant_values.items()
    }
    columns |= {
        "id": np.arange(len(bags)),
        "side": np.repeat(sides, len(bags) // len(sides)),
    }
    term_counts = np.array([np.bincount(bag, minlength=100) for bag in bags])
    unit_vectors = term_counts / np.linalg.norm(term_counts, axis=1, keepdims=True)
    return (
        pa.record_batch(
            columns | {name: vectors[name] for name in ("terms", "weights")}
        ),
        unit_vectors @ unit_vectors.T,
    )


def listed(batches):
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


@pytest.mark.parametrize("sides", [[BOTH], [LEFT, RIGHT]])
@pytest.mark.parametrize("threshold", [0.6, 0.75, 1.0])
@pytest.mark.parametrize("posting_pairs", [0.01, narrowing.POSTING_PAIRS])
def test_every_match_is_found_once_at_any_split_depth(
    monkeypatch, sides, threshold, posting_pairs
):
    monkeypatch.setattr(narrowing, "POSTING_PAIRS", posting_pairs)
    monkeypatch.setattr(narrowing, "STEP_POSTINGS", 500)
    rng = np.random.default_rng(0)
    random_bags = [
        rng.integers(60, size=rng.integers(1, 9)).tolist() for _ in range(1200)
    ]
    tile, cosines = build_single_tile(
        [
            bag if key % 6 else [*range(90, 97), bag[0]]
            for key, bag in enumerate(random_bags)
        ],
        sides,
    )
    pairs = np.argwhere(np.triu(cosines.round(9) >= threshold, 1))
    expected = [
        (a, b, round(cosines[a, b], 9))
        for a, b in pairs
        if sides == [BOTH] or a < 600 <= b
    ]
    actual = listed(narrowing.score_postings([tile], threshold, keep_all_pairs, ["id"]))
    assert sorted((min(a, b), max(a, b), score) for a, b, score in actual) == expected


def test_tile_of_dissimilar_records_skips_exhaustive_scoring(monkeypatch):
    monkeypatch.setattr(
        narrowing, "sparse_cosines", lambda *_: pytest.fail("A whole block was scored")
    )
    rng = np.random.default_rng(1)
    tile, cosines = build_single_tile(
        [rng.choice(40, 8, replace=False).tolist() for _ in range(3000)], [BOTH]
    )
    actual = listed(narrowing.score_postings([tile], 0.75, keep_all_pairs, ["id"]))
    assert len(actual) == np.triu(cosines.round(9) >= 0.75, 1).sum() > 0


@pytest.mark.parametrize("key", [int, str])
def test_prefilter_keeps_top_k_distinct_pairs_per_record(monkeypatch, key):
    monkeypatch.setattr(ranking, "STEP_PAIRS", 300)
    id_pairs = np.random.default_rng(2).integers(30, size=(3000, 2)).tolist()
    rows = [
        {"left_id": key(a), "right_id": key(b), "score": (a * b % 5 - 2) / 2}
        for a, b in id_pairs
    ]
    top_k_batches = list(
        ranking.prefilter_top_k(pa.Table.from_pylist(rows).to_batches(70), 3)
    )
    ranked_pdf = (
        pd.DataFrame(rows)
        .drop_duplicates()
        .sort_values(["score", "right_id"], ascending=[False, True])
    )
    assert listed(top_k_batches) == sorted(
        ranked_pdf.groupby("left_id").head(3).itertuples(index=False, name=None)
    )


def test_blocks_cover_candidate_pairs_with_bounded_overhead():
    tile_ids = np.repeat(np.arange(20), 900)
    sides = np.tile(np.repeat([LEFT, RIGHT], [100, 800]), 20)
    starts, ends = find_candidate_ranges(tile_ids, sides, np.ones(len(tile_ids)), 0.75)
    same_tile_masks = [
        tile_ids[left_indices, None] == tile_ids[right_indices]
        for left_indices, right_indices in blocks(starts, ends)
    ]
    assert sum(mask.sum() for mask in same_tile_masks) == 20 * 100 * 800
    assert sum(mask.size for mask in same_tile_masks) <= 1.2 * 20 * 100 * 800


@pytest.mark.parametrize("sides", [[BOTH], [LEFT, RIGHT]])
@pytest.mark.parametrize("id_count", [3000, 7])
def test_kernel_prunes_matches_outside_top_k(sides, id_count):
    rng = np.random.default_rng(3)
    is_self_join = sides == [BOTH]
    tile, cosines = build_single_tile(
        [rng.integers(18, size=9).tolist() for _ in range(3000)], sides
    )
    tile = tile.drop_columns("id").append_column(
        "id", pa.array(np.arange(3000) % id_count)
    )
    left, right = np.nonzero(cosines.round(9) >= 0.75)
    left, right = (
        indices[left != right if is_self_join else (left < 1500) & (right >= 1500)]
        for indices in (left, right)
    )
    ids = {"left_id": left % id_count, "right_id": right % id_count}
    all_matches = pa.record_batch(ids | {"score": cosines[left, right].round(9)})
    pair_selector = make_bidirectional(best(3)) if is_self_join else best(3)
    output_batches = list(
        narrowing.score_postings(
            [tile], 0.75, pair_selector, ["id"], length=3, mutual=is_self_join
        )
    )
    assert listed(ranking.prefilter_top_k(output_batches, 3)) == listed(
        ranking.prefilter_top_k([all_matches], 3)
    )
    if id_count == len(tile):
        assert sum(map(len, output_batches)) < len(all_matches) / 2
