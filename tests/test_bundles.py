"""Test lossless compression of shuffle data in large searches."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.expected import collect_row_counts
from tests.made_up import create_terms_df
from twinsift.kernels import bundles
from twinsift.kernels.weighing import build_term_vectors
from twinsift.operators.nearest import nearest_records
from twinsift.session import BUNDLE_THRESHOLD_BYTES

TERM_HASHES = np.random.default_rng(0).integers(-(2**63), 2**63, 300)


def vectors(num_rows):
    rng = np.random.default_rng(1)
    bags = [np.sort(rng.choice(TERM_HASHES, key % 40)) for key in range(num_rows)]
    batch = pa.record_batch(
        {
            "id": np.arange(num_rows),
            "part": np.arange(num_rows, dtype=np.int32) % 3,
            "terms": bags,
        }
    )
    return pa.Table.from_batches(
        [
            build_term_vectors(batch, pd.Series({0: 9}), num_rows).drop_columns(
                "mass_from"
            )
        ]
    )


@pytest.mark.parametrize("listed", [0, 200, 300])
def test_bundle_round_trip_preserves_and_sorts_vectors(monkeypatch, listed):
    monkeypatch.setattr(bundles, "GATHERED_BYTES", 20_000)
    monkeypatch.setattr(bundles, "RESTORED_ROWS", 70)
    table = vectors(1000)
    frequent_terms = pd.Index(TERM_HASHES[:listed])
    unpacked = bundles.unpack_bundles(
        bundles.pack_bundles(table.to_batches(90), frequent_terms),
        [("id", "descending")],
        frequent_terms,
    )
    assert (
        pa.Table.from_batches(unpacked).to_pylist()
        == table.drop_columns("part").to_pylist()[::-1]
    )


def test_bundles_meet_minimum_compression_ratio():
    table = vectors(5000)
    assert (
        sum(
            batch.nbytes
            for batch in bundles.pack_bundles(table.to_batches(), pd.Index(TERM_HASHES))
        )
        < table.nbytes / 7
    )


@pytest.mark.parametrize(("exact_from", "key"), [(0.75, "string(id)"), (None, "id")])
def test_bundled_search_returns_same_candidates(spark, task_inputs, exact_from, key):
    session = spark.newSession()
    rng = random.Random(0)
    bags = {
        record_id: Counter(f"w{rng.randrange(25)}" for _ in range(record_id % 9))
        for record_id in range(400)
    }
    records_df = create_terms_df(session, bags).selectExpr(f"{key} AS id", "terms")
    expected = collect_row_counts(nearest_records(records_df, 4, exact_from))
    session.conf.set(BUNDLE_THRESHOLD_BYTES.setting, "1")
    assert collect_row_counts(nearest_records(records_df, 4, exact_from)) == expected
    assert any("bundle" in df.columns for df in task_inputs)


def test_lists_round_trip_and_equal_length_list_offsets_are_compressed():
    notes = [None, [], [None]] * 2000
    table = pa.table(
        {"id": [0] * 6000, "part": [0] * 6000, "path": [[0]] * 6000, "notes": notes}
    )
    (packed,) = bundles.pack_bundles(table.to_batches(), None)
    unpacked = pa.Table.from_batches(
        bundles.unpack_bundles([packed], [("id", "ascending")], None)
    )
    assert unpacked.to_pylist() == table.drop_columns("part").to_pylist()
    (packed,) = bundles.pack_bundles(table.drop_columns("notes").to_batches(), None)
    assert packed.nbytes < len(table) / 3
