"""Test estimation and sampling jobs against exact results."""

from collections import Counter

import pytest

from tests.expected import (
    matching_pairs,
    collect_row_counts,
    build_token_bags,
    tokenize_value,
)
from tests.made_up import read_table, write_table
from twinsift.entities import CORE_ENTITIES, PROVIDERS
from twinsift.plans.quality import column_profile
from twinsift.plans.reviews import SCORE_BANDS, review_sample


def test_column_profile(spark, odd_tables):
    profile = column_profile(spark, odd_tables).collect()
    tables = {
        entity.name: read_table(odd_tables, entity.name) for entity in CORE_ENTITIES
    }
    assert sorted(row[:2] for row in profile) == sorted(
        (name, column) for name in tables for column in tables[name][0]
    )
    for row in profile:
        values = [record[row.column_name] for record in tables[row.entity_name]]
        texts = [value for value in values if isinstance(value, str)]
        blank_count = sum(not tokenize_value(text) for text in texts)
        assert row[2:6] == (
            len(values),
            values.count(None),
            blank_count,
            max(map(len, texts), default=None),
        )
        assert row.distinct_estimate == pytest.approx(
            len(set(map(repr, values)) - {"None"}), rel=0.05, abs=2
        )


def test_review_sample_is_stratified_by_band_and_independent_of_row_order(
    spark, odd_tables, tmp_path
):
    providers = read_table(odd_tables, "providers")
    scores = matching_pairs(build_token_bags(providers, PROVIDERS), SCORE_BANDS[0])
    bands = {
        pair: max(band for band in SCORE_BANDS if score >= band)
        for pair, score in scores.items()
    }
    band_sizes = Counter(bands.values())
    sample = collect_row_counts(review_sample(spark, odd_tables))
    assert sample <= Counter(
        (*pair, band, scores[pair], band_sizes[band]) for pair, band in bands.items()
    )
    assert Counter(row[2] for row in sample) == {
        band: min(size, 50) for band, size in band_sizes.items()
    }
    write_table(tmp_path, "providers", reversed(providers))
    assert collect_row_counts(review_sample(spark, tmp_path)) == sample


def test_full_size_review_sample_includes_all_pairs(spark, odd_tables):
    scores = matching_pairs(
        build_token_bags(read_table(odd_tables, "providers"), PROVIDERS), 0.95
    )
    sample_df = review_sample(spark, odd_tables, bands=[0.95], size=len(scores))
    assert collect_row_counts(sample_df.select("left_id", "right_id")) == Counter(
        scores.keys()
    )
