"""Weighted MinHash and LSH banding for term vectors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from twinsift.kernels.batches import (
    Batches,
    entries,
    rebatch_by_size,
    matrix_to_list_array,
    row_offsets,
    values,
    rebatch_by_key,
)
from twinsift.kernels.cosines import sparse_cosines
from twinsift.kernels.keep import MatchReducer
from twinsift.kernels.scoring import LEFT, RIGHT, score_tiles


def with_band_paths(
    batches: Batches, columns: list[str], bands: int, band_length: int, seed: int
) -> Batches:
    """Drop empty vectors, select ``columns`` and append the concatenated ``paths`` of all bands."""
    for block in rebatch_by_size(_drop_empty_vectors(batches), 1024):
        paths = _compute_band_paths(block, range(bands), band_length, seed)
        yield block.select(columns).append_column("paths", matrix_to_list_array(paths))


def build_band_postings(
    batches: Batches, split_bucket_ids: np.ndarray, bands: int, band_length: int
) -> Batches:
    """Emit a posting per non-empty vector and ``band``, with ``tile`` set to the first unsplit bucket on its path."""
    split_index = pd.Index(np.unique(split_bucket_ids))
    valid_batches = (batch.filter(batch["id"].is_valid()) for batch in batches)
    for block in rebatch_by_size(_drop_empty_vectors(valid_batches), 2048):
        paths = _compute_band_paths(block, range(bands), band_length).reshape(
            len(block), bands, -1
        )
        depths = (
            (split_index.get_indexer(paths.ravel()) < 0)
            .reshape(paths.shape)
            .argmax(axis=2)
        )
        columns = dict(zip(block.schema.names, block.columns)) | {
            "reach": np.ones(len(block))
        }
        # All bands share the same root bucket. If it is not split, only the first band is needed.
        for band, depth in enumerate(depths.T[: bands if depths.any() else 1]):
            tile = paths[np.arange(len(block)), band, depth]
            yield pa.record_batch(
                columns
                | {"tile": tile, "band": np.full(len(block), band), "depth": depth}
            )


def score_buckets(
    batches: Batches,
    band_length: int,
    bucket_rows: int,
    keep: MatchReducer,
    carry: Sequence[str],
) -> Batches:
    """Split tiles along their ``band``, starting at ``depth``, and score query rows against indexed rows.

    A row on both sides acts as both a query and an indexed row. A tile that may need splitting
    contains all indexed rows of its bucket.
    """
    for batch in rebatch_by_key(batches, "tile"):
        bucket_ids = _split_buckets(batch, band_length, bucket_rows)
        side = values(batch, "side")
        query_indices = np.flatnonzero(side != RIGHT)
        indices = np.append(
            query_indices,
            np.flatnonzero(
                (side != LEFT) & np.isin(bucket_ids, bucket_ids[query_indices])
            ),
        )
        order = np.argsort(bucket_ids[indices], kind="stable")
        columns = {
            name: batch[name].take(indices[order])
            for name in ("reach", "terms", "weights", *carry)
        }
        tiles = columns | {
            "tile": bucket_ids[indices[order]],
            "side": np.where(order < len(query_indices), LEFT, RIGHT),
        }
        yield from score_tiles([pa.record_batch(tiles)], sparse_cosines, 0, keep, carry)


def _drop_empty_vectors(batches: Batches) -> Batches:
    return (
        batch.filter(batch["terms"].value_lengths().to_numpy() > 0) for batch in batches
    )


def _split_buckets(
    batch: pa.RecordBatch, band_length: int, bucket_rows: int
) -> np.ndarray:
    """Return each row's bucket id after splitting oversized, queried buckets as far as the band allows."""
    band, depth, side = (values(batch, name) for name in ("band", "depth", "side"))

    def needs_split(bucket_ids: np.ndarray) -> np.ndarray:
        return (
            (np.bincount(bucket_ids, side != LEFT) > bucket_rows)
            & (np.bincount(bucket_ids, side != RIGHT) > 0)
        )[bucket_ids]

    bucket_ids, paths = pd.factorize(values(batch, "tile"))[0], np.zeros(
        (len(batch), 1 + band_length), np.int64
    )
    should_split = needs_split(bucket_ids) & (depth < band_length)
    for band_id in np.unique(band[should_split]):
        mask = should_split & (band == band_id)
        paths[mask] = _compute_band_paths(
            batch.filter(mask), [int(band_id)], band_length
        )
    for level in range(band_length):
        split_mask = needs_split(bucket_ids) & (depth == level)
        bucket_ids, depth = (
            pd.factorize(bucket_ids + split_mask * paths[:, level + 1])[0],
            depth + split_mask,
        )
    return bucket_ids


def _compute_band_paths(
    batch: pa.RecordBatch, bands: Sequence[int], band_length: int, seed: int = 0
) -> np.ndarray:
    """Return one row per vector with a path per band: hashes of the band's first 0, 1, 2 ... weighted MinHashes.

    Each MinHash samples one of the vector's terms with probability proportional to its squared weight.
    Each ``seed`` selects a different set of hash functions.
    """
    row_indices, terms = entries(batch, "terms")
    offsets = row_offsets(row_indices, batch.num_rows)[:-1]
    squared_weights = entries(batch, "weights")[1].astype(np.float32) ** 2
    codes, hashes = pd.factorize(terms + seed)
    # Each key packs the term id into its low 32 bits and the term's current exponential draw into its high 32 bits.
    packed_keys = terms.astype("<i8")
    draws = np.empty_like(squared_weights)
    paths = np.zeros((max(bands) + 1, batch.num_rows, 1 + band_length), np.int64)
    for band in range(len(paths)):
        for depth in range(band_length):
            hashes = pd.util.hash_array(hashes + 1)
            if band not in bands:
                continue
            np.log(2.0**64 / (hashes + 1.0)).astype(np.float32).take(
                codes, out=draws, mode="clip"
            )
            # Non-negative floats sort like their bit patterns, so the minimum key holds the sampled term's id.
            np.divide(draws, squared_weights, out=packed_keys.view("<f4")[1::2])
            min_hashes = np.minimum.reduceat(packed_keys, offsets) & 0xFFFFFFFF
            paths[band, :, depth + 1] = pd.util.hash_array(
                paths[band, :, depth] + min_hashes + ((band + 1) << 32)
            )
    return np.hstack([paths[band] for band in bands])
