"""Kernels that build word shingle sets from a batch of texts, split them into segments and compare them exactly."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa

from twinsift.kernels.batches import Batches, to_list_array, row_offsets, values
from twinsift.kernels.graphs import find_component_roots
from twinsift.llm.kernels.texts import (
    SPACE,
    UPPER,
    from_byte_buffers,
    splitmix64,
    to_byte_buffers,
    iter_row_slices,
    find_byte_runs,
    hash_spans,
    lengths_to_offsets,
    expand_groups,
)

LOWERCASE_TABLE = (np.arange(256) + 32 * UPPER).astype(np.uint8)
BAND_GROWTH = Fraction(3, 2)
# Fraction of extra segments beyond the pigeonhole minimum, so that frequent segments can be skipped.
SPARE_SHARE = 0.15
MATRIX_CELLS = 4 << 20
# Flags in the low bits of a screening key: it is from the document's secondary band; it is known to be shared.
GUEST, KNOWN_SHARED = 1, 2


@dataclass(frozen=True)
class Segments:
    """All segments of a batch of sets. ``slots`` maps each of ``shingles`` to a segment index in the other fields."""

    rows: np.ndarray
    guest: np.ndarray
    spare: np.ndarray
    keys: np.ndarray
    slots: np.ndarray
    shingles: np.ndarray


class Shingling:
    """Converts texts to shingle sets and partitions the shingle universe for each band of set sizes.

    A pair is matched in the band of its smaller set. Each set is therefore indexed in its primary band,
    and also in the band below (its secondary or ``guest`` band) if a similar set could be that small.
    """

    def __init__(self, width: int, threshold: Fraction):
        self.width = width
        self.above = threshold.numerator
        self.below = threshold.denominator
        band_edges = [1]
        while band_edges[-1] < 2**31:
            band_edges.append(ceil(band_edges[-1] * max(BAND_GROWTH, 1 / threshold)))
        self.largest = np.array(band_edges[1:]) - 1
        min_segments = self._needed(
            self.largest, self.largest * self.below // self.above
        )
        self.segment_counts = (
            np.ceil(min_segments * (1 + SPARE_SHARE)).astype(np.int64) + 2
        )

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return each set's size, 128-bit digest, segment count and slack per band.

        A set can only have a match in a band if its number of shared segments exceeds the slack.
        """
        rows, shingles = self._sets(texts)
        sizes = np.bincount(rows, minlength=len(texts))
        digests = np.zeros((2, len(texts)), np.uint64)
        np.add.at(digests[0], rows, shingles)
        np.add.at(digests[1], rows, splitmix64(shingles))
        _, counts, min_segments = (
            column.reshape(2, len(texts)) for column in self._bands(sizes)
        )
        columns = [
            sizes,
            *digests.view(np.int64),
            counts.sum(axis=0),
            *np.maximum(counts - min_segments, 0),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "high", "low", "segments", "slack", "guest_slack"]
        )

    def screening_keys(
        self, batches: Batches, buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield truncated segment keys grouped by bucket. Repeats of a key are bucketed by document to avoid skew."""
        for ids, segments in self._segment_batches(batches):
            order = np.argsort(segments.keys)
            keys, doc_ids = segments.keys[order], ids[segments.rows[order]]
            is_duplicate = np.append(False, keys[1:] == keys[:-1])
            flags = GUEST * segments.guest[order] + KNOWN_SHARED * (
                is_duplicate | np.roll(is_duplicate, -1)
            )
            short_keys = (keys >> 34 << 2).astype(np.int32) | flags.astype(np.int32)
            bucket = (
                np.where(is_duplicate, splitmix64(doc_ids), keys) % buckets
            ).astype(np.int32)
            order = np.argsort(bucket.astype(np.int64) << 32 | segments.rows[order])
            bucket_ids, sizes = np.unique(bucket, return_counts=True)
            list_columns = [
                to_list_array(lengths_to_offsets(sizes), column[order])
                for column in (short_keys, doc_ids)
            ]
            yield pa.record_batch(
                [bucket_ids, *list_columns], names=["bucket", "keys", "owners"]
            )

    def postings(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield one row per segment with its shingles. XORing a key with a shingle gives the key without it."""
        for ids, segments in self._segment_batches(batches):
            segment_shingles = segments.shingles[np.argsort(segments.slots)].view(
                np.int64
            )
            columns = {
                "doc_id": ids[segments.rows],
                "guest": segments.guest,
                "spare": segments.spare,
                "key": segments.keys.view(np.int64),
                "shingles": to_list_array(
                    row_offsets(segments.slots, len(segments.keys)), segment_shingles
                ),
            }
            yield pa.record_batch(columns)

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Link each matched document in a tile to the root of its connected component, which is a ``host`` row."""
        ids, left_rows, right_rows, _ = self._compare(tile)
        root = ids[find_component_roots(len(ids), left_rows, right_rows)]
        return pa.table({"left_id": root[root != ids], "right_id": ids[root != ids]})

    def every_link(self, tile: pa.Table) -> pa.Table:
        """Return all similar pairs in a tile, with ``left_id < right_id``."""
        ids, left_rows, right_rows, similarity = self._compare(tile)
        min_ids, max_ids = np.sort([ids[left_rows], ids[right_rows]], axis=0)
        return pa.table(
            {"left_id": min_ids, "right_id": max_ids, "similarity": similarity}
        ).filter(min_ids < max_ids)

    def _compare(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Compute the exact Jaccard similarity between a tile's ``host`` rows (left) and its other rows (right).

        Returns all document ids, then the left row, right row and similarity of each pair that meets the threshold.
        """
        tile = tile.sort_by([("host", "descending")])
        n_left = int(tile["host"].to_numpy().sum())
        rows, shingles = self._exact_sets(tile["text"].combine_chunks())
        sizes = np.bincount(rows, minlength=len(tile))
        intersection = _count_intersections(rows, shingles, n_left, len(tile))
        union = sizes[:n_left, None] + sizes[n_left:] - intersection
        similar = np.nonzero(self.below * intersection >= self.above * union)
        return (
            tile["doc_id"].to_numpy(),
            similar[0],
            n_left + similar[1],
            intersection[similar] / union[similar],
        )

    def _needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between similar sets of these sizes, plus one."""
        return (self.below - self.above) * (size + other_size) // (
            self.below + self.above
        ) + 1

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's band, segment count and minimum segment count: primary bands first, then secondary."""
        primary = np.searchsorted(self.largest, sizes)
        secondary = np.searchsorted(self.largest, -(-sizes * self.above // self.below))
        bands = np.concatenate([primary, secondary])
        max_match_sizes = np.concatenate(
            [sizes * self.below // self.above, self.largest[secondary]]
        )
        counts = self.segment_counts[bands] * np.concatenate(
            [sizes > 0, secondary < primary]
        )
        return bands, counts, self._needed(np.tile(sizes, 2), max_match_sizes)

    def _segment_batches(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, Segments]]:
        for batch in batches:
            for row_slice in iter_row_slices(batch.column("text")):
                segments = self._segments(batch.column("text")[row_slice])
                if len(segments.keys):
                    yield values(batch, "doc_id")[row_slice], segments

    def _segments(self, texts: pa.Array) -> Segments:
        rows, shingles = self._sets(texts)
        bands, counts, min_segments = self._bands(
            np.bincount(rows, minlength=len(texts))
        )
        in_secondary = counts[rows + len(texts)] > 0
        set_ids = np.append(rows, rows[in_secondary] + len(texts))
        shingles = np.append(shingles, shingles[in_secondary])
        slots = (
            lengths_to_offsets(counts)[set_ids]
            + (shingles >> 1).view(np.int64) % counts[set_ids]
        )
        parent_sets, positions = expand_groups(counts)
        keys = splitmix64(bands[parent_sets] << 40 | positions)
        np.bitwise_xor.at(keys, slots, shingles)
        spare = 2 * counts - min_segments
        return Segments(
            parent_sets % len(texts),
            parent_sets >= len(texts),
            spare[parent_sets],
            keys,
            slots,
            shingles,
        )

    def _windows(
        self, rows: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return each shingle's row index and its words by position. A short text gives one zero-padded shingle."""
        counts = np.bincount(rows)
        shingle_rows, positions = expand_groups(
            np.maximum(counts - self.width + 1, counts > 0)
        )
        starts = lengths_to_offsets(counts)[shingle_rows] + positions
        lengths = counts[shingle_rows]
        return shingle_rows, (
            words.take(starts + i, mode="clip") * (i < lengths)
            for i in range(self.width)
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of each text's distinct shingles."""
        data, offsets = to_byte_buffers(texts)
        rows, starts, ends = find_byte_runs(~SPACE[data], offsets)
        rows, words_by_position = self._windows(
            rows, hash_spans(LOWERCASE_TABLE[data], starts, ends)
        )
        shingles = np.zeros(len(rows), np.uint64)
        for words in words_by_position:
            shingles = splitmix64(shingles + words)
        return _distinct(rows, shingles, shingles + splitmix64(rows))

    def _exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_sets``, but dictionary-encode the shingles within this batch instead of hashing them."""
        data, offsets = to_byte_buffers(texts)
        in_word = ~SPACE[data]
        rows, starts, ends = find_byte_runs(in_word, offsets)
        tokens = from_byte_buffers(
            LOWERCASE_TABLE[data[in_word]], lengths_to_offsets(ends - starts)
        )
        rows, words_by_position = self._windows(
            rows, tokens.dictionary_encode().indices.to_numpy() + 1
        )
        shingles = np.zeros(len(rows), np.int64)
        for words in words_by_position:
            shingles = (
                pa.array(shingles << 32 | words)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        return _distinct(rows, shingles, rows << 32 | shingles)


def count_shared_keys(bundles: pa.Table) -> pa.Table:
    """For each document and band, count the keys in this bucket that also occur in another document."""
    keys, doc_ids = (
        bundles[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "owners")
    )
    order = np.argsort(keys)
    keys = keys[order]
    is_duplicate = np.append(False, keys[1:] >> 2 == keys[:-1] >> 2)
    is_shared = is_duplicate | np.roll(is_duplicate, -1) | (keys & KNOWN_SHARED > 0)
    occurrences = pa.table(
        {"doc_id": doc_ids[order[is_shared]], "guest": keys[is_shared] & GUEST > 0}
    )
    counts = occurrences.group_by(["doc_id", "guest"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "shared"})


def _distinct(
    rows: np.ndarray, shingles: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keep_mask = np.ones(len(keys), bool)
    keep_mask[order[1:][np.diff(keys[order]) == 0]] = False
    return rows[keep_mask], shingles[keep_mask]


def _count_intersections(
    rows: np.ndarray, shingles: np.ndarray, n_left: int, row_count: int
) -> np.ndarray:
    """Count the shingles each of the first ``n_left`` rows shares with each remaining row, via 0/1 matrix products."""
    present = np.zeros((2, len(shingles)), bool)
    present[(rows < n_left).astype(int), shingles] = True
    on_both_sides = present.all(axis=0)
    is_shared = on_both_sides[shingles]
    rows = rows[is_shared]
    columns = (np.cumsum(on_both_sides) - 1)[shingles[is_shared]]
    intersections = np.zeros((n_left, row_count - n_left), np.int64)
    column_count = int(on_both_sides.sum())
    chunk_size = max(MATRIX_CELLS // row_count, 1)
    for start in range(0, column_count, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros(
            (row_count, min(chunk_size, column_count - start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (matrix[:n_left] @ matrix[n_left:].T).astype(np.int64)
    return intersections
