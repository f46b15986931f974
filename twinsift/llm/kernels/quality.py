"""Text statistics and per-partition training aggregates for the quality classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from twinsift.kernels.batches import Batches, matrix_to_list_array, values
from twinsift.llm.kernels.texts import (
    DIGIT,
    LOWER,
    NON_ASCII,
    SPACE,
    UPPER,
    byte_set,
    splitmix64,
    to_byte_buffers,
    find_byte_runs,
    hash_spans,
)

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "exclamations",
    "short_words",
    "long_words",
    "letterless_words",
    "stutters",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "unfinished_lines",
)
LETTER = UPPER | LOWER | NON_ASCII
PUNCTUATION = byte_set(b".,;:'\"()-")
EXCLAMATION = byte_set(b"!?")
SYMBOL = ~(LETTER | DIGIT | SPACE | PUNCTUATION | EXCLAMATION)
SENTENCE_END_BYTES = byte_set(b'.!?"\r') | NON_ASCII
SCORE_BINS = 512


def compute_text_statistics(texts: pa.Array) -> pa.Array:
    """Compute the language-agnostic ``STATISTICS`` of each text, as log-scaled sizes and square roots of ratios."""
    data, offsets = to_byte_buffers(texts)

    def count(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts))

    def count_bytes(byte_class: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_class[data]), offsets))

    def count_duplicates(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(rows << 40 | (hashes >> 24).astype(np.int64))
        return count(keys[1:][keys[1:] == keys[:-1]] >> 40)

    rows, starts, ends = find_byte_runs(~SPACE[data], offsets)
    line_rows, line_starts, line_ends = find_byte_runs(data != ord("\n"), offsets)
    lengths = ends - starts
    hashes = hash_spans(data, starts, ends)
    has_letter = LETTER[data[starts]] | LETTER[data[(starts + ends) // 2]]
    trigrams = splitmix64(
        splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    )
    n_words, n_lines, n_visible = (
        np.maximum(n, 1) for n in (count(rows), count(line_rows), count(rows, lengths))
    )
    sizes = [count(rows), n_visible / n_words, n_visible / n_lines]
    ratios = [
        *(
            count_bytes(byte_class) / n_visible
            for byte_class in (UPPER, DIGIT, SYMBOL, PUNCTUATION, EXCLAMATION)
        ),
        count(rows[has_letter & (lengths <= 3)]) / n_words,
        count(rows[lengths > 20]) / n_words,
        count(rows[~has_letter]) / n_words,
        count(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])])
        / n_words,
        count_duplicates(rows, hashes) / n_words,
        count_duplicates(
            rows[2:][rows[2:] == rows[:-2]], trigrams[rows[2:] == rows[:-2]]
        )
        / n_words,
        count_duplicates(line_rows, hash_spans(data, line_starts, line_ends)) / n_lines,
        count(line_rows[~SENTENCE_END_BYTES[data[line_ends - 1]]]) / n_lines,
    ]
    return matrix_to_list_array(
        np.vstack([np.log1p(sizes), np.sqrt(ratios)]).T.astype(np.float32)
    )


@dataclass(frozen=True)
class QualityScorer:
    """Additive model that scores a text by how far each statistic lies above or below the trusted-text baseline."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def undecided(cls, centre: np.ndarray, scale: np.ndarray) -> QualityScorer:
        return cls(centre, scale, np.zeros(1 + 2 * len(STATISTICS)))

    def features(self, statistics: pa.Array) -> np.ndarray:
        deviations = (
            statistics.flatten().to_numpy().reshape(-1, len(STATISTICS)) - self.centre
        ) / self.scale
        ramps = np.clip((np.hstack([deviations, -deviations]) - 1) / 5, 0, 1)
        return np.hstack([np.ones((len(ramps), 1)), ramps])

    def scores(self, statistics: pa.Array) -> pa.Array:
        has_words = statistics.flatten().to_numpy()[:: len(STATISTICS)] > 0
        return pa.array(sigmoid(self.features(statistics) @ self.weights) * has_words)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        return self.scores(compute_text_statistics(texts))

    def training_sums(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Aggregate the score sum, gradient, curvature and score histogram for trusted rows and for all rows."""
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            all_features = self.features(batch.column("statistics"))
            for subset, features in (
                ("trusted", all_features[values(batch, "trusted")]),
                ("all", all_features),
            ):
                logits = features @ self.weights
                scores = sigmoid(logits)
                gradients = features * (scores * (1 - scores))[:, None]
                bins = ((np.arctan(logits / 4) / np.pi + 0.5) * SCORE_BINS).astype(int)
                batch_sums = {
                    "scores": scores.sum(keepdims=True),
                    "gradient": gradients.sum(axis=0),
                    "curvature": (gradients.T @ features).ravel(),
                    "histogram": np.bincount(bins, minlength=SCORE_BINS),
                }
                for name, batch_sum in batch_sums.items():
                    sums[f"{subset} {name}"] = (
                        sums.get(f"{subset} {name}", 0.0) + batch_sum
                    )
        if sums:
            yield pa.record_batch({"name": list(sums), "sums": list(sums.values())})


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
