"""Two search methods that vectorize combined text and generate duplicate candidates."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from twinsift.entities import REPORT_THRESHOLDS
from twinsift.functions.text import terms
from twinsift.operators.nearest import nearest_records
from twinsift.operators.vector_search import VectorIndex, filter_valid_vectors


@dataclass(frozen=True)
class TokenSearch:
    """Search by cosine similarity of token counts. No model is required.

    Results are exact for scores at or above ``exact_from``, or the entity's threshold if that is lower,
    so report counts and gold tables have no approximation error. For long texts, use None to search hash buckets only.
    """

    exact_from: float | None = min(REPORT_THRESHOLDS)
    name: str = "token"

    def with_vectors(self, df: DataFrame) -> DataFrame:
        return df.withColumn("vector", terms("combined_data"))

    def candidates(
        self, index: DataFrame, num_results: int, threshold: float | None
    ) -> DataFrame:
        exact_threshold = self.exact_from and min(self.exact_from, threshold or 1.0)
        return nearest_records(
            index.withColumnRenamed("vector", "terms"),
            num_results,
            exact_threshold,
            ["combined_data"],
        )


@dataclass(frozen=True)
class ModelSearch:
    """Approximate search by cosine similarity of text embeddings.

    ``with_vectors`` adds a ``vector`` of dimension ``width`` to rows with ``id`` and ``combined_data``.
    ``name`` is included in the index table name so that embeddings from different models are never mixed.
    """

    name: str
    with_vectors: Callable[[DataFrame], DataFrame]
    width: int = 1024

    def candidates(
        self, index: DataFrame, num_results: int, threshold: float | None
    ) -> DataFrame:
        vectors = filter_valid_vectors(
            index, "id", "vector", self.width, "combined_data"
        )
        return VectorIndex.build(vectors).nearest(num_results, ["combined_data"])


def sanitize_model_name(model_name: str) -> str:
    """Normalize a model name for use in a table name."""
    return re.sub(r"[^a-z0-9]+", "_", model_name.lower())


SearchMethod = TokenSearch | ModelSearch
DEFAULT_SEARCH = TokenSearch()
