"""Dense record embeddings learned from a table's own tokens, for use when no pretrained model is available.

Uses random indexing (Kanerva et al., 2000). Each token maps to a fixed random vector derived from
its 64-bit hash, and a record is the weighted sum of its distinct token vectors. Only the weights are
learned: they measure how discriminative a token is, based on its document frequency.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twinsift.kernels.weighing import project_to_dense
from twinsift.operators.frames import get_key_type
from twinsift.operators.skew import lookup
from twinsift.operators.weighted_scores import compute_document_frequencies
from twinsift.sources.tables import Table

# A token that was seen at most once is often a typo, so it gets less than the full weight of 1.
UNSEEN_WEIGHT = 0.5


@dataclass(frozen=True)
class RecordEmbedder:
    """Embeds records using a stored ``weight`` for each ``term`` seen in multiple records."""

    WIDTH: ClassVar[int] = 64

    table: Table

    def learn(self, records: DataFrame) -> None:
        """Store each term's weight: the square root of its IDF relative to that of a term seen in one record."""
        record_count = max(records.count(), 1)
        weight_expr = (
            f"sqrt(log1p({record_count} / holders) / log1p({record_count})) AS weight"
        )
        self.table.overwrite(
            compute_document_frequencies(records).selectExpr("term", weight_expr)
        )

    def embed(self, records: DataFrame) -> DataFrame:
        """Return ``id``, ``token_count`` and a unit-length ``embedding`` for each record that has ``terms``."""
        weights = self.table.read()
        record_terms = records.selectExpr(
            "id",
            "bigint(size(terms)) AS token_count",
            "explode(array_distinct(terms)) AS term",
        )
        weighted_records = (
            lookup(record_terms, weights, "term", "left", table_rows=weights.count())
            .fillna(UNSEEN_WEIGHT, "weight")
            .groupBy("id", "token_count")
            .agg(expr("sort_array(collect_list(struct(term, weight))) AS entries"))
            .selectExpr(
                "id",
                "token_count",
                "entries.term AS terms",
                "entries.weight AS weights",
            )
        )

        def add_embedding(batches):
            for batch in batches:
                yield batch.select(["id", "token_count"]).append_column(
                    "embedding", project_to_dense(batch)
                )

        return weighted_records.mapInArrow(
            add_embedding,
            f"id {get_key_type(records)}, token_count bigint, embedding array<float>",
        )
