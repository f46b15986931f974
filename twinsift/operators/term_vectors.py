"""Sparse unit vectors of token counts, with terms globally ordered by ascending document frequency."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from twinsift.kernels.batches import rebatch_by_size
from twinsift.kernels.bundles import INFREQUENT_TERM_CODE
from twinsift.kernels.weighing import build_term_vectors
from twinsift.operators.copies import DuplicateGroups
from twinsift.operators.tiles import POSTING_BYTES
from twinsift.scratch import materialize_with_metrics

VECTOR_COLUMNS = "terms array<bigint>, weights array<double>, mass_from array<float>"
# Maximum root mean square term count for vectors to be considered short. Affects query plans, never results.
SHORT_VECTOR_TERMS = 128
MAX_LISTED_TERMS = 200_000


@dataclass(frozen=True)
class TermVectors:
    """Sparse term vectors, one per duplicate group.

    In addition to the group's columns, ``rows`` contains its distinct ``terms``, their ``weights``, and the
    squared suffix norm at each term (``mass_from``). The ``frequent`` terms are dictionary-encoded for shuffles.
    """

    rows: DataFrame
    count: int
    term_count: int
    are_short: bool
    frequent: Broadcast

    @classmethod
    def store(cls, df: DataFrame, frequent_terms: Broadcast) -> TermVectors:
        vectors, metrics = materialize_with_metrics(
            df,
            count=F.count("*"),
            terms=expr("coalesce(sum(size(terms)), 0)"),
            mean_square=expr("coalesce(avg(pow(size(terms), 2)), 0)"),
        )
        return cls(
            vectors,
            metrics["count"],
            metrics["terms"],
            metrics["mean_square"] <= SHORT_VECTOR_TERMS**2,
            frequent_terms,
        )

    @property
    def mean_terms(self) -> float:
        return max(self.term_count, 1) / max(self.count, 1)

    @property
    def posting_bytes(self) -> float:
        """Estimated in-memory size of one posting, in bytes."""
        return POSTING_BYTES + 16 * self.mean_terms

    def having(self, selected_df: DataFrame) -> TermVectors:
        """Return the vectors whose ``id`` is in ``selected_df``, with its other columns added."""
        return self.store(self.rows.join(selected_df, "id"), self.frequent)

    def without(self, excluded_df: DataFrame) -> TermVectors:
        return self.store(self.rows.join(excluded_df, "id", "left_anti"), self.frequent)


@dataclass(frozen=True)
class TermOrder:
    """A global term order based on the document frequencies of the most common terms.

    Any fixed order produces the same matches; sorting rare terms first is only an optimization. It is
    therefore enough to track terms above a minimum share of all occurrences, which bounds their number.
    """

    holders: Broadcast
    vector_count: int
    frequent: Broadcast

    @classmethod
    def learn(cls, term_groups: DuplicateGroups) -> TermOrder:
        spark = term_groups.groups.sparkSession
        frequency_cutoff = max(
            term_groups.measures["occurrences"] // MAX_LISTED_TERMS, 1
        )
        term_counts = (
            term_groups.groups.selectExpr("explode(array_distinct(terms)) AS term")
            .groupBy("term")
            .count()
            .where(f"count > {frequency_cutoff}")
            .toArrow()
        )
        doc_freqs = pd.Series(
            term_counts["count"].to_numpy(), index=term_counts["term"].to_numpy()
        )
        frequent_terms = doc_freqs.nlargest(INFREQUENT_TERM_CODE).index
        return cls(
            spark.sparkContext.broadcast(doc_freqs),
            term_groups.count,
            spark.sparkContext.broadcast(frequent_terms),
        )

    def vectors(self, term_groups: DuplicateGroups) -> TermVectors:
        """Build a vector for each group by weighting and sorting its terms."""
        doc_freqs = self.holders
        vector_count = self.vector_count
        groups = term_groups.groups.drop("fingerprint")
        schema = StructType(
            [
                *groups.drop("terms", "weights").schema,
                *StructType.fromDDL(VECTOR_COLUMNS),
            ]
        )

        def vectorize_batches(batches):
            return (
                build_term_vectors(batch, doc_freqs.value, vector_count)
                for batch in rebatch_by_size(batches, 2048)
            )

        return TermVectors.store(
            groups.mapInArrow(vectorize_batches, schema), self.frequent
        )
