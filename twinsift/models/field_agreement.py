"""An unsupervised match model (Fellegi and Sunter, 1969), fitted by expectation-maximization.

A pair's *agreement* pattern has one character per field: '1' if the values are equal, '0' if they differ
and '?' if either is missing. Spark counts the pairs per pattern. Fitting uses only those counts, of which
there are at most three to the power of the number of fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from twinsift.sources.tables import Table

MAX_FIELDS = 12
MAX_ITERATIONS = 500


def agreement(left_values: str, right_values: str) -> Column:
    """Return the agreement pattern for two arrays of field values, treating null as missing."""
    return expr(
        f"array_join(zip_with({left_values}, {right_values}, (a, b) -> string(int(a = b))), '', '?')"
    )


@dataclass(frozen=True)
class AgreementModel:
    """Models the log odds of a match as ``prior`` plus an agreement or disagreement weight per field."""

    fields: Sequence[str]
    prior: float
    agree: Sequence[float]
    disagree: Sequence[float]

    @classmethod
    def learn(cls, pairs: DataFrame, fields: Sequence[str]) -> AgreementModel:
        if len(fields) > MAX_FIELDS:
            raise ValueError(
                f"At most {MAX_FIELDS} fields can be compared, not {len(fields)}"
            )
        patterns = sorted(pairs.groupBy("agreement").count().collect())
        counts = np.array([count for _, count in patterns], float)
        pattern_matrix = np.array(
            [list(pattern) for pattern, _ in patterns], str
        ).reshape(-1, len(fields))
        agree_mask = pattern_matrix == "1"
        disagree_mask = pattern_matrix == "0"

        def estimate_agreement_rates(weights: np.ndarray) -> np.ndarray:
            return (weights @ agree_mask + 1) / (
                weights @ (agree_mask | disagree_mask) + 2
            )

        # The initial values only assume that matches (m) mostly agree and non-matches (u) mostly do not.
        match_rate = 0.5
        m_probs = np.full(len(fields), 0.9)
        u_probs = np.full(len(fields), 0.2)
        posteriors = np.zeros(len(counts))
        for _ in range(MAX_ITERATIONS):
            prior = np.log(match_rate / (1 - match_rate))
            agree_weights = np.log(m_probs / u_probs)
            disagree_weights = np.log((1 - m_probs) / (1 - u_probs))
            prev_posteriors = posteriors
            posteriors = 1 / (
                1
                + np.exp(
                    -(
                        prior
                        + agree_mask @ agree_weights
                        + disagree_mask @ disagree_weights
                    )
                )
            )
            if np.allclose(prev_posteriors, posteriors):
                break
            match_rate = (counts @ posteriors + 1) / (counts.sum() + 2)
            m_probs = estimate_agreement_rates(counts * posteriors)
            u_probs = estimate_agreement_rates(counts * (1 - posteriors))
        return cls(
            list(fields),
            float(prior),
            agree_weights.tolist(),
            disagree_weights.tolist(),
        )

    @classmethod
    def load(cls, table: Table) -> AgreementModel:
        rows = (
            table.read()
            .orderBy("position")
            .select("field", "prior", "agree", "disagree")
            .collect()
        )
        fields, priors, agree_weights, disagree_weights = map(list, zip(*rows))
        return cls(fields, priors[0], agree_weights, disagree_weights)

    def save(self, table: Table) -> None:
        weights = {"field": self.fields, "agree": self.agree, "disagree": self.disagree}
        arrow_table = pa.table({"position": range(len(self.fields)), **weights})
        table.overwrite(
            table.spark.createDataFrame(arrow_table).withColumn(
                "prior", lit(self.prior)
            )
        )

    def probability(self, pattern_col: str = "agreement") -> Column:
        weight_exprs = [
            f"CASE substr({pattern_col}, {position}, 1) WHEN '1' THEN {agree_weight}D WHEN '0' THEN {disagree_weight}D ELSE 0 END"
            for position, (agree_weight, disagree_weight) in enumerate(
                zip(self.agree, self.disagree), start=1
            )
        ]
        return expr(f"1 / (1 + exp(-({self.prior}D + {' + '.join(weight_exprs)})))")
