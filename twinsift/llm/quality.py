"""Positive-unlabelled (PU) quality classifier, trained on trusted documents and the unlabelled corpus.

It minimises the non-negative risk of Kiryo et al. (2017) under the sigmoid loss,

    prior * loss(trusted as positive) + max(0, loss(corpus as negative) - prior * loss(trusted as negative)),

where the class prior, the fraction of high-quality documents in the corpus, comes from best bin estimation
(Garg et al., 2021). Text features are extracted once, and each training pass aggregates over all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from twinsift.llm.corpus import make_text_udf
from twinsift.llm.kernels.quality import (
    STATISTICS,
    QualityScorer,
    compute_text_statistics,
)
from twinsift.scratch import materialize_with_metrics

# Base L2 regularization strength. It doubles at FEW_TRUSTED trusted documents and increases further with fewer.
RIDGE, FEW_TRUSTED = 3e-5, 2000
STEP = 1.5
# Lower bound on the standardization scale, for features with near-zero variance among trusted documents.
MIN_SCALE = 0.04


@dataclass(frozen=True)
class QualityModel:
    scorer: QualityScorer
    prior: float

    def score(self, spark: SparkSession) -> Column:
        return make_text_udf(spark, self.scorer.score_texts, "double")("text").alias(
            "score"
        )


class QualityTrainer:
    """Trains on materialized corpus features, using the ``doc_id`` values in ``trusted`` as positive labels.

    Null, duplicate and unknown ids in ``trusted`` have no effect, and other columns are ignored.
    """

    def __init__(self, documents: DataFrame, trusted: DataFrame):
        features_udf = make_text_udf(
            documents.sparkSession, compute_text_statistics, "array<float>"
        )
        features = documents.select("doc_id", features_udf("text").alias("statistics"))
        labels = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
        trusted_features = [
            when(col("trusted"), col("statistics")[i]) for i in range(len(STATISTICS))
        ]
        self.rows, self.summary = materialize_with_metrics(
            features.join(labels, "doc_id", "left").fillna({"trusted": False}),
            trusted=count_if("trusted"),
            centre=array(
                *[coalesce(avg(value), lit(0.0)) for value in trusted_features]
            ),
            scale=array(
                *[
                    greatest(stddev_pop(value), lit(MIN_SCALE))
                    for value in trusted_features
                ]
            ),
        )

    def fit(self, passes: int = 10, prior: float | None = None) -> QualityModel:
        """Minimise the risk with Gauss-Newton steps, re-estimating the prior on each pass unless it is provided.

        With no trusted documents, training is skipped and any text containing a word scores 0.5.
        """
        scorer = QualityScorer.undecided(
            np.array(self.summary["centre"]), np.array(self.summary["scale"])
        )
        class_prior = prior or 0.5
        trusted_count = self.summary["trusted"]
        ridge = RIDGE * (1 + FEW_TRUSTED / max(trusted_count, 1))
        for iteration in range(passes if trusted_count else 0):
            trusted_means, corpus_means = self._averages(scorer)
            if iteration and prior is None:
                class_prior = estimate_prior(
                    trusted_means["histogram"], corpus_means["histogram"], trusted_count
                )
            gradient = ridge * scorer.weights - class_prior * trusted_means["gradient"]
            if corpus_means["scores"][0] >= class_prior * trusted_means["scores"][0]:
                gradient += (
                    corpus_means["gradient"] - class_prior * trusted_means["gradient"]
                )
            curvature = corpus_means["curvature"].reshape(
                len(gradient), -1
            ) + ridge * np.eye(len(gradient))
            scorer = replace(
                scorer,
                weights=scorer.weights - STEP * np.linalg.solve(curvature, gradient),
            )
        return QualityModel(scorer, class_prior)

    def scores(self, model: QualityModel) -> DataFrame:
        """Score the training corpus like ``score_quality``, reusing its features instead of rereading the text."""
        scorer = model.scorer
        score_udf = arrow_udf(lambda features: scorer.scores(features), "double")
        return self.rows.select("doc_id", score_udf("statistics").alias("score"))

    def _averages(self, scorer: QualityScorer) -> list[dict[str, np.ndarray]]:
        """Average the training sums over the trusted set and over the full corpus. The result has a fixed size."""
        partial_sums = self.rows.drop("doc_id").mapInArrow(
            scorer.training_sums, "name string, sums array<double>"
        )
        totals = (
            partial_sums.select("name", posexplode("sums"))
            .groupBy("name", "pos")
            .sum("col")
            .collect()
        )
        sums: dict[str, dict[str, list[float]]] = {"trusted": {}, "all": {}}
        for name, _, total in sorted(totals):
            group, metric = name.split()
            sums[group].setdefault(metric, []).append(total)
        return [
            {
                metric: np.array(group[metric]) / sum(group["histogram"])
                for metric in group
            }
            for group in sums.values()
        ]


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each document's full text; higher is better.

    Null, empty or blank text scores 0. Each input row produces one output row, even with a null or duplicate id.
    """
    return documents.select("doc_id", model.score(documents.sparkSession))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(model.score(documents.sparkSession) >= threshold)


def estimate_prior(
    trusted_histogram: np.ndarray, corpus_histogram: np.ndarray, trusted_count: int
) -> float:
    """Estimate the fraction of high-quality documents in the corpus from normalized score histograms.

    Above a score that low-quality documents do not reach, the corpus tail mass is ``prior`` times the
    trusted tail mass. The estimate is reduced by its margin of error, because overestimating the
    prior would let low-quality documents pass.
    """
    trusted_tail = np.cumsum(trusted_histogram[::-1])
    corpus_tail = np.cumsum(corpus_histogram[::-1])
    valid_bins = trusted_tail >= 0.5
    ratios = corpus_tail[valid_bins] / trusted_tail[valid_bins]
    errors = np.sqrt(
        (1.01 - trusted_tail[valid_bins]) / trusted_tail[valid_bins] / trusted_count
    )
    best_bin = np.argmin(ratios + 2 * errors)
    return float(
        np.clip(ratios[best_bin] * (1 - min(2 * errors[best_bin], 0.25)), 0.01, 0.99)
    )
