"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar works without training. Training on labels extends its lexicon with insults in the
corpus's languages, and calibrates the score against matched weight and text length.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expr,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from twinsift.kernels.batches import concat_batches, values
from twinsift.llm.corpus import (
    adaptive_join,
    limit_arrow_batch_size,
    deduplicate_labels,
    make_text_udf,
)
from twinsift.llm.kernels.clauses import (
    INSULT,
    STEM_LENGTHS,
    count_lexicon_entries,
    match_clauses,
    count_entries_per_document,
)
from twinsift.llm.toxicity_grammar import BASE_LEXICON, build_abuse_grammar
from twinsift.operators.frames import get_key_type, ensure_min_parallelism
from twinsift.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from twinsift.session import TASK_EDGES

NOISY_OR_ITERATIONS = 40
# The noisy-OR leak probability, and the sparsity penalty subtracted from each entry's expected count.
UNEXPLAINED, CREDIT_BY_CHANCE = 0.005, 0.2
# SQL expressions that derive the score's features from a text's matches.
FEATURE_EXPRS = ("1d", "ln(weight + 0.05)", "log1p(n_words / 100)")
DEFAULT_COEFFICIENTS = (0.0, 3.0, -1.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon mapping words and stems to roles and weights, and a coefficient for each of ``FEATURE_EXPRS``."""

    lexicon: dict[str, tuple[int, float]] = field(default_factory=BASE_LEXICON.copy)
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS

    def matches(self, spark: SparkSession) -> Column:
        match_fn = partial(
            match_clauses, grammar=build_abuse_grammar(), lexicon=self.lexicon
        )
        return_type = "struct<n_words long, matched_clauses long, weight double, worst_clause string>"
        return make_text_udf(spark, match_fn, return_type)(
            make_valid_utf8("text")
        ).alias("matches")

    def score(self) -> Column:
        logit = sum(
            expr(feature) * coefficient
            for feature, coefficient in zip(FEATURE_EXPRS, self.coefficients)
        )
        return (
            when(col("weight") > 0, 1 / (1 + exp(-logit))).otherwise(0.0).alias("score")
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``matched_clauses`` and the lowercased ``worst_clause``.

    Scores the full text, without a shuffle. Texts with no match, including null or empty ones,
    score 0. Ties for the worst clause go to the last one. Returns one row per input row, even for
    null or duplicate ids, and ignores other columns.
    """
    matched = documents.select("doc_id", model.matches(documents.sparkSession)).select(
        "doc_id", "matches.*"
    )
    return matched.select("doc_id", model.score(), "matched_clauses", "worst_clause")


def remove_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    matched = documents.select(
        struct("*").alias("row"), model.matches(documents.sparkSession)
    )
    return (
        matched.select("row", "matches.*")
        .filter(model.score() < threshold)
        .select("row.*")
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labelled_rows: int = 40_000
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled_rows`` of ``labels`` (``doc_id``, ``label``), sampled by id hash.

    Examples are deduplicated by text and label, and all their words and stems are lexicon candidates.
    Returns the untrained model unless both classes are present.
    """
    spark = documents.sparkSession
    sampled_labels = (
        deduplicate_labels(labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled_rows)
    )
    examples = adaptive_join(
        documents.select("doc_id", "text"), sampled_labels, "doc_id", rows_per_key=1
    )
    examples = examples.groupBy("doc_id", "label").agg(
        F.max(make_valid_utf8("text")).alias("text")
    )
    examples = examples.groupBy("label", "text").agg(F.min("doc_id").alias("doc_id"))
    examples, metrics = materialize_with_metrics(examples, toxic_share=avg("label"))
    if metrics["toxic_share"] in (None, 0, 1):
        return ToxicityModel()
    examples = ensure_min_parallelism(examples)
    lexicon = dict(BASE_LEXICON)
    for entry, weight in _learn_insult_weights(
        examples, metrics["toxic_share"]
    ).items():
        role, base_weight = lexicon.get(entry, (INSULT, 0.0))
        lexicon[entry] = role, max(weight, base_weight)
    matched = examples.select("label", ToxicityModel(lexicon).matches(spark)).select(
        "label", "matches.*"
    )
    # Materialize before filtering, or the UDF would run twice per task and leave a second Python worker on every core.
    rows = (
        materialize(matched.drop("worst_clause"))
        .filter("weight > 0")
        .selectExpr("label", *FEATURE_EXPRS)
        .collect()
    )
    training_data = np.array(sorted(rows)).reshape(-1, 1 + len(FEATURE_EXPRS))
    return ToxicityModel(lexicon, _calibrate(training_data[:, 1:], training_data[:, 0]))


def _learn_insult_weights(examples: DataFrame, toxic_rate: float) -> dict[str, float]:
    """Learn weights for words and stems that predict toxicity, excluding those that merely co-occur with insults."""
    limit_arrow_batch_size(examples.sparkSession)
    counts = examples.mapInArrow(
        count_lexicon_entries, "entry string, uses long, toxic_uses long, texts long"
    )
    counts = counts.groupBy("entry").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )
    excess_rate = (col("toxic_uses") / (col("uses") + 1) - toxic_rate) / (
        1 - toxic_rate
    )
    correlated_entries = materialize(
        counts.filter((col("texts") >= 2) & (excess_rate >= 0.4))
    )
    candidates = _drop_redundant_stems(correlated_entries).selectExpr(
        "entry", "uses", "toxic_uses / (uses + 20) AS cause"
    )
    schema = f"doc_id {get_key_type(examples, 'doc_id')}, entry string, times long"
    occurrences = examples.filter("label = 1").mapInArrow(
        count_entries_per_document, schema
    )
    insults = (
        _fit_noisy_or(adaptive_join(occurrences, candidates, "entry"))
        .filter("cause >= 0.05")
        .collect()
    )
    return {
        entry: round(min(1.0, 4 * cause_prob), 4)
        for entry, cause_prob in sorted(insults)
    }


def _drop_redundant_stems(candidates: DataFrame) -> DataFrame:
    """Drop stems whose toxic occurrences nearly all come from one longer entry, e.g. "path" from "pathetic"."""
    stem_exprs = ", ".join(f"left(entry, {length}) || '*'" for length in STEM_LENGTHS)
    stem_counts = candidates.selectExpr(
        f"explode(array_remove(array({stem_exprs}), entry)) AS entry", "toxic_uses"
    )
    max_counts = stem_counts.groupBy("entry").agg(
        F.max("toxic_uses").alias("most_by_one")
    )
    return candidates.join(max_counts, "entry", "left").filter(
        "coalesce(most_by_one, 0) < 0.8d * toxic_uses"
    )


def _fit_noisy_or(occurrences: DataFrame) -> DataFrame:
    """Estimate the probability that one occurrence of each entry makes a text toxic, using EM with a sparse prior.

    Entries in the same toxic text explain each other away. This suppresses rare words in a toxic text
    with many near-duplicates, which raw counts would misclassify as insults.

    ``occurrences`` holds the count (``times``) of each ``entry`` per toxic ``doc_id``, the entry's count
    across all texts (``uses``) and its initial probability (``cause``). A probability of 0 stays 0 and
    contributes nothing, so its rows are dropped. Once the remaining rows fit in a single task, that
    task runs the remaining iterations, with the same result.
    """
    for remaining_iterations in range(NOISY_OR_ITERATIONS, 0, -1):
        occurrences, row_count = materialize_with_count(occurrences)
        if row_count <= TASK_EDGES.of(occurrences.sparkSession):
            single_group = occurrences.withColumn(
                "passes", lit(remaining_iterations)
            ).groupBy("passes")
            return single_group.applyInArrow(
                _run_final_em_iterations, "entry string, cause double"
            )
        doc_probs = occurrences.groupBy("doc_id").agg(
            expr("-expm1(sum(times * log1p(-cause))) AS explained")
        )
        expected_count = F.sum(
            col("times") * col("cause") / (col("explained") + UNEXPLAINED)
        )
        cause_prob = ((expected_count - CREDIT_BY_CHANCE) / (F.max("uses") + 1)).alias(
            "cause"
        )
        cause_probs = (
            adaptive_join(occurrences, doc_probs, "doc_id")
            .groupBy("entry")
            .agg(cause_prob)
            .filter("cause > 0")
        )
        occurrences = adaptive_join(occurrences.drop("cause"), cause_probs, "entry")
    return cause_probs


def _run_final_em_iterations(table: pa.Table) -> pa.Table:
    rows = concat_batches(
        table.sort_by([("doc_id", "ascending"), ("entry", "ascending")]).to_batches()
    )
    doc_indices, entry_indices = (
        rows.column(name).dictionary_encode().indices.to_numpy()
        for name in ("doc_id", "entry")
    )
    entries = rows.take(np.unique(entry_indices, return_index=True)[1])
    term_counts = values(rows, "times")
    cause_probs = values(entries, "cause")
    total_counts = values(entries, "uses")
    for _ in range(values(rows, "passes")[0]):
        doc_probs = -np.expm1(
            np.bincount(
                doc_indices, term_counts * np.log1p(-cause_probs[entry_indices])
            )
        )
        expected_counts = cause_probs * np.bincount(
            entry_indices, term_counts / (doc_probs[doc_indices] + UNEXPLAINED)
        )
        cause_probs = np.maximum(expected_counts - CREDIT_BY_CHANCE, 0) / (
            total_counts + 1
        )
    return pa.table({"entry": entries.column("entry"), "cause": cause_probs})


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards the default coefficients, so small samples have little effect."""
    prior = coefficients = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (probs - labels) + coefficients - prior
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + np.eye(len(prior)), gradient
        )
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return tuple(coefficients.round(6).tolist())
