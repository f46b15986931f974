"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from twinsift.functions.text import quote_identifier
from twinsift.llm.jaccard_join import remove_near_duplicates
from twinsift.llm.jobs import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    packing_plan,
    load_training_labels,
)
from twinsift.llm.line_dedup import remove_duplicate_lines
from twinsift.llm.quality import QualityTrainer, filter_by_quality
from twinsift.llm.toxicity import fit_toxicity, remove_toxic_documents
from twinsift.scratch import materialize_with_cleanup
from twinsift.sources.inputs import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity grammar scores as toxic. Null and empty texts are kept."""
    return remove_toxic_documents(
        docs,
        fit_toxicity(docs, load_training_labels(spark, sf_dir, "toxic")),
        TOXICITY_THRESHOLD,
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on positive labels. Texts with no words are dropped."""
    positive_labels_df = load_training_labels(spark, sf_dir, "quality").filter(
        "label = 1"
    )
    return filter_by_quality(
        docs, QualityTrainer(docs, positive_labels_df).fit(), QUALITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. Documents that become blank as a result are dropped."""
    passthrough_struct = struct(
        *[quote_identifier(name) for name in docs.columns if name != "text"]
    )
    deduped_df = remove_duplicate_lines(
        docs.select("doc_id", "text", passthrough_struct.alias("others"))
    )
    filtered_df = deduped_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"(?U)\S")
    )
    result_df = filtered_df.select("text", "others.*").withColumn(
        "n_chars", length("text").cast("long")
    )
    return result_df.select(*map(quote_identifier, docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard similarity >= 0.8)."""
    return remove_near_duplicates(docs, width=5, threshold=0.8)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 1024 tokens."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
