"""Jobs that run the corpus operators on the tables in a data directory, using production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from twinsift.llm.corpus import held_out
from twinsift.llm.embedding_dedup import embedding_duplicates
from twinsift.llm.jaccard_join import jaccard_components
from twinsift.llm.line_dedup import remove_duplicate_lines
from twinsift.llm.packing import chunk_documents, pack_chunks
from twinsift.llm.quality import QualityTrainer
from twinsift.llm.tokenization import (
    decode_tokens,
    encode_texts,
    read_ranks,
    tokenize,
    vocabulary_path,
)
from twinsift.llm.top_k import exact_top_k
from twinsift.llm.toxicity import fit_toxicity, score_toxicity
from twinsift.sources.inputs import read_input

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
MAX_SEQUENCE_TOKENS = 1024


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load one column of the ``labels`` table as ``label``, excluding held-out documents."""
    return (
        read_input(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon learned from the training labels."""
    documents = read_input(spark, data_dir, "documents")
    scores = score_toxicity(
        documents,
        fit_toxicity(documents, load_training_labels(spark, data_dir, "toxic")),
    )
    return scores.select(
        "doc_id",
        held_out(),
        "score",
        _predict_label(TOXICITY_THRESHOLD),
        "matched_clauses",
        "worst_clause",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using training documents labelled as good for the positive examples."""
    positives = load_training_labels(spark, data_dir, "quality").filter("label = 1")
    trainer = QualityTrainer(read_input(spark, data_dir, "documents"), positives)
    model = trainer.fit()
    prior = lit(model.prior).alias("class_prior")
    return trainer.scores(model).select(
        "doc_id", held_out(), "score", _predict_label(QUALITY_THRESHOLD), prior
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from every document."""
    return remove_duplicate_lines(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence assignment of each document chunk, with a checksum in place of its token ids."""
    encoded = tokenize(
        documents.select("doc_id", "text"),
        vocabulary_path("byte_bpe_50k.json", tokenizer_dir),
    )
    chunks = chunk_documents(encoded, MAX_SEQUENCE_TOKENS)
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunk_metadata, MAX_SEQUENCE_TOKENS)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing_plan(read_input(spark, data_dir, "documents"), tokenizer_dir)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 digests of both results."""
    ranks = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return decode_tokens(encode_texts(documents, ranks), ranks).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_input(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_duplicates(
        read_input(spark, data_dir, "embeddings"), threshold=0.93
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return exact_top_k(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
