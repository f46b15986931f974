"""Input table readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from twinsift.entities import BUILT_IN, Entity
from twinsift.operators.clustering import cluster_records
from twinsift.operators.skew import join_pair_records
from twinsift.operators.token_index import TokenIndex, tokenize_records
from twinsift.sources.inputs import has_input, read_input

REVIEWS_TABLE = "match_reviews"


def get_available_entities(spark: SparkSession, data_dir: str) -> list[Entity]:
    """Return the built-in entities that have a table in ``data_dir``."""
    entities = [
        entity
        for entity in BUILT_IN.values()
        if has_input(spark, data_dir, entity.name)
    ]
    if not entities:
        raise FileNotFoundError(f"{data_dir} holds no entity table")
    return entities


def read_tokenized(
    spark: SparkSession, data_dir: str, entity: Entity, *columns: Column | str
) -> DataFrame:
    return tokenize_records(read_input(spark, data_dir, entity.name), entity, *columns)


def read_clustered(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw records and assign each a ``cluster_id`` using the entity's threshold."""
    records = read_input(spark, data_dir, entity.name)
    index = TokenIndex(tokenize_records(records, entity, *records.columns))
    return cluster_records(index, entity.threshold).select(
        *records.columns, "cluster_id"
    )


def read_valid_reviews(
    spark: SparkSession, data_dir: str, customers: DataFrame
) -> DataFrame:
    """Read the labelled reviews of two distinct known customers, joined to both customers' columns."""
    labelled = read_input(spark, data_dir, REVIEWS_TABLE).filter(
        "is_match IS NOT NULL AND left_id != right_id"
    )
    return join_pair_records(
        labelled.select("review_id", "left_id", "right_id", "is_match"), customers
    )
