"""Shared helpers for the corpus operators: row keys, the held-out fold, and running kernels as text UDFs."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    crc32,
    expr,
    greatest,
    lit,
    octet_length,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from twinsift.llm.kernels.texts import map_slices
from twinsift.operators.skew import lookup
from twinsift.scratch import materialize_with_metrics

Built = TypeVar("Built")

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
NUM_FOLDS = 5
MAX_ID = 2**63 - 1


def row_key() -> Column:
    """Return a key that identifies a document even with duplicate or null ids. Keys sort by id, nulls last."""
    sort_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return struct(sort_id.alias("id"), xxhash64("text").alias("version")).alias(
        "row_key"
    )


def held_out() -> Column:
    """Flag documents in the 20% holdout, whose labels are excluded from training. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False)
    ).alias("held_out")


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``. Other labels are dropped, and conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def adaptive_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "inner",
    rows_per_key: int | None = None,
) -> DataFrame:
    """Materialize ``table`` and estimate its size, then join, broadcasting it if small and salting skewed keys."""
    table, metrics = materialize_with_metrics(table, weight=estimate_table_size(table))
    return lookup(rows, table, on, how, rows_per_key, metrics["weight"])


def estimate_table_size(table: DataFrame) -> Column:
    """Return an aggregate that estimates table size in 8-byte values, each counted as one narrow row."""

    def estimate_size(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return sum(
                estimate_size(value[field.name], field.dataType) for field in data_type
            )
        if isinstance(data_type, ArrayType):
            return greatest(size(value), lit(1))
        return (
            greatest(ceil(octet_length(value) / 8), lit(1))
            if data_type == StringType()
            else lit(1)
        )

    return coalesce(
        F.sum(
            sum(
                estimate_size(col(field.name), field.dataType) for field in table.schema
            )
        ),
        lit(0),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it, since batches use off-heap executor memory."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that maps a slice of texts to one value per text."""
    limit_arrow_batch_size(spark)
    return arrow_udf(lambda texts: map_slices(kernel, texts), result_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for an object built once per Python worker and reused across tasks, along with its caches."""
    cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        if "built" not in cache.value:
            cache.value["built"] = factory(*cache.value["arguments"])
        return cache.value["built"]

    return get_or_create


def is_finite_vector(vector_col: str) -> Column:
    """Check that a vector is non-empty and has no null, infinite or NaN components."""
    return expr(
        f"size({vector_col}) > 0 AND forall({vector_col}, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
