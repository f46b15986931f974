"""Read input tables. Each is stored in the data directory as ``<name>.parquet``, either a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.sources import files
from twinsift.sources.schemas import SCHEMAS, column_types


class SchemaMismatchError(ValueError):
    """Raised when a table's column names, order or types differ from its declared schema."""


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, input_path(data_dir, name))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(input_path(data_dir, name))


def read_validated_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate that the merged schema of its files exactly matches the declared one, if any."""
    df = spark.read.option("mergeSchema", True).parquet(input_path(data_dir, name))
    validate_schema(name, df)
    return df


def validate_schema(name: str, df: DataFrame) -> None:
    if name in SCHEMAS:
        validate_columns(name, df.dtypes, column_types(name))


def validate_columns(
    name: str, actual: list[tuple[str, str]], expected: list[tuple[str, str]]
) -> None:
    if actual != expected:
        raise SchemaMismatchError(
            f"{name} has columns {actual}, but {expected} are declared"
        )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table's files as a stream with its declared schema, oldest file first."""
    # The streaming file source requires a directory or glob; the braces form a glob so a single file also works.
    pattern = input_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
