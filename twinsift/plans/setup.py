"""Stage 0: create the layers and the typed bronze tables, and load the source data into them."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from twinsift.entities import (
    CORE_PROVIDER_ENTITIES,
    CUSTOMER_DOMAIN,
    CUSTOMERS,
    LICENSES,
    Entity,
)
from twinsift.functions.keys import fingerprint
from twinsift.functions.text import quote_identifier
from twinsift.operators.frames import with_entity_name, union_all
from twinsift.operators.numbering import get_max_key, with_surrogate_keys
from twinsift.operators.profiling import profile_columns
from twinsift.parallel import parallel_map
from twinsift.plans.licenses import INTAKE_TABLE, append_licenses
from twinsift.sources.inputs import (
    has_input,
    input_path,
    read_validated_input,
    read_input,
    validate_schema,
)
from twinsift.sources.schemas import SCHEMAS, column_names
from twinsift.sources.target import Target, resolve_target

log = logging.getLogger(__name__)


class PrimaryKeyViolationError(ValueError):
    """Raised when a load would produce a null or duplicate primary key."""


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null and duplicate values of a key column as ``key_value`` and ``row_count``."""
    counts = df.groupBy(col(quote_identifier(key)).alias("key_value")).agg(
        count("*").alias("row_count")
    )
    return counts.filter("key_value IS NULL OR row_count > 1")


def create_tables(target: Target, entities: Sequence[Entity]) -> None:
    """Create any missing layers, and any missing bronze tables for entities with a declared schema."""
    target.create_layers()
    for entity in entities:
        if entity.name in SCHEMAS:
            target.table("bronze", entity.name).create(
                StructType.fromDDL(SCHEMAS[entity.name])
            )


def append_records(
    target: Target, entity: Entity, df: DataFrame, skip_loaded: bool = False
) -> None:
    """Append rows to an entity's bronze table, rejecting the whole batch if any key would be null or duplicated.

    With ``skip_loaded``, rows identical to existing ones are skipped, which makes it
    safe to retry an interrupted load.
    """
    bronze = target.table("bronze", entity.name)
    bronze.create(df.schema)
    existing = bronze.read()
    if skip_loaded:
        row_hash = fingerprint(df.columns).alias("_content")
        df = (
            df.select("*", row_hash)
            .join(existing.select(row_hash), "_content", "left_anti")
            .drop("_content")
        )
    keys = df.select(quote_identifier(entity.key)).union(
        existing.select(quote_identifier(entity.key))
    )
    if violations := find_key_violations(keys, entity.key).take(3):
        raise PrimaryKeyViolationError(
            f"{entity.name}.{entity.key} would be null or repeated: {[row[0] for row in violations]}"
        )
    bronze.append(df)


def append_keyless(
    target: Target, entity: Entity, incoming: DataFrame, skip_loaded: bool = False
) -> None:
    """Append keyless rows to a declared entity's bronze table, assigning surrogate keys above the current maximum.

    Missing columns are set to null. A batch that has the key column, unknown columns or mismatched types is
    rejected. With ``skip_loaded``, only the occurrences of a row that are not yet loaded are appended.
    """
    if entity.key.lower() in map(str.lower, incoming.columns):
        raise PrimaryKeyViolationError(
            f"{entity.name} hands out {entity.key} itself, so a delivery must not bring one"
        )
    create_tables(target, [entity])
    bronze = target.table("bronze", entity.name)
    df = bronze.aligned(incoming).drop(entity.key)
    if skip_loaded:
        df = df.exceptAll(bronze.read().drop(entity.key))
    bronze.append(with_surrogate_keys(df, entity.key, bronze.read()))


def load_entity(
    target: Target, entity: Entity, data_dir: str, skip_loaded: bool = False
) -> None:
    """Append an entity's input from ``data_dir``, with or without keys. Licences may arrive as untyped text."""
    spark = target.spark
    if has_input(spark, data_dir, entity.name):
        incoming = spark.read.option("mergeSchema", True).parquet(
            input_path(data_dir, entity.name)
        )
        if entity.name in SCHEMAS and entity.key not in incoming.columns:
            append_keyless(target, entity, incoming, skip_loaded)
        else:
            validate_schema(entity.name, incoming)
            append_records(target, entity, incoming, skip_loaded)
    elif entity.name == LICENSES.name and has_input(spark, data_dir, INTAKE_TABLE):
        create_tables(target, [entity])
        append_licenses(
            target, read_validated_input(spark, data_dir, INTAKE_TABLE), skip_loaded
        )
    else:
        log.warning("Nothing to load for %s in %s", entity.name, data_dir)


def setup(target: Target, entities: Sequence[Entity], data_dir: str) -> None:
    """Create the entities' bronze tables and load them in parallel."""
    create_tables(target, entities)
    parallel_map(
        target.spark, lambda entity: load_entity(target, entity, data_dir), entities
    )


def customer_setup_load(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Load the five customer tables and profile the stored data, returning one row per table and column."""
    target = resolve_target(spark, target)
    setup(target, CUSTOMER_DOMAIN, data_dir)

    def total_length(column: str, data_type: str) -> str:
        return (
            f"coalesce(sum(length({column})), 0)"
            if data_type == "string"
            else "bigint(NULL)"
        )

    tables = {
        entity.name: target.table("bronze", entity.name).read()
        for entity in CUSTOMER_DOMAIN
    }
    metrics = {"total_length": total_length}
    return union_all(
        with_entity_name(name, profile_columns(df, metrics))
        for name, df in tables.items()
    )


def provider_setup_load(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Load the provider tables and the licence intake, and return the typed licence table."""
    target = resolve_target(spark, target)
    setup(target, (*CORE_PROVIDER_ENTITIES, LICENSES), data_dir)
    return target.table("bronze", LICENSES.name).read()


def keyless_delivery_load(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Load the customers, then append the change feed's inserts twice as keyless batches.

    Returns the bronze table with each row's ``load_number`` (0, 1 or 2), derived from its key.
    """
    target = resolve_target(spark, target)
    setup(target, [CUSTOMERS], data_dir)
    key, *fields = column_names(CUSTOMERS.name)
    inserts = (
        read_input(spark, data_dir, "customer_changes")
        .filter("change_type = 'insert'")
        .select(*fields)
    )
    bronze = target.table("bronze", CUSTOMERS.name)
    load_number = lit(0)
    for _ in range(2):
        load_number += (col(key) > get_max_key(bronze.read(), key)).cast("int")
        append_keyless(target, CUSTOMERS, inserts)
    return bronze.read().withColumn("load_number", load_number)
