"""Data quality checks and profiling for the raw tables, to run before any similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    count,
    count_distinct,
    explode,
    expr,
    lower,
    posexplode,
)

from twinsift.entities import BUILT_IN, PROVIDERS, Entity
from twinsift.functions.text import (
    TOKEN_PATTERN,
    concat_columns,
    digits,
    split_comma_list,
    normalize_alphanumeric,
    tokens,
)
from twinsift.operators.frames import with_entity_name, union_all
from twinsift.operators.profiling import profile_columns
from twinsift.operators.skew import lookup
from twinsift.plans.records import get_available_entities
from twinsift.plans.setup import find_key_violations
from twinsift.scratch import materialize_with_metrics
from twinsift.sources.inputs import has_input, read_input

# 2^14 HyperLogLog buckets give distinct counts with a standard error below 1%.
SKETCH_BITS = 14
FEEDS_WITH_PRIMARY_KEY = ("customer_changes", "match_reviews", "provider_vectors")
PROVIDER_LIST_COLUMNS = ("languages_spoken", "secondary_specialties")


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table's first column as a primary key, counting nulls, duplicate keys and surplus rows."""

    def check_table(table: str) -> DataFrame:
        df = read_input(spark, data_dir, table)
        summary = find_key_violations(df, df.columns[0]).selectExpr(
            f"{df.columns[0]!r} AS key_column",
            "coalesce(sum(row_count) FILTER (WHERE key_value IS NULL), 0) AS null_rows",
            "count(key_value) AS repeated_keys",
            "coalesce(sum(row_count - 1) FILTER (WHERE key_value IS NOT NULL), 0) AS surplus_rows",
            "count(*) = 0 AS is_key",
        )
        return with_entity_name(table, summary)

    tables = [entity.name for entity in get_available_entities(spark, data_dir)]
    return union_all(
        map(
            check_table,
            tables
            + [
                feed
                for feed in FEEDS_WITH_PRIMARY_KEY
                if has_input(spark, data_dir, feed)
            ],
        )
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return child rows whose foreign key is null or matches no parent, with the row count for that key.

    Rows are aggregated by key before the join to the parents, so a hot key is checked once, not per row.
    """
    children, orphan_counts = [], []
    for entity in (
        entity for entity in get_available_entities(spark, data_dir) if entity.parent
    ):
        child = read_input(spark, data_dir, entity.name)
        child_keys = with_entity_name(
            entity.name,
            child.selectExpr(
                f"{entity.key} AS record_id", f"{entity.owner} AS parent_id"
            ),
        )
        parents = read_input(spark, data_dir, entity.parent).selectExpr(
            f"{BUILT_IN[entity.parent].key} AS parent_id"
        )
        counts = child_keys.groupBy("entity_name", "parent_id").agg(
            count("*").alias("rows_with_parent_id")
        )
        children.append(child_keys)
        orphan_counts.append(counts.join(parents, "parent_id", "left_anti"))

    # Wrap the join key in a struct so that null parent ids compare as equal.
    join_key = "struct(entity_name, parent_id) AS link"
    orphan_keys, metrics = materialize_with_metrics(
        union_all(orphan_counts).selectExpr(join_key, "rows_with_parent_id"),
        keys=count("*"),
        largest=F.max("rows_with_parent_id"),
    )
    child_keys = union_all(children).selectExpr("*", join_key)
    return lookup(
        child_keys,
        orphan_keys,
        "link",
        rows_per_key=metrics["largest"],
        table_rows=metrics["keys"],
    ).selectExpr(
        "entity_name",
        "record_id",
        "parent_id",
        "if(parent_id IS NULL, 'null_parent', 'unknown_parent') AS problem",
        "rows_with_parent_id",
    )


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NPIs shared by multiple providers, flagging those with conflicting birth dates or last names."""
    return (
        read_input(spark, data_dir, PROVIDERS.name)
        .select(
            digits("npi_number").alias("npi"),
            "provider_id",
            "date_of_birth",
            normalize_alphanumeric("last_name").alias("name"),
        )
        .filter("npi != ''")
        .groupBy("npi")
        .agg(
            count("*").alias("provider_count"),
            F.min("provider_id").alias("first_provider_id"),
            count_distinct("date_of_birth").alias("distinct_birth_dates"),
            count_distinct("name").alias("distinct_last_names"),
        )
        .filter("provider_count > 1")
        .withColumn(
            "is_conflict", expr("distinct_birth_dates > 1 OR distinct_last_names > 1")
        )
    )


def provider_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode providers' comma-separated lists into rows. Empty entries are dropped but count toward positions."""
    lists = read_input(spark, data_dir, PROVIDERS.name).unpivot(
        "provider_id", PROVIDER_LIST_COLUMNS, "list_name", "text"
    )
    return (
        lists.withColumn("lowered", split_comma_list(lower("text")))
        .select(
            "*", posexplode(split_comma_list("text")).alias("entry_position", "entry")
        )
        .filter("entry != ''")
        .withColumn(
            "is_repeat",
            expr("array_position(lowered, lowered[entry_position]) <= entry_position"),
        )
        .drop("text", "lowered")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every entity column, to decide which to exclude from matching."""

    def blank_count(column: str, data_type: str) -> str:
        return (
            f"count_if(NOT {column} RLIKE r'{TOKEN_PATTERN}')"
            if data_type == "string"
            else "0L"
        )

    def max_length(column: str, data_type: str) -> str:
        return f"max(length({column}))" if data_type == "string" else "int(NULL)"

    def distinct_estimate(column: str, data_type: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS}))"

    metrics = {
        "blank_count": blank_count,
        "max_length": max_length,
        "distinct_estimate": distinct_estimate,
    }
    profiles = union_all(
        with_entity_name(
            entity.name,
            profile_columns(read_input(spark, data_dir, entity.name), metrics),
        )
        for entity in get_available_entities(spark, data_dir)
    )
    return profiles.drop("column_position", "column_type")


def frequent_tokens(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Return exact record counts for each entity's high-frequency tokens, which inflate similarity scores."""

    def explode_distinct_tokens(entity: Entity) -> DataFrame:
        records = read_input(spark, data_dir, entity.name)
        distinct_tokens = array_distinct(
            tokens(concat_columns(records, entity.content_columns(records.columns)))
        )
        return with_entity_name(
            entity.name, records.select(explode(distinct_tokens).alias("token"))
        )

    entities = get_available_entities(spark, data_dir)
    totals = union_all(
        with_entity_name(
            entity.name,
            read_input(spark, data_dir, entity.name).selectExpr(
                "count(*) AS total_record_count"
            ),
        )
        for entity in entities
    )
    return (
        union_all(map(explode_distinct_tokens, entities))
        .groupBy("entity_name", "token")
        .agg(count("*").alias("record_estimate"))
        .join(broadcast(totals), "entity_name")
        .filter(f"record_estimate * 100 >= total_record_count * {min_percent}")
    )
