"""Streaming jobs that ingest input files incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from twinsift.entities import LICENSES, PROVIDERS, TRANSACTIONS
from twinsift.functions.keys import fingerprint
from twinsift.operators.frames import create_empty_df, anti_join_by_key
from twinsift.operators.refresh import find_candidate_records
from twinsift.operators.token_index import TokenIndex, tokenize_records
from twinsift.parallel import run_concurrently
from twinsift.plans.exact import deduplicate_by_content
from twinsift.plans.licenses import (
    BAD_DATE,
    BAD_NUMBER,
    INTAKE_TABLE,
    split_valid_and_rejected,
    streamed_licenses,
    assign_license_keys,
)
from twinsift.plans.setup import create_tables
from twinsift.sources.inputs import stream_input
from twinsift.sources.schemas import SCHEMAS, column_names
from twinsift.sources.tables import BATCH_COLUMN
from twinsift.sources.target import Target, resolve_target
from twinsift.streaming.trigger import FILES_PER_BATCH, INITIAL_BATCH, process_available


def stream_candidate_pairs(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match each new provider against all providers ingested so far. A pair is written when its second record arrives."""
    target = resolve_target(spark, target)
    index_table = target.batch_table("silver", "streamed_provider_index")
    index_table.append(
        create_empty_df(spark, "id bigint, terms array<bigint>"), INITIAL_BATCH
    )
    pairs_table = target.batch_table("silver", "streamed_provider_pairs")
    pairs_table.append(
        create_empty_df(spark, "left_id bigint, right_id bigint, search_score double"),
        INITIAL_BATCH,
    )

    def match_providers(providers_df: DataFrame, batch_number: int) -> None:
        index_table.append(tokenize_records(providers_df, PROVIDERS), batch_number)
        records_df = index_table.read_batches(INITIAL_BATCH, batch_number).selectExpr(
            "id", "terms", f"{BATCH_COLUMN} = {batch_number} AS is_new"
        )
        new_ids_df = records_df.filter("is_new").select("id")
        index = TokenIndex(
            find_candidate_records(
                records_df, new_ids_df, new_ids_df.count(), PROVIDERS.threshold
            ),
            apart=["is_new"],
        )
        pairs_df = index.pairs_from("is_new", PROVIDERS.threshold, carry=["is_new"])
        # A pair of two new groups appears in both directions, so keep only one.
        unique_pairs_df = pairs_df.filter("NOT right_is_new OR left_id <= right_id")
        pairs_table.append(
            index.copies.record_pairs(
                unique_pairs_df.selectExpr(
                    "left_id", "right_id", "score AS search_score"
                )
            ),
            batch_number,
        )

    stream_df = stream_input(spark, data_dir, PROVIDERS.name, files_per_batch)
    process_available(stream_df, target, "candidate_pairs", match_providers)
    return pairs_table.read()


def stream_exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate transactions into a gold table, keeping each group's smallest id and its row count as ``copies``."""
    target = resolve_target(spark, target)
    key, *content_columns = column_names(TRANSACTIONS.name)
    gold_table = target.keyed_table("gold", "distinct_transactions", ["content_key"])

    def add_dedup_columns(transactions_df: DataFrame) -> DataFrame:
        return transactions_df.withColumns(
            {"content_key": fingerprint(content_columns), "copies": expr("1L")}
        )

    def upsert_transactions(transactions_df: DataFrame, batch_number: int) -> None:
        incoming_df = add_dedup_columns(transactions_df)
        existing_df = gold_table.read(before=batch_number).join(
            incoming_df.select("content_key").distinct(), "content_key", "left_semi"
        )
        deduplicated_df = deduplicate_by_content(
            incoming_df.unionByName(existing_df),
            key,
            [*content_columns, "content_key"],
            copies="sum(copies)",
        )
        gold_table.merge(deduplicated_df, batch_number)

    gold_table.create(
        add_dedup_columns(create_empty_df(spark, SCHEMAS[TRANSACTIONS.name]))
    )
    stream_df = stream_input(spark, data_dir, TRANSACTIONS.name, files_per_batch)
    process_available(stream_df, target, "exact_duplicates", upsert_transactions)
    return gold_table.read().drop("content_key")


def stream_license_intake(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append valid licenses to the bronze table, quarantine invalid ones, and return a summary per ``batch_name``.

    Assigned keys are persisted before the append to bronze, so a retried batch inserts only the missing rows.
    """
    target = resolve_target(spark, target)
    create_tables(target, [LICENSES])
    bronze_table = target.table("bronze", LICENSES.name)
    licenses_table = streamed_licenses(target)
    quarantine_table = target.batch_table("bronze", "streamed_license_quarantine")

    def stage_batch(intake_df: DataFrame, batch_number: int) -> None:
        valid_df, rejected_df = split_valid_and_rejected(intake_df)
        keyed_df = assign_license_keys(target, valid_df)
        run_concurrently(
            spark,
            lambda: licenses_table.append(keyed_df, batch_number),
            lambda: quarantine_table.append(rejected_df, batch_number),
        )

    def load_batch(intake_df: DataFrame, batch_number: int) -> None:
        stage_batch(intake_df, batch_number)
        staged_df = licenses_table.read_batches(batch_number, batch_number).drop(
            BATCH_COLUMN, "batch_name"
        )
        bronze_table.append(
            anti_join_by_key(staged_df, bronze_table.read(), [LICENSES.key])
        )

    stage_batch(create_empty_df(spark, SCHEMAS[INTAKE_TABLE]), INITIAL_BATCH)
    process_available(
        stream_input(spark, data_dir, INTAKE_TABLE, files_per_batch),
        target,
        "license_intake",
        load_batch,
    )
    return (
        licenses_table.read()
        .select("batch_name", "expiration_date")
        .unionByName(
            quarantine_table.read().select("batch_name", "reject_reason"),
            allowMissingColumns=True,
        )
        .groupBy("batch_name")
        .agg(
            expr("count_if(reject_reason IS NULL) AS accepted_rows"),
            expr("count(reject_reason) AS rejected_rows"),
            expr(
                f"count_if(contains(reject_reason, '{BAD_NUMBER}')) AS bad_number_rows"
            ),
            expr(f"count_if(contains(reject_reason, '{BAD_DATE}')) AS bad_date_rows"),
            expr("max(expiration_date) AS latest_expiration"),
        )
    )
