"""Streaming jobs that consume the customer change data capture (CDC) feed."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from twinsift.entities import CUSTOMERS, Entity
from twinsift.operators.changes import (
    get_latest_changes,
    filter_unapplied_changes,
    init_cdc_state,
)
from twinsift.operators.frames import create_empty_df, anti_join_by_key
from twinsift.operators.matches import earliest_matches, search
from twinsift.operators.refresh import to_merge_changes, refresh_earlier_matches
from twinsift.operators.token_index import TokenIndex, tokenize_records
from twinsift.plans.changes import CHANGE_FEED_TABLE
from twinsift.plans.index import FeedIndex, describe_token_index, stored_token_index
from twinsift.scratch import materialize
from twinsift.sources.inputs import read_input, stream_input
from twinsift.sources.schemas import column_names
from twinsift.sources.tables import DELETED_COLUMN
from twinsift.sources.target import Target, resolve_target
from twinsift.streaming.trigger import FILES_PER_BATCH, INITIAL_BATCH, process_available

MICROSECONDS_PER_DAY = 86_400_000_000


def to_utc_date(timestamp_column: str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    epoch_micros = f"unix_micros({timestamp_column})"
    midnight_micros = f"({epoch_micros} - pmod({epoch_micros}, {MICROSECONDS_PER_DAY}))"
    return expr(
        f"date_from_unix_date(int({midnight_micros} DIV {MICROSECONDS_PER_DAY}))"
    )


def stream_index_sync(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sync the customer search index with the change feed and return the index."""
    target = resolve_target(spark, target)
    index = FeedIndex(target, CUSTOMERS)
    index.create(read_input(spark, data_dir, CUSTOMERS.name))
    feed_df = stream_input(spark, data_dir, CHANGE_FEED_TABLE, files_per_batch)
    process_available(
        feed_df, target, "index_sync", lambda changes_df, _: index.sync(changes_df)
    )
    return describe_token_index(index).drop("token_count")


def stream_match_arrivals(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write each new registration's best match among existing customers, excluding self-matches."""
    target = resolve_target(spark, target)
    customer_index = stored_token_index(
        target, CUSTOMERS, read_input(spark, data_dir, CUSTOMERS.name)
    )
    matches_table = target.batch_table("analysis", "registration_matches")
    matches_table.append(
        create_empty_df(
            spark,
            "change_id bigint, customer_id bigint, existing_id bigint, search_score double",
        ),
        INITIAL_BATCH,
    )

    def match_registrations(changes_df: DataFrame, batch_number: int) -> None:
        inserts_df = changes_df.filter("change_type = 'insert'").select(
            "change_id", *column_names(CUSTOMERS.name)
        )
        new_inserts_df = anti_join_by_key(
            inserts_df.distinct(),
            matches_table.read(before=batch_number),
            ["change_id"],
        )
        queries_df = tokenize_records(
            new_inserts_df, CUSTOMERS.ignoring("change_id"), "change_id"
        ).toDF("customer_id", "terms", "id")
        results_df = search(
            customer_index,
            materialize(queries_df),
            CUSTOMERS.threshold,
            1,
            other_than="customer_id",
        )
        best_match_exprs = [
            "get(results, 0).id AS existing_id",
            "get(results, 0).score AS search_score",
        ]
        matches_table.append(
            results_df.selectExpr("id AS change_id", "customer_id", *best_match_exprs),
            batch_number,
        )

    process_available(
        stream_input(spark, data_dir, CHANGE_FEED_TABLE, files_per_batch),
        target,
        "match_arrivals",
        match_registrations,
    )
    return matches_table.read()


def stream_change_monitor(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain counts of delivered events, distinct changes and distinct customers per UTC date and change type."""
    target = resolve_target(spark, target)
    group_keys = ["change_day", "change_type"]
    aggregations = {
        "deliveries": F.sum,
        "change_count": F.sum,
        "customer_count": F.sum,
        "last_change_id": F.max,
    }
    processed_table = target.batch_table("silver", "seen_changes")
    processed_table.append(
        create_empty_df(
            spark,
            "change_day date, change_type string, customer_id bigint, change_id bigint",
        ),
        INITIAL_BATCH,
    )
    counts_table = target.keyed_table("analysis", "daily_changes", group_keys)
    counts_table.create(
        create_empty_df(
            spark,
            f"change_day date, change_type string, {' bigint, '.join(aggregations)} bigint",
        )
    )

    def update_counts(changes_df: DataFrame, batch_number: int) -> None:
        events_df = changes_df.select(
            to_utc_date("changed_at").alias("change_day"),
            "change_type",
            "customer_id",
            "change_id",
        )
        processed_df = processed_table.read(before=batch_number)
        processed_table.append(
            anti_join_by_key(events_df.distinct(), processed_df, ["change_id"]),
            batch_number,
        )
        new_changes_df = processed_table.read_batches(batch_number, batch_number)
        new_customers_df = anti_join_by_key(
            new_changes_df.select(*group_keys, "customer_id").distinct(),
            processed_df,
            [*group_keys, "customer_id"],
        )
        count_dfs = [
            counts_table.read(before=batch_number),
            events_df.selectExpr(
                *group_keys, "1 AS deliveries", "change_id AS last_change_id"
            ),
            new_changes_df.selectExpr(*group_keys, "1 AS change_count"),
            new_customers_df.selectExpr(*group_keys, "1 AS customer_count"),
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
        )
        counts_table.merge(
            combined_df.groupBy(*group_keys).agg(
                *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
            ),
            batch_number,
        )

    process_available(
        stream_input(spark, data_dir, CHANGE_FEED_TABLE, files_per_batch),
        target,
        "change_monitor",
        update_counts,
    )
    return counts_table.read()


class IncrementalSurvivorTable:
    """A gold table of survivors (records that match no record with a smaller key), maintained from a change feed.

    Each suppressed duplicate is stored with one match that suppresses it. It is re-evaluated only when
    it or that match changes, and is restored if no match remains.
    """

    def __init__(self, target: Target, entity: Entity):
        self.entity = entity
        self.current = target.keyed_table("silver", f"streamed_{entity.name}", ["id"])
        self.hidden = target.keyed_table("silver", f"hidden_{entity.name}", ["id"])
        self.gold = target.keyed_table("gold", f"first_{entity.name}", [entity.key])

    def create(self, records_df: DataFrame) -> None:
        """Run the initial load from ``records_df``, unless the gold table already exists."""
        if self.gold.exists():
            return
        self.current.create(
            init_cdc_state(
                tokenize_records(records_df, self.entity, *records_df.columns)
            )
        )
        index = TokenIndex(self.current.read().select("id", "terms"))
        duplicates_df = earliest_matches(index, self.entity.threshold).filter(
            "duplicate_of IS NOT NULL"
        )
        self.hidden.create(duplicates_df.selectExpr("id", "duplicate_of AS hidden_by"))
        self.gold.create(
            self.current.read()
            .join(self.hidden.read(), "id", "left_anti")
            .select(*records_df.columns)
        )

    def apply(self, feed_df: DataFrame, batch_number: int) -> None:
        """Apply a batch of changes to the current records, then the suppressed duplicates, then the gold table."""
        key = self.entity.key
        columns = self.gold.read().columns
        changes_df = get_latest_changes(feed_df, key, columns)
        changes_df = tokenize_records(
            changes_df,
            self.entity.ignoring("last_change_id", DELETED_COLUMN),
            *changes_df.columns,
        )
        changes_df = materialize(
            filter_unapplied_changes(
                changes_df,
                self.current.read(before=batch_number, keep_deleted=True),
                "id",
            )
        )
        self.current.merge(changes_df, batch_number)

        current_df = self.current.read(before=batch_number + 1)
        changed_ids_df = changes_df.select("id")
        duplicates_df = self.hidden.read(before=batch_number)
        match_updates_df = materialize(
            refresh_earlier_matches(
                duplicates_df,
                current_df.select("id", "terms"),
                changed_ids_df,
                self.entity.threshold,
            )
        )
        self.hidden.merge(to_merge_changes(match_updates_df), batch_number)

        affected_ids_df = changed_ids_df.union(match_updates_df.select("id")).distinct()
        survivors_df = anti_join_by_key(
            current_df.join(affected_ids_df, "id", "left_semi"),
            self.hidden.read(before=batch_number + 1),
            ["id"],
        )
        gold_changes_df = affected_ids_df.join(survivors_df, "id", "left").withColumns(
            {DELETED_COLUMN: isnull(key), key: col("id")}
        )
        self.gold.merge(gold_changes_df.select(*columns, DELETED_COLUMN), batch_number)


def stream_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the gold table of customers with no lower-id match. A duplicate is restored when no such match remains."""
    target = resolve_target(spark, target)
    survivor_table = IncrementalSurvivorTable(target, CUSTOMERS)
    survivor_table.create(read_input(spark, data_dir, CUSTOMERS.name))
    process_available(
        stream_input(spark, data_dir, CHANGE_FEED_TABLE, files_per_batch),
        target,
        "gold_refresh",
        survivor_table.apply,
    )
    return survivor_table.gold.read()
