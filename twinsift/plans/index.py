"""Silver tables and the stored search index."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sqrt

from twinsift.entities import CUSTOMERS, DEFAULT_NUM_RESULTS, Entity
from twinsift.functions.scores import squared_norm
from twinsift.functions.text import concat_columns, quote_identifier, terms
from twinsift.operators.changes import (
    get_latest_changes,
    filter_unapplied_changes,
    init_cdc_state,
)
from twinsift.operators.frames import with_entity_name, union_all
from twinsift.operators.nearest import nearest_to_queries
from twinsift.operators.search_methods import DEFAULT_SEARCH, SearchMethod
from twinsift.operators.token_index import TokenIndex
from twinsift.parallel import parallel_map
from twinsift.plans.records import get_available_entities
from twinsift.scratch import materialize_with_count
from twinsift.sources.inputs import read_input
from twinsift.sources.tables import DELETED_COLUMN
from twinsift.sources.target import Target, resolve_target

FEED_COLUMNS = ("change_id", "change_type", "changed_at")


def with_combined_data(records: DataFrame, entity: Entity) -> DataFrame:
    """Build an entity's silver rows by adding ``combined_data``, the concatenation of its content columns."""
    return records.withColumn(
        "combined_data",
        concat_columns(records, entity.content_columns(records.columns)),
    )


def keyed_texts(records: DataFrame, entity: Entity) -> DataFrame:
    """Return ``id`` and ``combined_data`` for the raw records with a non-null key."""
    key = quote_identifier(entity.key)
    return with_combined_data(records.filter(f"{key} IS NOT NULL"), entity).selectExpr(
        f"{key} AS id", "combined_data"
    )


def change_texts(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return ``change_id``, ``change_type``, and the record's ``id`` and ``combined_data`` after each change."""
    content_columns = entity.content_columns(
        [name for name in feed.columns if name not in FEED_COLUMNS]
    )
    text = concat_columns(feed, content_columns).alias("combined_data")
    return feed.select(
        "change_id", "change_type", col(quote_identifier(entity.key)).alias("id"), text
    )


class StoredIndex:
    """An entity's persisted search index, with ``id``, ``combined_data``, ``vector`` and ``last_change_id``.

    Only new and changed texts are embedded, and only changed rows are written, in a single atomic
    operation. Jobs share an index only if they use the same source, method, key
    and exclusions.
    """

    FOLLOWS: str

    def __init__(
        self, target: Target, entity: Entity, method: SearchMethod = DEFAULT_SEARCH
    ):
        self.entity, self.method = entity, method
        config_hash = zlib.crc32(
            repr([entity.key, entity.exclusion, *sorted(entity.exclude)]).encode()
        )
        table_name = (
            f"{entity.name}_{method.name}_{self.FOLLOWS}_index_{config_hash:08x}"
        )
        self.table = target.keyed_table("silver", table_name, ["id"])

    def read(self) -> DataFrame:
        return self.table.read()

    def create(self, records: DataFrame) -> None:
        """Create the index from the raw records if it does not exist."""
        self.table.create(
            self.method.with_vectors(init_cdc_state(keyed_texts(records, self.entity)))
        )


class SnapshotIndex(StoredIndex):
    """An index of the latest snapshot of the raw records."""

    FOLLOWS = "snapshot"

    def refresh(self, records: DataFrame) -> None:
        """Create the index, or update the existing one to match this snapshot of the raw records."""
        if not self.table.exists():
            self.create(records)
            return
        stored = self.read().selectExpr(
            "id", "combined_data AS stored_data", "last_change_id"
        )
        changes, change_count = materialize_with_count(
            keyed_texts(records, self.entity)
            .join(stored, "id", "full")
            .filter("NOT combined_data <=> stored_data")
            .selectExpr(
                "id",
                "combined_data",
                "last_change_id",
                f"combined_data IS NULL AS {DELETED_COLUMN}",
            )
        )
        if change_count:
            upserts = self.method.with_vectors(changes.filter(f"NOT {DELETED_COLUMN}"))
            self.table.merge(
                upserts.unionByName(
                    changes.filter(DELETED_COLUMN), allowMissingColumns=True
                )
            )


class FeedIndex(StoredIndex):
    """An index of the raw records, kept up to date from a change feed."""

    FOLLOWS = "feed"

    def sync(self, feed: DataFrame) -> int:
        """Apply changes newer than the stored state. Returns the number of affected records."""
        changes = change_texts(feed, self.entity)
        stored = self.table.read(keep_deleted=True)
        pending = filter_unapplied_changes(
            get_latest_changes(changes, "id", ["id", "combined_data"]), stored, "id"
        )
        pending, pending_count = materialize_with_count(pending)
        if pending_count:
            join_keys = ["id", "combined_data"]
            upserts = pending.filter(f"NOT {DELETED_COLUMN}")
            reused = upserts.join(
                stored.filter(f"NOT {DELETED_COLUMN}").select(*join_keys, "vector"),
                join_keys,
            )
            embedded = self.method.with_vectors(
                upserts.join(reused.select("id"), "id", "left_anti")
            )
            self.table.merge(
                reused.unionByName(embedded).unionByName(
                    pending.filter(DELETED_COLUMN), allowMissingColumns=True
                )
            )
        return pending_count


def stored_token_index(
    target: Target, entity: Entity, records: DataFrame
) -> TokenIndex:
    """Refresh the stored index and return it as a ``TokenIndex``, tokenizing only new and changed records."""
    index = SnapshotIndex(target, entity)
    index.refresh(records)
    return TokenIndex(index.read().selectExpr("id", "vector AS terms"))


def search_index(
    target: Target,
    entity: Entity,
    queries: DataFrame,
    num_results: int = DEFAULT_NUM_RESULTS,
) -> DataFrame:
    """Search an entity's synced index for ``queries`` (``id``, ``text``). Reads only the index and writes nothing.

    Returns the top matches per ``query_id``, with ``place``, ``id``, ``combined_data`` and ``score``.
    Query ids must be of the same type as the entity's key.
    """
    index = FeedIndex(target, entity)
    if not index.table.exists():
        raise LookupError(f"{target.name} has no synced index of {entity.name}")
    records = index.read().withColumnRenamed("vector", "terms")
    query_terms = queries.select("id", terms("text").alias("terms"))
    return nearest_to_queries(
        records, query_terms, num_results, DEFAULT_SEARCH.exact_from, ["combined_data"]
    )


def describe_token_index(index: StoredIndex) -> DataFrame:
    """Return the text, token count and vector norm of each record in a token index."""
    return index.read().select(
        col("id").alias(index.entity.key),
        "combined_data",
        expr("bigint(size(vector)) AS token_count"),
        sqrt(squared_norm("vector")).alias("vector_norm"),
        "last_change_id",
    )


def silver_combined_text(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    entities: Sequence[Entity] = (),
) -> DataFrame:
    """Write the silver tables and return each record's text. Defaults to all built-in entities in ``data_dir``."""
    target = resolve_target(spark, target)

    def write_silver(entity: Entity) -> DataFrame:
        silver = with_combined_data(read_input(spark, data_dir, entity.name), entity)
        stored = target.table("silver", entity.name).store(silver)
        return with_entity_name(
            entity.name,
            stored.selectExpr(f"{entity.key} AS record_id", "combined_data"),
        )

    return union_all(
        parallel_map(
            spark, write_silver, entities or get_available_entities(spark, data_dir)
        )
    )


def index_sync(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Build the customer index if it is missing, then sync it from the change feed."""
    index = FeedIndex(resolve_target(spark, target), CUSTOMERS)
    index.create(read_input(spark, data_dir, CUSTOMERS.name))
    index.sync(read_input(spark, data_dir, "customer_changes"))
    return describe_token_index(index)


def stored_index_search(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Sync the customer index, then find the current customers nearest to each change, excluding self-matches."""
    target = resolve_target(spark, target)
    index_sync(spark, data_dir, target)
    changes = change_texts(
        read_input(spark, data_dir, "customer_changes"), CUSTOMERS
    ).filter("change_type != 'delete'")
    queries = changes.selectExpr(
        "change_id AS id", "id AS customer_id", "combined_data AS text"
    ).distinct()
    return (
        search_index(target, CUSTOMERS, queries)
        .join(queries.selectExpr("id AS query_id", "customer_id"), "query_id")
        .filter("id != customer_id")
        .selectExpr(
            "query_id AS change_id",
            "customer_id",
            "id AS potential_duplicate_id",
            "combined_data AS potential_duplicate_combined_data",
            "score AS search_score",
        )
    )
