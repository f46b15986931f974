"""Parquet tables in the session catalog: plain, append-only by batch, or upserted by key.

Each table assumes a single writer at a time. Without a metastore, the catalog loses its tables when
the application ends, so fully written directories missing from the catalog are re-registered.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, row_number
from pyspark.sql.types import StructType

from twinsift.functions.text import quote_identifier
from twinsift.session import COMPRESSION
from twinsift.sources import files
from twinsift.sources.inputs import validate_columns

BATCH_COLUMN = "batch_number"
DELETED_COLUMN = "is_deleted"


class Table:
    """A Parquet table that supports full overwrites and appends."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self.folder = folder

    def exists(self) -> bool:
        if not self._is_complete() and self._successor._is_complete():
            self._take_over()
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist. An existing table is left unchanged."""
        if not self.exists():
            self.spark.catalog.createTable(
                self.name, self._inherited_folder(), "parquet", schema
            )

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Overwrite the table and return the number of rows written.

        Existing data is kept until the new data is fully written to a staging table. An interrupted
        swap is completed by the next call to ``exists``.
        """
        if not self.exists():
            return self._write(df, partition_by)
        row_count = self._successor._write(df, partition_by)
        self._take_over()
        return row_count

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and read it back."""
        self.overwrite(df, partition_by)
        return self.read()

    def aligned(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema by name. Missing columns become null; extra columns or type mismatches raise."""
        table_dtypes = self.read().dtypes
        input_dtypes = dict(df.dtypes)
        validate_columns(
            f"The data for {self.name}",
            list((dict(table_dtypes) | input_dtypes).items()),
            table_dtypes,
        )
        columns = [
            (
                col(quote_identifier(name))
                if name in input_dtypes
                else lit(None).cast(dtype)
            )
            for name, dtype in table_dtypes
        ]
        return df.select(*columns).toDF(*dict(table_dtypes))

    def append(self, df: DataFrame) -> None:
        self.aligned(df).write.insertInto(self.name)

    def drop(self) -> None:
        """Drop the table. A re-registered table is external, so its remaining files get a ``_DROPPED`` marker."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        if self._has("_SUCCESS"):
            files.touch(self.spark, f"{self.folder}/_DROPPED")

    @property
    def _successor(self) -> Table:
        return Table(self.spark, f"{self.name}__next", f"{self.folder}__next")

    def _is_complete(self) -> bool:
        if self.spark.catalog.tableExists(self.name):
            return True
        if not self._has("_SUCCESS") or self._has("_DROPPED"):
            return False
        self.spark.catalog.createTable(self.name, path=self.folder, source="parquet")
        if self._partition_columns():
            self.spark.catalog.recoverPartitions(self.name)
        return True

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> int:
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.format(
            "parquet"
        )
        writer = writer.option("compression", COMPRESSION)
        if folder := self._inherited_folder():
            writer = writer.option("path", folder)
        writer.saveAsTable(
            self.name, mode="overwrite", partitionBy=list(partition_by) or None
        )
        return observation.get["rows"]

    def _take_over(self) -> None:
        """Swap in the staging table. Only unpartitioned managed tables can be moved by a rename; others are copied."""
        staging_table = self._successor
        partition_by = staging_table._partition_columns()
        self.drop()
        if (
            partition_by
            or self._inherited_folder()
            or staging_table._inherited_folder()
        ):
            self._write(staging_table.read(), partition_by)
            staging_table.drop()
        else:
            self.spark.sql(
                f"ALTER TABLE {staging_table.name} RENAME TO {'.'.join(self.name.split('.')[-2:])}"
            )

    def _partition_columns(self) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]

    def _has(self, marker: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{marker}")

    def _inherited_folder(self) -> str | None:
        """Return the table directory if a previous application left it, as the path must then be set explicitly."""
        if not files.exists(self.spark, self.folder):
            return None
        catalog = self.spark.catalog
        is_managed = (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType == "MANAGED"
        )
        return None if is_managed else self.folder


class BatchTable:
    """An append-only table partitioned by batch number.

    A batch is committed atomically when its partition is added, and each batch number is written only
    once. Writes are therefore idempotent: retrying a batch neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self.folder = folder

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        if not self.spark.catalog.tableExists(self.name) and not self._register_again():
            return []
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        batch_numbers = sorted(self._number(row.partition) for row in partitions)
        return [number for number in batch_numbers if before is None or number < before]

    def exists(self) -> bool:
        return bool(self.batches())

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(self, df: DataFrame, batch_number: int | None = None) -> None:
        """Append a batch, using the next batch number by default. Skip it if it is already committed."""
        if batch_number is None:
            batch_number = self.next_batch()
        elif batch_number in self.batches():
            return
        self._create(df.schema)
        existing_df = self.spark.table(self.name).drop(BATCH_COLUMN)
        validate_columns(
            f"The data for {self.name}", sorted(df.dtypes), sorted(existing_df.dtypes)
        )
        df.write.parquet(
            f"{self.folder}/{BATCH_COLUMN}={batch_number}",
            mode="overwrite",
            compression=COMPRESSION,
        )
        self._add_partition(batch_number)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or those earlier than ``before``. Later appends do not affect the result."""
        return self.read_batches(0, max(self.batches(before), default=-1)).drop(
            BATCH_COLUMN
        )

    def read_batches(self, first: int, last: int) -> DataFrame:
        """Read batches ``first`` to ``last`` inclusive, keeping the batch number column."""
        return self.spark.table(self.name).filter(
            f"{BATCH_COLUMN} BETWEEN {first} AND {last}"
        )

    def _create(self, schema: StructType) -> None:
        if self.spark.catalog.tableExists(self.name):
            return
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        location = (
            f"LOCATION {self.folder!r}" if files.exists(self.spark, self.folder) else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) "
            f"USING parquet PARTITIONED BY ({BATCH_COLUMN} bigint) {location}"
        )

    def _add_partition(self, batch_number: int) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({BATCH_COLUMN} = {batch_number})"
        )

    def _register_again(self) -> bool:
        markers = files.glob_paths(
            self.spark, f"{self.folder}/{BATCH_COLUMN}=*/_SUCCESS"
        )
        completed_folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        if completed_folders:
            self._create(self.spark.read.parquet(completed_folders[0]).schema)
        for folder in completed_folders:
            self._add_partition(self._number(folder))
        return bool(completed_folders)

    @staticmethod
    def _number(partition: str) -> int:
        return int(re.search(r"\d+$", partition).group())


class UpsertTable:
    """A merge-on-read table that logs upserts and deletes in batches and returns the latest row per key.

    A merge writes only the changed rows. Every ``SNAPSHOT_EVERY``-th batch is a full snapshot,
    which bounds the number of batches that a read has to combine. Older batches are retained as
    history until the table's owner drops their partitions.
    """

    SNAPSHOT_EVERY = 16

    def __init__(self, log: BatchTable, key: Sequence[str]):
        self.log, self.key = log, list(key)

    def exists(self) -> bool:
        return self.log.exists()

    def create(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist. An existing table is left unchanged."""
        if not self.exists():
            self.merge(df)

    def read(self, before: int | None = None, keep_deleted: bool = False) -> DataFrame:
        """Return the latest row per key. With ``keep_deleted``, include tombstones flagged by ``is_deleted``."""
        batch_numbers = self.log.batches(before)
        snapshot_batch = max(filter(self._is_snapshot, batch_numbers), default=0)
        state_df = self.log.read_batches(snapshot_batch, snapshot_batch).drop(
            BATCH_COLUMN
        )
        if delta_batches := [
            number for number in batch_numbers if number > snapshot_batch
        ]:
            changes_df = self.log.read_batches(delta_batches[0], delta_batches[-1])
            if len(delta_batches) > 1:
                recency_rank = row_number().over(
                    Window.partitionBy(*self.key).orderBy(desc(BATCH_COLUMN))
                )
                changes_df = (
                    changes_df.withColumn("_age", recency_rank)
                    .filter("_age = 1")
                    .drop("_age")
                )
            state_df = self._overlay(state_df, changes_df.drop(BATCH_COLUMN))
        return (
            state_df
            if keep_deleted
            else state_df.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
        )

    def merge(self, changes_df: DataFrame, batch_number: int | None = None) -> None:
        """Merge changes atomically. Expects at most one row per key; a row with ``is_deleted`` set deletes its key."""
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        batch_number = self.log.next_batch() if batch_number is None else batch_number
        if self._is_snapshot(batch_number) and self.log.batches(before=batch_number):
            changes_df = self._overlay(
                self.read(before=batch_number, keep_deleted=True), changes_df
            )
        self.log.append(changes_df, batch_number)

    def _is_snapshot(self, batch_number: int) -> bool:
        return batch_number % self.SNAPSHOT_EVERY == 0

    def _overlay(self, state_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = state_df.join(
            changes_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.select(*state_df.columns).unionByName(changes_df)
