"""Output locations for a run: one database per layer, plus directories for models and streaming checkpoints."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from twinsift import scratch
from twinsift.entities import Entity
from twinsift.sources import files
from twinsift.sources.inputs import has_input, read_input
from twinsift.sources.tables import BatchTable, UpsertTable, Table

LAYERS = ("bronze", "silver", "analysis", "gold")


@dataclass(frozen=True)
class Target:
    """The databases ``<name>_bronze``, ``<name>_silver``, ``<name>_analysis`` and ``<name>_gold``.

    ``name`` may be catalog-qualified, as in ``main.crm``. ``location`` is the root directory for all
    layers and defaults to a warehouse subdirectory. If ``bronze_dir`` is set, raw records are read
    directly from that directory instead of from the bronze database.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    bronze_dir: str | None = None

    def __post_init__(self):
        if not self.name:
            raise ValueError("A target name is required")
        if not re.fullmatch(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(
                f"A target name takes letters, digits and underscores, not {self.name!r}"
            )

    def reading(self, data_dir: str) -> Target:
        """Return a copy of this target that reads raw records from ``data_dir``."""
        return replace(self, bronze_dir=data_dir)

    def path(self, *parts: str) -> str:
        root = (
            self.location
            or f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{self.name.lower()}"
        )
        return files.qualify_path(self.spark, "/".join([str(root), *parts]))

    def create_layers(self) -> None:
        for layer in LAYERS:
            self._database(layer)

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, *self._address(layer, name))

    def batch_table(self, layer: str, name: str) -> BatchTable:
        return BatchTable(self.spark, *self._address(layer, name))

    def keyed_table(self, layer: str, name: str, key: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.batch_table(layer, f"{name}_log"), key)

    def records(self, entity: Entity) -> DataFrame | None:
        """Return an entity's raw records, or None if its table does not exist."""
        if entity.source:
            return (
                self.spark.table(entity.source)
                if self.spark.catalog.tableExists(entity.source)
                else None
            )
        if self.bronze_dir:
            input_exists = has_input(self.spark, self.bronze_dir, entity.name)
            return (
                read_input(self.spark, self.bronze_dir, entity.name)
                if input_exists
                else None
            )
        bronze_table = self.table("bronze", entity.name)
        return bronze_table.read() if bronze_table.exists() else None

    def candidates(self, entity: Entity) -> Table:
        return self.table("silver", f"{entity.name}_duplicate_candidates")

    def _database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"Unknown layer {layer!r}; choose from {LAYERS}")
        database = f"{self.name}_{layer}"
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {self.path(layer)!r}"
            )
        return database

    def _address(self, layer: str, name: str) -> tuple[str, str]:
        database = self._database(layer)
        database_dir = unquote(self.spark.catalog.getDatabase(database).locationUri)
        return f"{database}.{name}", f"{database_dir}/{name.lower()}"


def resolve_target(spark: SparkSession, target: Target | None) -> Target:
    """Return ``target`` if given, otherwise an empty temporary target scoped to the application."""
    return target or Target(
        spark, f"scratch_{uuid.uuid4().hex[:12]}", scratch.new_scratch_path(spark)
    )
