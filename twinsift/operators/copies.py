"""Group exact duplicate records so that a search processes each distinct content value only once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit
from pyspark.sql.types import StructType

from twinsift.functions.keys import compute_fingerprint
from twinsift.operators.frames import prefix_columns
from twinsift.operators.skew import lookup, salted_join
from twinsift.scratch import materialize, materialize_with_metrics
from twinsift.session import HOT_KEY_ROWS, TILE_ROWS, get_shuffle_partitions


@dataclass(frozen=True)
class DuplicateGroups:
    """Records and their exact-duplicate groups.

    Attributes:
        records: The input records, each with an ``id`` and a content ``fingerprint``.
        groups: One row per distinct content value, with the minimum ``id`` and the number of ``copies``.
        record_count: The number of records.
        count: The number of groups.
        largest: The number of records in the largest group.
        measures: Additional metrics over ``groups``, as requested from ``group_exact_duplicates``.
    """

    records: DataFrame
    groups: DataFrame
    record_count: int
    count: int
    largest: int
    measures: Mapping[str, Any]

    def members(self, group_values: DataFrame | None = None) -> DataFrame:
        """Return every record with its ``group_id`` and ``copies``.

        The columns of ``group_values`` are joined to all members of a group, and are null for groups
        missing from it. The join key is ``group_id`` plus any content columns it contains.
        """
        if group_values is None:
            # A unique record is its own group, so tasks need not hold or sort singleton groups.
            duplicate_groups = self.groups.filter("copies > 1").selectExpr(
                "fingerprint", "id AS _first", "copies AS _copies"
            )
            group_columns = {
                "group_id": coalesce("_first", "id"),
                "copies": coalesce("_copies", lit(1)),
            }
            return (
                self._joined(duplicate_groups, "left")
                .withColumns(group_columns)
                .drop("_first", "_copies")
            )
        content_columns = [
            name for name in self.groups.columns if name in group_values.columns
        ]
        groups = self.groups.selectExpr(
            "fingerprint", "id AS group_id", "copies", *content_columns
        )
        return self._joined(
            groups.join(group_values, ["group_id", *content_columns], "left").drop(
                *content_columns
            ),
            "inner",
        )

    def _joined(self, groups: DataFrame, how: str) -> DataFrame:
        if self.largest <= HOT_KEY_ROWS.of(self.groups.sparkSession):
            return _join_on_fingerprint_parts(
                self.records, groups, ["fingerprint"], how
            )
        group_sizes = self.groups.select("fingerprint", "copies")
        return salted_join(
            self.records,
            groups,
            "fingerprint",
            how,
            group_sizes,
            _join_on_fingerprint_parts,
        )

    def record_pairs(self, group_pairs: DataFrame) -> DataFrame:
        """Expand unordered group pairs into record pairs with ``left_id < right_id``.

        A group paired with itself yields the pairs among its members. Use this only when the output
        must list every pair. Large groups are split into chunks to spread the write across many tasks.
        """
        spark = self.groups.sparkSession
        chunk_size = max(TILE_ROWS.of(spark) // 8, 1)
        value_columns = [
            name for name in group_pairs.columns if name not in ("left_id", "right_id")
        ]
        member_chunks = (
            self.members()
            .filter("copies > 1")
            .groupBy(
                "group_id",
                expr(f"pmod(xxhash64(id), ceil(copies / {chunk_size})) AS part"),
            )
            .agg(collect_list("id").alias("members"))
            .withColumnRenamed("group_id", "id")
        )
        blocks = materialize(group_pairs)
        for side in ("left", "right"):
            blocks = lookup(
                blocks,
                prefix_columns(member_chunks, side),
                f"{side}_id",
                "left",
                rows_per_key=self.count,
            )
            if self.largest > chunk_size:
                partition_columns = [
                    name for name in blocks.columns if name.endswith(("_id", "_part"))
                ]
                blocks = blocks.repartition(
                    get_shuffle_partitions(spark), *partition_columns
                )
        return (
            blocks.withColumn(
                "one", expr("explode(coalesce(left_members, array(left_id)))")
            )
            .withColumn(
                "other", expr("explode(coalesce(right_members, array(right_id)))")
            )
            .filter("left_id != right_id OR one < other")
            .selectExpr(
                "least(one, other) AS left_id",
                "greatest(one, other) AS right_id",
                *value_columns,
            )
        )


def _join_on_fingerprint_parts(
    records: DataFrame, groups: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on the two fields of ``fingerprint`` (the first key), which are smaller and sort faster than the struct."""
    fingerprint_parts = {
        f"_{part}": col(f"fingerprint.{part}") for part in ("high", "low")
    }
    records, groups = (
        df.withColumns(fingerprint_parts).drop("fingerprint")
        for df in (records, groups)
    )
    return records.join(groups, [*fingerprint_parts, *keys[1:]], how).drop(
        *fingerprint_parts
    )


def group_exact_duplicates(
    records: DataFrame,
    content_columns: Sequence[str],
    aggregates: Sequence[Column] = (),
    extra_metrics: Mapping[str, Column] | None = None,
) -> DuplicateGroups:
    """Group ``records`` by ``content_columns``, adding one column per expression in ``aggregates``."""
    # Hashing skips nulls inside a struct, so serialize structs to JSON to preserve which fields are null.
    hash_inputs = [
        (
            f"to_json({name})"
            if isinstance(records.schema[name].dataType, StructType)
            else name
        )
        for name in content_columns
    ]
    fingerprint = compute_fingerprint(hash_inputs)
    groups, metrics = materialize_with_metrics(
        records.groupBy(*content_columns)
        .agg(expr("min(id) AS id"), expr("count(*) AS copies"), *aggregates)
        .withColumn("fingerprint", fingerprint),
        record_count=F.sum("copies"),
        count=F.count("*"),
        largest=F.max("copies"),
        **(extra_metrics or {}),
    )
    metrics = {name: value or 0 for name, value in metrics.items()}
    keyed_records = records.withColumn("fingerprint", fingerprint)
    return DuplicateGroups(
        keyed_records,
        groups,
        metrics.pop("record_count"),
        metrics.pop("count"),
        metrics.pop("largest"),
        metrics,
    )
