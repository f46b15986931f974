"""DataFrame helpers shared across jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, greatest, least, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsift.kernels.batches import Batches
from twinsift.kernels.bundles import pack_bundles, assign_partitions, unpack_bundles
from twinsift.session import BUNDLE_THRESHOLD_BYTES, TASK_BYTES, get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def get_key_type(df: DataFrame, column: str = "id") -> str:
    """Return a key column's type as a DDL string, for use in the output schemas of Arrow transforms."""
    return df.schema[column].dataType.simpleString()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string."""
    return (
        spark.range(0, numPartitions=1)
        .selectExpr(f"cast(NULL AS struct<{schema}>) AS row")
        .select("row.*")
    )


def anti_join_by_key(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``.

    An anti-join can only broadcast its right side. Reducing that side with a semi-join first means
    that a small batch only requires scanning the existing table, not shuffling it.
    """
    matched_keys = existing_df.select(*keys).join(
        df.select(*keys), list(keys), "left_semi"
    )
    return df.join(matched_keys.distinct(), list(keys), "left_anti").select(*df.columns)


def with_entity_name(entity_name: str, df: DataFrame) -> DataFrame:
    """Prepend an ``entity_name`` column to prepare for a union across entities."""
    return df.select(lit(entity_name).alias("entity_name"), "*")


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to ``<prefix>_<column>`` to prepare for a self-join."""
    return df.toDF(*[f"{prefix}_{name}" for name in df.columns])


def create_parameter_grid(
    spark: SparkSession, name: str, values: Sequence
) -> DataFrame:
    """Create a DataFrame with one row per parameter value."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair both as given and with its ``left_*`` and ``right_*`` columns swapped, in a single pass."""

    def swap_side_prefix(name: str) -> str:
        side, _, suffix = name.partition("_")
        return {"left": f"right_{suffix}", "right": f"left_{suffix}"}.get(side, name)

    original_columns = ", ".join(pairs.columns)
    swapped_columns = ", ".join(
        f"{swap_side_prefix(name)} AS {name}" for name in pairs.columns
    )
    return pairs.selectExpr(
        f"inline(array(struct({original_columns}), struct({swapped_columns})))"
    )


def normalize_pair_order(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            "left_id": least("left_id", "right_id"),
            "right_id": greatest("left_id", "right_id"),
        }
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows per key. Spark applies the limit before the shuffle, so hot keys are safe."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(f"_place <= {n}").drop("_place")


def repartition_by_key(df: DataFrame, key: str, size_bytes: float) -> DataFrame:
    """Repartition by ``key``, exceeding the default partition count if the estimated in-memory size requires it."""
    partition_count = math.ceil(size_bytes / TASK_BYTES.of(df.sparkSession))
    return (
        df.repartition(partition_count, key)
        if partition_count > get_shuffle_partitions(df.sparkSession)
        else df.repartition(key)
    )


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], size_bytes: float
) -> DataFrame:
    """Repartition before a join or window on ``keys`` if ``size_bytes`` requires more partitions than the default."""
    partition_count = math.ceil(size_bytes / TASK_BYTES.of(df.sparkSession))
    return (
        df.repartition(partition_count, *keys)
        if partition_count > get_shuffle_partitions(df.sparkSession)
        else df
    )


@dataclass(frozen=True)
class CompactedRows:
    """A compact representation of rows that repeat a large value.

    The ``unfold`` kernel expands ``rows``, and ``rest`` holds the uncompacted rows. No key may appear in both.
    """

    rows: DataFrame
    unfold: Callable[[Batches], Batches]
    rest: DataFrame | None = None


def map_sorted(
    df: DataFrame,
    order_by: list[tuple[str, str]],
    kernel: Callable[[Batches], Batches],
    schema: StructType | str,
    size_bytes: float,
    frequent_terms: Broadcast | None = None,
    compress: bool = True,
    compacted: CompactedRows | None = None,
) -> DataFrame:
    """Run a kernel over rows sorted by the ``order_by`` (column, direction) pairs and partitioned by the first column.

    Large inputs are shuffled as compressed bundles; disable ``compress`` for incompressible data. With
    bundles, each task holds its whole partition in memory, so ``size_bytes`` must not greatly underestimate
    the in-memory size. For rows with ``terms`` and ``weights``, pass ``frequent_terms``. If ``compacted`` holds
    the same rows, bundles are built from it so that Spark converts each repeated value to Arrow only once.
    """
    spark, key = df.sparkSession, order_by[0][0]
    # Small partitions would produce bundles of only a few rows, which are larger than the unbundled rows.
    if not compress or min(
        size_bytes, TASK_BYTES.of(spark)
    ) < BUNDLE_THRESHOLD_BYTES.of(spark):
        sort_columns = [
            desc(name) if direction == "descending" else name
            for name, direction in order_by
        ]
        return (
            repartition_by_key(df, key, size_bytes)
            .sortWithinPartitions(*sort_columns)
            .mapInArrow(kernel, schema)
        )
    cores = spark.sparkContext.defaultParallelism
    partition_count = cores * max(
        math.ceil(size_bytes / TASK_BYTES.of(spark) / cores), 1
    )

    def pack(batches):
        return pack_bundles(batches, frequent_terms and frequent_terms.value)

    sources = []
    uncompacted_df = compacted.rest if compacted else df
    if uncompacted_df is not None:
        sources.append(
            (
                uncompacted_df.select(
                    *df.columns, pmod(F.hash(key), lit(partition_count)).alias("part")
                ),
                pack,
            )
        )
    if compacted:
        expand = compacted.unfold
        arrow_schema = to_arrow_schema(df.schema)
        sources.append(
            (
                compacted.rows,
                lambda batches: pack(
                    assign_partitions(
                        expand(batches), arrow_schema, key, partition_count
                    )
                ),
            )
        )
    return (
        union_all(
            source.mapInArrow(pack_fn, "part int, bundle binary")
            for source, pack_fn in sources
        )
        .repartitionById(partition_count, "part")
        .mapInArrow(
            lambda batches: kernel(
                unpack_bundles(
                    batches, order_by, frequent_terms and frequent_terms.value
                )
            ),
            schema,
        )
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer input files than cores, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if len(df.inputFiles()) < cores else df
