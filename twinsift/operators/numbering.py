"""Row numbers, running totals and surrogate keys, computed without a single-partition shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from twinsift.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in the low 33 bits.
ROW_INDEX_MASK = 2**33 - 1


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Range-partition and sort, adding the partition id (``_range``) and the row index within it (``_place``).

    The result is materialized because range bounds are sampled.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.selectExpr(
            *keep,
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {ROW_INDEX_MASK} AS _place",
        )
    )


def _with_partition_offsets(partitioned_df: DataFrame, weight_expr: str) -> DataFrame:
    """Add ``_offset``, the total weight of all preceding partitions. Collects one total per shuffle partition."""
    totals = dict(
        partitioned_df.groupBy("_range").agg(expr(f"sum({weight_expr})")).collect()
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return partitioned_df.withColumn(
        "_offset",
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"),
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must have no ties; ``keep`` limits the columns retained."""
    keep = keep or df.columns
    offset_df = _with_partition_offsets(
        range_partition_and_sort(df, order_by, keep), "1"
    )
    return offset_df.select(*keep, expr("_offset + _place + 1").alias(output_column))


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight_column: str,
    output_column: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight_column``, including the current row."""
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_df = _with_partition_offsets(
        range_partition_and_sort(df, order_by), weight_column
    )
    return offset_df.select(
        *df.columns,
        (col("_offset") + F.sum(weight_column).over(running_window)).alias(
            output_column
        ),
    )


def get_max_key(df: DataFrame, key_column: str) -> int:
    """Return the largest key, or 0 if there are no positive keys."""
    return max(df.agg(F.max(key_column)).first()[0] or 0, 0)


def with_surrogate_keys(
    df: DataFrame, key_column: str, existing_df: DataFrame
) -> DataFrame:
    """Prepend a unique, positive surrogate key greater than every key in ``existing_df``. Keys are not consecutive.

    Keys are only stable once the rows are written, so materialize the result before reusing it.
    """
    return df.select(
        (
            monotonically_increasing_id() + (get_max_key(existing_df, key_column) + 1)
        ).alias(key_column),
        "*",
    )
