"""Find rows within a given time gap of the previous row in their series, even on heavily skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lag, last, lit

from twinsift.functions.keys import fingerprint
from twinsift.operators.numbering import range_partition_and_sort
from twinsift.scratch import materialize
from twinsift.session import HOT_KEY_ROWS


def find_rows_within_gap(
    df: DataFrame, series_columns: Sequence[str], max_days: int
) -> DataFrame:
    """Return rows dated at most ``max_days`` after the previous row in their series, by ``day`` and ``id`` order.

    Adds ``previous_id``, ``days_apart`` and ``first_id``, the first row of the run. Sorted rows are
    split into parts of bounded size, and a *chunk* is one series on one day within one part. Only
    the first row of each chunk enters the series-wide window, so the size of that window is
    bounded by the number of days plus the number of parts.
    """
    sorted_df = range_partition_and_sort(
        df.withColumn("series", fingerprint(series_columns)), ["series", "day", "id"]
    )
    sorted_df = sorted_df.withColumn(
        "part", expr(f"_place DIV {HOT_KEY_ROWS.of(df.sparkSession)}")
    )

    chunk_window = Window.partitionBy("series", "day", "_range", "part").orderBy("id")
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunked_df = sorted_df.withColumns(
        {
            "previous_id": lag("id").over(chunk_window),
            "head_id": F.min("id").over(full_chunk_window),
            "tail_id": F.max("id").over(full_chunk_window),
        }
    )

    series_window = Window.partitionBy("series").orderBy("day", "id")
    run_start_id = expr(f"if(days_apart <= {max_days}, NULL, id)")
    chunk_heads = (
        chunked_df.filter("id = head_id")
        .withColumn("previous_id", lag("tail_id").over(series_window))
        .withColumn("days_apart", datediff("day", lag("day").over(series_window)))
        .withColumn(
            "first_id", last(run_start_id, ignorenulls=True).over(series_window)
        )
    )
    chunk_heads = materialize(
        chunk_heads.filter(f"days_apart <= {max_days} OR tail_id != head_id")
    )
    same_day_df = (
        chunked_df.filter("id != head_id")
        .withColumn("days_apart", lit(0))
        .join(chunk_heads.select("head_id", "first_id"), "head_id")
    )
    within_gap_df = chunk_heads.filter(f"days_apart <= {max_days}").unionByName(
        same_day_df
    )
    return within_gap_df.select(*df.columns, "previous_id", "days_apart", "first_id")
