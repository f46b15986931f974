"""Skew-resistant joins for data in which a few hot keys account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from twinsift.functions.text import quote_identifier
from twinsift.operators.frames import prefix_columns
from twinsift.scratch import materialize_with_count
from twinsift.session import BROADCAST_ROWS, HOT_KEY_ROWS, get_shuffle_partitions

# Only the most frequent keys are salted. Any key beyond this limit has under 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000
# This many salts per shuffle partition is enough to distribute a key almost evenly.
MAX_SALTS_PER_PARTITION = 8

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "inner",
    rows_per_key: int | None = None,
    table_rows: int | None = None,
    join: Join = DataFrame.join,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to ``table``.

    Callers pass any upper bounds they already know. A small ``table_rows`` selects a broadcast join
    and a small ``rows_per_key`` a regular join. Otherwise the keys are counted and hot keys are salted.
    A custom ``join`` receives the final join keys, including any salt, so its other steps can reuse the shuffle.
    """
    spark = rows.sparkSession
    if table_rows is not None and table_rows <= BROADCAST_ROWS.of(spark):
        return join(rows, broadcast(table), [on], how)
    if rows_per_key is not None and rows_per_key <= HOT_KEY_ROWS.of(spark):
        return join(rows, table, [on], how)
    return salted_join(
        rows, table, on, how, rows.groupBy(quote_identifier(on)).count(), join
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str,
    key_counts: DataFrame,
    join: Join = DataFrame.join,
) -> DataFrame:
    """Join ``rows`` to ``table``, salting each hot key (including null) according to its row count.

    ``key_counts`` has two columns: the join key and its row count.
    """
    spark = rows.sparkSession
    skew_threshold = HOT_KEY_ROWS.of(spark)
    hot_keys, hot_key_count = materialize_with_count(
        key_counts.toDF("_hot_key", "_rows").filter(f"_rows > {skew_threshold}")
    )
    if not hot_key_count:
        return join(rows, table, [on], how)
    keys_to_salt = broadcast(
        hot_keys.orderBy(desc("_rows"), "_hot_key").limit(MAX_SALTED_KEYS)
    )
    max_salts = MAX_SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    num_salts_expr = f"if(_rows IS NULL, 1, least(ceil({MAX_SALTS_PER_PARTITION} * _rows / {skew_threshold}), {max_salts}))"

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(
            keys_to_salt, expr(f"{quote_identifier(on)} <=> _hot_key"), "left"
        )
        return joined_df.withColumn("_salt", expr(salt_expr)).drop("_hot_key", "_rows")

    salted_df = with_salt(
        rows,
        f"pmod(xxhash64({', '.join(map(quote_identifier, rows.columns))}), {num_salts_expr})",
    )
    replicated_df = with_salt(table, f"explode(sequence(0, {num_salts_expr} - 1))")
    return join(salted_df, replicated_df, [on, "_salt"], how).drop("_salt")


def join_pair_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add the columns of both records as ``left_*`` and ``right_*``. Pairs with an unknown id are dropped."""
    pairs, pair_count = materialize_with_count(pairs)
    for side in ("left", "right"):
        pairs = lookup(
            pairs, prefix_columns(records, side), f"{side}_id", rows_per_key=pair_count
        )
    return pairs
