"""Single-pass column profiling."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from twinsift.functions.text import quote_identifier

# Maps a quoted column name and its data type to a SQL aggregate expression.
Measure = Callable[[str, str], str]


def profile_columns(table: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    """Return one row per column, even for an empty table: name, position, type, row and null counts, and ``measures``."""
    profile_structs = []
    for position, (name, data_type) in enumerate(table.dtypes, start=1):
        column = quote_identifier(name)
        field_exprs = {
            "column_name": repr(name),
            "column_position": position,
            "column_type": repr(data_type),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            **{
                alias: measure(column, data_type) for alias, measure in measures.items()
            },
        }
        profile_structs.append(
            f"struct({', '.join(f'{expr} AS {alias}' for alias, expr in field_exprs.items())})"
        )
    return table.selectExpr(
        f"array({', '.join(profile_structs)}) AS described"
    ).selectExpr("inline(described)")
