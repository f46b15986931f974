"""DuckDB SQL reference query for the setup jobs."""

from twinsift.entities import CUSTOMER_DOMAIN
from twinsift.plans.fragments_sql import union_all_sql
from twinsift.sources.schemas import column_types

STORED_CUSTOMER_COLUMNS = union_all_sql(
    (
        f"""SELECT '{entity.name}' AS entity_name, '{name}' AS column_name, {position} AS column_position,
                   '{dtype}' AS column_type, count(*) AS row_count, count(*) - count({name}) AS null_count,
                   {f"coalesce(sum(length({name})), 0)" if dtype == "string" else "NULL"}::BIGINT AS total_length
            FROM {entity.name}"""
        for entity in CUSTOMER_DOMAIN
        for position, (name, dtype) in enumerate(column_types(entity.name), start=1)
    ),
    str,
)
