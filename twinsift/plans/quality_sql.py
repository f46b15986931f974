"""DuckDB reference queries for the data quality checks on the raw tables."""

from twinsift.entities import CORE_ENTITIES
from twinsift.plans.fragments_sql import (
    union_all_sql,
    normalize_text_sql,
    texts,
    token_counts,
)
from twinsift.plans.quality import FEEDS_WITH_PRIMARY_KEY, PROVIDER_LIST_COLUMNS
from twinsift.sources.schemas import column_names


def _primary_key_check_sql(table: str) -> str:
    key = column_names(table)[0]
    return f"""
        SELECT '{table}' AS entity_name, '{key}' AS key_column, count(*) - count({key}) AS null_rows,
               count(DISTINCT {key}) FILTER (held_by > 1) AS repeated_keys,
               count({key}) - count(DISTINCT {key}) AS surplus_rows, count(*) = count(DISTINCT {key}) AS is_key
        FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS held_by FROM {table})"""


PRIMARY_KEY_CHECKS = union_all_sql(
    [*(entity.name for entity in CORE_ENTITIES), *FEEDS_WITH_PRIMARY_KEY],
    _primary_key_check_sql,
)

ORPHAN_RECORDS = union_all_sql(
    (entity for entity in CORE_ENTITIES if entity.parent),
    lambda entity: f"""
        SELECT '{entity.name}' AS entity_name, {entity.key} AS record_id, {entity.owner} AS parent_id,
               if(parent_id IS NULL, 'null_parent', 'unknown_parent') AS problem,
               count(*) OVER (PARTITION BY parent_id) AS rows_with_parent_id
        FROM {entity.name} ANTI JOIN {entity.parent} USING ({entity.owner})""",
)

NPI_CONFLICTS = f"""
    SELECT regexp_replace(npi_number, '[^0-9]', '', 'g') AS npi, count(*) AS provider_count,
           min(provider_id) AS first_provider_id, count(DISTINCT date_of_birth) AS distinct_birth_dates,
           count(DISTINCT {normalize_text_sql("last_name")}) AS distinct_last_names,
           distinct_birth_dates > 1 OR distinct_last_names > 1 AS is_conflict
    FROM providers WHERE npi <> '' GROUP BY npi HAVING count(*) > 1"""

LIST_ENTRIES = union_all_sql(
    PROVIDER_LIST_COLUMNS,
    lambda name: f"""
        SELECT provider_id, '{name}' AS list_name, (place - 1)::INTEGER AS entry_position, trim(piece, ' ') AS entry,
               place > min(place) OVER (PARTITION BY provider_id, lower(entry)) AS is_repeat
        FROM (SELECT provider_id, unnest(split({name}, ',')) AS piece,
                     generate_subscripts(split({name}, ','), 1) AS place
              FROM providers)
        WHERE entry <> ''""",
)

FREQUENT_TOKENS = union_all_sql(
    CORE_ENTITIES,
    lambda entity: f"""
        SELECT * FROM (
            SELECT '{entity.name}' AS entity_name, token, count(*) AS record_estimate,
                   (SELECT count(*) FROM {entity.name}) AS total_record_count
            FROM {token_counts(texts(entity))} GROUP BY token)
        WHERE 100 * record_estimate >= total_record_count""",
)
