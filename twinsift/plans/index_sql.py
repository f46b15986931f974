"""DuckDB reference queries for the silver tables and the search index."""

from twinsift.entities import CORE_ENTITIES, CUSTOMERS
from twinsift.plans.fragments_sql import (
    CURRENT_CUSTOMERS,
    union_all_sql,
    combined_text_sql,
    texts,
    token_counts,
)

COMBINED_TEXTS = union_all_sql(
    CORE_ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity_name, id AS record_id, text AS combined_data FROM {texts(entity)}""",
)

CURRENT_INDEX = f"""
    SELECT customer_id, {combined_text_sql(CUSTOMERS)} AS combined_data, coalesce(sum(n), 0)::BIGINT AS token_count,
           sqrt(coalesce(max(squares), 0)) AS vector_norm, last_change_id
    FROM {CURRENT_CUSTOMERS} LEFT JOIN {token_counts(texts(CUSTOMERS, CURRENT_CUSTOMERS))} ON id = customer_id
    GROUP BY ALL"""
