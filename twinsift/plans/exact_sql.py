"""DuckDB reference queries for the exact duplicate detection jobs."""

from twinsift.entities import CORE_ENTITIES
from twinsift.plans.fragments_sql import union_all_sql
from twinsift.sources.schemas import column_names

EXACT_DUPLICATE_GROUPS = union_all_sql(
    CORE_ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity_name, min({entity.key}) AS kept_id, max({entity.key}) AS last_id,
               count(*) AS copies
        FROM {entity.name} GROUP BY {", ".join(column_names(entity.name)[1:])} HAVING copies > 1""",
)

DOUBLE_POSTINGS = """
    WITH ordered AS (
        SELECT *, (customer_id, transaction_amount, transaction_type, payment_method) AS series,
               lag(transaction_id) OVER in_series AS previous_id,
               (transaction_date - lag(transaction_date) OVER in_series)::INTEGER AS days_apart
        FROM customer_transactions
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
        WINDOW in_series AS (PARTITION BY customer_id, transaction_amount, transaction_type, payment_method
                             ORDER BY transaction_date, transaction_id))
    SELECT transaction_id, customer_id, previous_id, days_apart,
           last_value(if(days_apart <= 3, NULL, transaction_id) IGNORE NULLS)
               OVER (PARTITION BY series ORDER BY transaction_date, transaction_id) AS first_id
    FROM ordered QUALIFY days_apart <= 3"""
