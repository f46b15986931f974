"""DuckDB reference queries for the output of the customer streams after the entire change feed is processed."""

from twinsift.entities import CUSTOMERS
from twinsift.plans.fragments_sql import (
    CURRENT_CUSTOMERS,
    CUSTOMER_COLUMNS,
    best_matches,
    matches,
    matches_from_token_counts,
    combined_text_sql,
    token_counts,
)
from twinsift.plans.index_sql import CURRENT_INDEX

FINAL_INDEX = f"SELECT * EXCLUDE (token_count) FROM ({CURRENT_INDEX})"

REGISTRATION_MATCHES = f"""
    WITH arrivals AS (SELECT DISTINCT * FROM customer_changes WHERE change_type = 'insert'),
    everyone AS MATERIALIZED (
        SELECT row_number() OVER () AS id, change_id, customer_id, {combined_text_sql(CUSTOMERS)} AS text
        FROM (SELECT * FROM arrivals UNION ALL BY NAME SELECT * FROM customer_profiles)),
    found AS (
        SELECT x.change_id AS a, y.customer_id AS b, score
        FROM {matches_from_token_counts(token_counts("everyone"), CUSTOMERS.threshold)} pairs
        JOIN everyone x ON x.id = pairs.a JOIN everyone y ON y.id = pairs.b
        WHERE y.change_id IS NULL AND x.customer_id <> y.customer_id)
    SELECT change_id, customer_id, b AS existing_id, score AS search_score
    FROM arrivals LEFT JOIN {best_matches("found")} ON a = change_id"""

DAILY_CHANGES = """
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, change_type, count(*) AS deliveries,
           count(DISTINCT change_id) AS change_count, count(DISTINCT customer_id) AS customer_count,
           max(change_id) AS last_change_id
    FROM customer_changes GROUP BY ALL"""

CURRENT_CUSTOMER_SURVIVORS = f"""
    SELECT {CUSTOMER_COLUMNS} FROM {CURRENT_CUSTOMERS}
    ANTI JOIN {matches(CUSTOMERS, source=CURRENT_CUSTOMERS)} ON a = customer_id AND b < a"""
