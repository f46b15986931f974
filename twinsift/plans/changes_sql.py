"""DuckDB reference queries for the change feed jobs."""

from twinsift.entities import CUSTOMERS
from twinsift.plans.fragments_sql import (
    CURRENT_CUSTOMERS,
    CUSTOMER_COLUMNS,
    best_matches,
    clusters,
    content,
    matches,
)
from twinsift.sources.schemas import column_names


def _changed_columns_sql(columns: list[str]) -> str:
    changed_name_exprs = ", ".join(
        f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)" for name in columns
    )
    return f"concat_ws(',', {changed_name_exprs})"


MERGED_CUSTOMERS = f"SELECT * FROM {CURRENT_CUSTOMERS}"

SNAPSHOT_DIFFERENCES = f"""
    SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'inserted' WHEN n.customer_id IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_kind,
           if(change_kind = 'updated', {_changed_columns_sql(column_names(CUSTOMERS.name))}, NULL) AS changed_columns,
           change_kind = 'inserted' OR (change_kind = 'updated' AND {_changed_columns_sql(content(CUSTOMERS))} <> '')
               AS needs_new_vector
    FROM customer_profiles o FULL JOIN {CURRENT_CUSTOMERS} n ON o.customer_id = n.customer_id
    WHERE changed_columns IS DISTINCT FROM ''"""

NEW_CUSTOMER_MATCHES = f"""
    WITH arrivals AS (SELECT {CUSTOMER_COLUMNS} FROM {CURRENT_CUSTOMERS}
                      ANTI JOIN customer_profiles USING (customer_id)),
    everyone AS (SELECT * FROM arrivals UNION ALL SELECT * FROM customer_profiles),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS place
        FROM {matches(CUSTOMERS, 0.85, "everyone")} WHERE b IN (SELECT customer_id FROM customer_profiles))
    SELECT customer_id, coalesce(place, 0)::INTEGER AS match_rank, b AS existing_id, score AS search_score
    FROM arrivals LEFT JOIN ranked ON a = customer_id AND place <= 4"""

CHANGED_BEST_MATCHES = f"""
    SELECT a AS customer_id, o.b AS old_match_id, o.score AS old_score, n.b AS new_match_id, n.score AS new_score
    FROM {best_matches(matches(CUSTOMERS))} o
    FULL JOIN {best_matches(matches(CUSTOMERS, source=CURRENT_CUSTOMERS))} n USING (a)
    WHERE o.b IS DISTINCT FROM n.b OR o.score IS DISTINCT FROM n.score"""

CHANGED_CLUSTER_IDS = f"""
    SELECT customer_id, o.cluster_id AS old_cluster_id, n.cluster_id AS new_cluster_id
    FROM {clusters(CUSTOMERS)} o FULL JOIN {clusters(CUSTOMERS, CURRENT_CUSTOMERS)} n USING (customer_id)
    WHERE o.cluster_id IS DISTINCT FROM n.cluster_id"""
