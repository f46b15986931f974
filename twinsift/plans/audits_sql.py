"""DuckDB reference queries for the audit jobs."""

from twinsift.entities import CUSTOMERS, PROVIDERS
from twinsift.plans.fragments_sql import (
    clusters,
    content,
    union_all_sql,
    matches,
    tokens,
)

CLUSTERS_WITH_LOST_RECORDS = f"""
    SELECT cluster_id, count(*) AS member_count, count(a) AS vanished_count, count(a) = count(*) AS is_lost,
           min(customer_id) FILTER (a IS NULL) AS first_kept_id
    FROM {clusters(CUSTOMERS)}
    LEFT JOIN (SELECT a FROM {matches(CUSTOMERS)} GROUP BY a HAVING count(*) >= 3) ON a = customer_id
    GROUP BY cluster_id HAVING count(a) > 0"""

FIELD_COMPARISONS = (
    f"WITH pairs AS MATERIALIZED (FROM {matches(PROVIDERS, 0.90)} WHERE a < b)\n"
    + union_all_sql(
        content(PROVIDERS),
        lambda name: f"""
        SELECT '{name}' AS column_name,
               count(*) FILTER (class = 1) AS both_null, count(*) FILTER (class = 2) AS one_null,
               count(*) FILTER (class = 3) AS identical, count(*) FILTER (class = 4) AS cosmetic,
               count(*) FILTER (class = 5) AS different
        FROM (
            SELECT CASE WHEN x.{name} IS NULL AND y.{name} IS NULL THEN 1
                        WHEN x.{name} IS NULL OR y.{name} IS NULL THEN 2
                        WHEN x.{name} = y.{name} THEN 3
                        WHEN list_sort({tokens(f"x.{name}")}) = list_sort({tokens(f"y.{name}")}) THEN 4
                        ELSE 5 END AS class
            FROM pairs JOIN providers x ON x.provider_id = a JOIN providers y ON y.provider_id = b)""",
    )
)

DUPLICATES_BY_MONTH = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER (ORDER BY created_date NULLS LAST, customer_id) AS place FROM customer_profiles),
    repeats AS (
        SELECT DISTINCT a FROM {matches(CUSTOMERS)}
        JOIN ordered x ON x.customer_id = a JOIN ordered y ON y.customer_id = b WHERE y.place < x.place)
    SELECT date_trunc('month', created_date)::DATE AS created_month, count(*) AS record_count, count(a) AS repeat_count,
           100 * count(a) / count(*) AS percent_repeats,
           (sum(count(a)) OVER (ORDER BY created_month NULLS LAST))::BIGINT AS running_repeats
    FROM customer_profiles LEFT JOIN repeats ON a = customer_id GROUP BY created_month"""
