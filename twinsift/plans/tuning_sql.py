"""DuckDB SQL reference queries for the parameter tuning jobs."""

from twinsift.entities import CUSTOMERS, PROVIDERS, SEARCHED_CUSTOMER_ENTITIES
from twinsift.plans.fragments_sql import THRESHOLDS, content, union_all_sql, matches

MATCHES_BY_TOP_K = union_all_sql(
    SEARCHED_CUSTOMER_ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity_name, num_results, count(found) AS matched_records,
               count(*) FILTER (found >= num_results - 1) AS full_records,
               count(*) FILTER (found > num_results - 1) AS cut_records,
               coalesce(sum(found), 0)::BIGINT AS total_matches,
               sum(least(coalesce(found, 0), num_results - 1))::BIGINT AS kept_matches
        FROM (SELECT unnest([2, 4, 10, 20, 50]) AS num_results)
        LEFT JOIN (SELECT count(*) AS found FROM {matches(entity)} GROUP BY a) ON true
        GROUP BY num_results""",
)

RETAINED_BY_THRESHOLD = f"""
    WITH per_provider AS (
        SELECT threshold, count(*) AS found, bool_or(b < a) AS has_earlier
        FROM {THRESHOLDS} JOIN {matches(PROVIDERS, 0.75)} ON score >= threshold GROUP BY threshold, a)
    SELECT threshold, (coalesce(sum(found), 0) // 2)::BIGINT AS pair_count, count(found) AS duplicate_count,
           (SELECT count(*) FROM providers) - count(found) AS strict_kept,
           (SELECT count(*) FROM providers) - count(*) FILTER (has_earlier) AS keep_first_kept,
           count(*) FILTER (found >= 3) AS vanishing_records
    FROM {THRESHOLDS} LEFT JOIN per_provider USING (threshold) GROUP BY threshold"""

DUPLICATES_BY_EXCLUSION = (
    f"WITH baseline AS MATERIALIZED (SELECT DISTINCT a FROM {matches(CUSTOMERS)})\n"
    + union_all_sql(
        ["none", *content(CUSTOMERS)],
        lambda column: f"""
        SELECT '{column}' AS excluded_column, count(setting.a) AS duplicate_count,
               count(*) - count(baseline.a) AS gained, count(*) - count(setting.a) AS lost
        FROM (SELECT DISTINCT a FROM {matches(CUSTOMERS.ignoring(column))}) setting
        FULL JOIN baseline ON setting.a = baseline.a""",
    )
)
