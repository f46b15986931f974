"""DuckDB reference queries for the clustering jobs."""

from twinsift.entities import CUSTOMERS, PROVIDERS, REPORT_THRESHOLDS
from twinsift.plans.fragments_sql import (
    clusters,
    components,
    union_all_sql,
    matches,
    score_pairs_sql,
    texts,
    token_counts,
)

CUSTOMER_CLUSTERS = f"""
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, customer_id = cluster_id AS is_survivor
    FROM {clusters(CUSTOMERS)}"""

CLUSTER_COHESION = f"""
    WITH RECURSIVE links AS MATERIALIZED {matches(PROVIDERS)},
    members AS MATERIALIZED (SELECT id AS a, cluster_id AS b FROM {components(texts(PROVIDERS), "links")}),
    walk(id, hops) USING KEY (id) AS (
        SELECT DISTINCT b, 0 FROM members
        UNION ALL
        (SELECT DISTINCT b, hops + 1 FROM walk JOIN links ON a = id WHERE b NOT IN (SELECT id FROM recurring.walk)))
    SELECT a AS provider_id, b AS cluster_id, link_count, hops, score AS survivor_score
    FROM {score_pairs_sql("members", token_counts(texts(PROVIDERS)))}
    JOIN (SELECT a, count(*) AS link_count FROM links GROUP BY a) USING (a)
    JOIN walk ON id = a"""

CLUSTERS_BY_THRESHOLD = f"WITH links AS MATERIALIZED {matches(PROVIDERS, 0.75)}\n" + union_all_sql(
    REPORT_THRESHOLDS,
    lambda threshold: f"""
        SELECT {threshold}::DOUBLE AS threshold, count(*) AS cluster_count, count(*) FILTER (size = 1) AS lone_records,
               coalesce(max(size), 0) AS largest_cluster,
               coalesce(sum(size * (size - 1) // 2), 0)::BIGINT AS implied_pairs
        FROM (SELECT count(*) AS size
              FROM {components(texts(PROVIDERS), f"(FROM links WHERE score >= {threshold})")} GROUP BY cluster_id)""",
)

CONTACT_CLUSTERS = rf"""
    WITH given AS (
        SELECT customer_id, unnest([email, phone]) AS text FROM customer_profiles
        UNION ALL
        SELECT customer_id, contact_value FROM customer_contacts SEMI JOIN customer_profiles USING (customer_id)),
    held AS (
        SELECT * FROM (
            SELECT DISTINCT customer_id,
                   if(contains(text, '@'), regexp_replace(lower(text), '[ \x{{A0}}\t\n\r]', '', 'g'),
                      nullif(regexp_extract(regexp_replace(text, '[^0-9]', '', 'g'), '\d{{10}}$'), '')) AS contact
            FROM given)
        QUALIFY count(*) OVER (PARTITION BY contact) <= 20),
    links AS (SELECT x.customer_id AS a, y.customer_id AS b FROM held x JOIN held y USING (contact))
    SELECT id AS customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM {components(texts(CUSTOMERS), "links")}"""
