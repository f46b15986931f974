"""DuckDB reference queries for the data steward review jobs."""

from twinsift.entities import CUSTOMERS
from twinsift.plans.fragments_sql import (
    THRESHOLDS,
    VALID_REVIEWS,
    best_matches,
    union_all_sql,
    matches,
    score_pairs_sql,
    normalize_text_sql,
    texts,
    token_counts,
)
from twinsift.plans.reviews import BLOCKING_COLUMNS

_SCORED_REVIEWS = f"""(
    WITH reviewed AS (SELECT left_id AS a, right_id AS b, is_match FROM {VALID_REVIEWS})
    SELECT * FROM reviewed JOIN {score_pairs_sql("reviewed", token_counts(texts(CUSTOMERS)))} USING (a, b))"""

REVIEW_QUEUE = f"""
    WITH earlier AS (SELECT * FROM {matches(CUSTOMERS, 0.85)} WHERE b < a)
    SELECT (row_number() OVER (ORDER BY score DESC, b, a))::INTEGER AS queue_position,
           b AS left_id, a AS right_id, score AS search_score
    FROM {best_matches("earlier")}
    ANTI JOIN match_reviews r
        ON is_match IS NOT NULL AND least(r.left_id, r.right_id) = b AND greatest(r.left_id, r.right_id) = a
    WHERE score < 0.95 ORDER BY queue_position LIMIT 50"""

QUALITY_BY_THRESHOLD = f"""
    SELECT *, row_number() OVER (ORDER BY f1 DESC NULLS LAST, threshold DESC) = 1 AS is_recommended
    FROM (
        SELECT threshold,
               count(*) FILTER (score >= threshold AND is_match) AS true_positives,
               count(*) FILTER (score >= threshold AND NOT is_match) AS false_positives,
               count(*) FILTER (score < threshold AND is_match) AS false_negatives,
               count(*) FILTER (score < threshold AND NOT is_match) AS true_negatives,
               true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
               true_positives / nullif(true_positives + false_negatives, 0) AS match_recall,
               2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1
        FROM {THRESHOLDS} LEFT JOIN {_SCORED_REVIEWS} ON true GROUP BY threshold)"""

# Isotonic regression: among intervals containing a point, take the minimum mean per start, then the maximum of those.
CALIBRATED_SCORES = f"""
    WITH percents AS MATERIALIZED (
        SELECT floor(score::DECIMAL(10, 9) * 100)::INTEGER AS score_percent, count(*) AS review_count,
               count(*) FILTER (is_match) AS match_count
        FROM {_SCORED_REVIEWS} GROUP BY ALL),
    stretches AS (
        SELECT x.score_percent AS low, y.score_percent AS high,
               sum(y.match_count) OVER stretch / sum(y.review_count) OVER stretch AS mean
        FROM percents x JOIN percents y ON x.score_percent <= y.score_percent
        WINDOW stretch AS (PARTITION BY x.score_percent ORDER BY y.score_percent))
    SELECT score_percent, review_count, match_count, max(lowest) AS match_probability
    FROM (SELECT percents.*, low, min(mean) AS lowest
          FROM percents JOIN stretches ON score_percent BETWEEN low AND high GROUP BY ALL)
    GROUP BY ALL"""

BLOCKING_KEY_METRICS = union_all_sql(
    BLOCKING_COLUMNS,
    lambda name: f"""
        WITH keyed AS (SELECT customer_id, {normalize_text_sql(name)} AS block FROM customer_profiles)
        SELECT '{name}' AS key_column, *
        FROM (SELECT count(*) AS block_count, coalesce(max(size), 0) AS largest_block,
                     coalesce(sum(size * (size - 1) // 2), 0)::BIGINT AS pair_count
              FROM (SELECT count(*) AS size FROM keyed WHERE block IS NOT NULL GROUP BY block))
        POSITIONAL JOIN (
            SELECT count(*) FILTER (x.block = y.block) AS matches_kept,
                   matches_kept / nullif(count(*), 0) AS match_recall
            FROM {VALID_REVIEWS} JOIN keyed x ON x.customer_id = left_id JOIN keyed y ON y.customer_id = right_id
            WHERE is_match)""",
)
