"""Shared fragments for the ``*_sql`` modules, which define each job's expected output in DuckDB SQL.

These queries enumerate record pairs explicitly. They are meant for tests on small tables and do not scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from twinsift.entities import CUSTOMERS, REPORT_THRESHOLDS, Entity
from twinsift.sources.schemas import column_names, column_types

CUSTOMER_COLUMNS = ", ".join(column_names(CUSTOMERS.name))
THRESHOLDS = f"(SELECT unnest({list(REPORT_THRESHOLDS)}::DOUBLE[]) AS threshold)"

CURRENT_CUSTOMERS = f"""(
    SELECT {CUSTOMER_COLUMNS}, change_id AS last_change_id
    FROM (SELECT * FROM customer_changes UNION ALL BY NAME SELECT * FROM customer_profiles)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_type IS DISTINCT FROM 'delete')"""

VALID_REVIEWS = """(
    SELECT * FROM match_reviews
    WHERE is_match IS NOT NULL AND left_id <> right_id
      AND left_id IN (SELECT customer_id FROM customer_profiles)
      AND right_id IN (SELECT customer_id FROM customer_profiles))"""


def union_all_sql(items: Iterable, build_query: Callable[..., str]) -> str:
    return "\nUNION ALL\n".join(f"({build_query(item)})" for item in items)


def content(entity: Entity) -> list[str]:
    return entity.content_columns(column_names(entity.name))


def combined_text_sql(entity: Entity) -> str:
    types = dict(column_types(entity.name))
    float_template = "replace(replace({}::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity')"
    columns = [
        float_template.format(name) if types[name] == "float" else name
        for name in content(entity)
    ]
    return f"concat_ws(',', {', '.join(columns)})"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}::VARCHAR), '[\p{{L}}0-9]+')"


def normalize_text_sql(text: str) -> str:
    return (
        rf"nullif(regexp_replace(lower({text}::VARCHAR), '[^\p{{L}}0-9]', '', 'g'), '')"
    )


def texts(entity: Entity, source: str | None = None) -> str:
    return f"(SELECT {entity.key} AS id, {combined_text_sql(entity)} AS text FROM {source or entity.name})"


def token_counts(records_sql: str) -> str:
    """Build SQL for each token's count ``n`` and each record's sum of ``squares``, from ``id`` and ``text``."""
    return f"""(
        SELECT id, token, count(*) AS n, sum(count(*) * count(*)) OVER (PARTITION BY id) AS squares
        FROM (SELECT id, unnest({tokens("text")}) AS token FROM {records_sql})
        GROUP BY id, token)"""


def score_pairs_sql(pairs_sql: str, counts_sql: str) -> str:
    """Build SQL for the cosine similarity ``score`` of each distinct pair of ids ``a`` and ``b``."""
    return f"""(
        SELECT a, b, coalesce(round(sum(x.n * y.n) / sqrt(max(x.squares) * max(y.squares)), 9), 0) AS score
        FROM (SELECT DISTINCT a, b FROM {pairs_sql})
        LEFT JOIN {counts_sql} x ON x.id = a
        LEFT JOIN {counts_sql} y ON y.id = b AND y.token = x.token
        GROUP BY a, b)"""


def matches_from_token_counts(counts_sql: str, threshold: float) -> str:
    """Build SQL for directed pairs of different ids that score at or above the threshold.

    Uses prefix filtering: a pair is scored only if, for some shared token, the product of the records'
    squared-norm fractions from that token and all more frequent ones reaches the squared threshold.
    """
    min_share = threshold**2 - 1e-4
    return f"""(
        WITH counts AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY token) AS holders FROM {counts_sql}),
        rarer AS MATERIALIZED (
            SELECT id, token, sum(n * n) OVER (PARTITION BY id ORDER BY holders DESC, token) / squares AS share
            FROM counts QUALIFY share >= {min_share}),
        sharing AS (
            SELECT x.id AS a, y.id AS b FROM rarer x JOIN rarer y USING (token)
            WHERE x.id <> y.id AND x.share * y.share >= {min_share})
        SELECT * FROM {score_pairs_sql("sharing", "counts")} WHERE score >= {threshold})"""


def matches(
    entity: Entity, threshold: float | None = None, source: str | None = None
) -> str:
    return matches_from_token_counts(
        token_counts(texts(entity, source)), threshold or entity.threshold
    )


def components(ids_sql: str, edges_sql: str) -> str:
    """Build SQL for connected components (``id``, ``cluster_id``), given edges ``a``, ``b`` in both directions."""
    return f"""(
        WITH RECURSIVE edges AS MATERIALIZED (SELECT a, b FROM {edges_sql}),
        reached(id, origin) AS (
            SELECT id, id FROM {ids_sql} WHERE id NOT IN (SELECT a FROM edges WHERE b < a)
            UNION
            SELECT b, origin FROM reached JOIN edges ON a = id)
        SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)"""


def clusters(entity: Entity, source: str | None = None) -> str:
    """Build SQL that maps each entity key to its ``cluster_id`` at the entity's threshold."""
    components_sql = components(texts(entity, source), matches(entity, source=source))
    return f"(SELECT id AS {entity.key}, cluster_id FROM {components_sql})"


def best_matches(matches_sql: str) -> str:
    return f"(SELECT * FROM {matches_sql} QUALIFY row_number() OVER (PARTITION BY a ORDER BY score DESC, b) = 1)"
