"""DuckDB reference queries for the standard gold rule applied to an exact top-4 search."""

from twinsift.entities import CORE_PROVIDER_ENTITIES, SEARCHED_CUSTOMER_ENTITIES, Entity
from twinsift.plans.fragments_sql import union_all_sql, matches, texts, tokens


def _candidate_counts(entity: Entity) -> str:
    """Build a subquery that counts, per ``id``, all ``candidates`` and those that meet the threshold (``reaching``).

    A record appears in its own results unless four smaller ids tie with it, at score 1 (or 0 if it has no tokens).
    """
    return f"""(
        SELECT id, candidates, least(matched, candidates) AS reaching
        FROM (
            SELECT id, coalesce(matched, 0) AS matched,
                   if(len({tokens("text")}) = 0, row_number() OVER (ORDER BY id) - 1, coalesce(tied, 0)) AS ahead,
                   least(count(*) OVER (), 4) - (ahead < 4)::INTEGER AS candidates
            FROM {texts(entity)}
            LEFT JOIN (SELECT a, count(*) AS matched, count(*) FILTER (score = 1 AND b < a) AS tied
                       FROM {matches(entity)} GROUP BY a) ON a = id))"""


def _gold_copies(entity: Entity, owner_column: str) -> str:
    return f"""
        SELECT '{entity.name}' AS entity_name, {entity.key} AS record_id, {owner_column},
               coalesce(candidates - reaching, 1) AS gold_copies
        FROM {entity.name} LEFT JOIN {_candidate_counts(entity)} ON id = {entity.match_column or entity.key}
        WHERE gold_copies > 0"""


CUSTOMER_GOLD_COPIES = union_all_sql(
    SEARCHED_CUSTOMER_ENTITIES, lambda entity: _gold_copies(entity, "customer_id")
)

PROVIDER_GOLD_COPIES = union_all_sql(
    CORE_PROVIDER_ENTITIES, lambda entity: _gold_copies(entity, "provider_id")
)

PROVIDER_RUN_SUMMARY = (
    union_all_sql(
        CORE_PROVIDER_ENTITIES,
        lambda entity: f"""
            SELECT '{entity.name}' AS entity_name, 'done' AS run_status, count(*) AS bronze_rows,
                   coalesce(sum(candidates), 0)::BIGINT AS candidate_rows,
                   count(*) FILTER (reaching > 0) AS duplicate_count, 13::BIGINT AS report_rows,
                   coalesce(sum(candidates - reaching), 0)::BIGINT AS gold_rows,
                   count(*) FILTER (candidates > reaching OR candidates = 0) AS gold_records
            FROM {_candidate_counts(entity)}""",
    )
    + " UNION ALL SELECT 'provider_specialities', 'skipped', NULL, NULL, NULL, NULL, NULL, NULL"
)
