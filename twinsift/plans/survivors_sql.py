"""DuckDB SQL reference queries for the gold-layer rules that write each record at most once."""

from twinsift.entities import ADDRESSES, CORE_ENTITIES, CUSTOMERS, Entity
from twinsift.plans.fragments_sql import components, union_all_sql, matches, texts


def _matches_within_parent_sql(entity: Entity) -> str:
    if not entity.owner:
        return matches(entity)
    return f"""(
        SELECT a, b, score FROM {matches(entity)}
        JOIN {entity.name} x ON x.{entity.key} = a JOIN {entity.name} y ON y.{entity.key} = b
        WHERE (x.{entity.owner} = y.{entity.owner}) IS TRUE)"""


UNMATCHED_CUSTOMERS = (
    f"SELECT * FROM customer_profiles ANTI JOIN {matches(CUSTOMERS)} ON a = customer_id"
)

DUPLICATE_ADDRESSES = f"""
    SELECT address_id, customer_id, min(b) AS duplicate_of, arg_min(score, b) AS search_score
    FROM customer_addresses LEFT JOIN {_matches_within_parent_sql(ADDRESSES)} ON a = address_id AND b < a GROUP BY ALL"""

SURVIVORS = union_all_sql(
    CORE_ENTITIES,
    lambda entity: f"""
        SELECT '{entity.name}' AS entity_name, cluster_id AS record_id, count(*) AS group_size
        FROM {components(texts(entity), _matches_within_parent_sql(entity))} GROUP BY cluster_id""",
)
