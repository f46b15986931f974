"""DuckDB reference query for the feature-hashed customer vectors."""

from twinsift.entities import CUSTOMERS
from twinsift.plans.fragments_sql import texts, token_counts

HASHED_VECTORS = f"""
    SELECT id AS customer_id, (('0x' || substr(md5(token), 1, 8))::UBIGINT % 1024)::INTEGER AS dimension,
           sum(n) / sqrt(sum(sum(n) * sum(n)) OVER (PARTITION BY id)) AS weight
    FROM {token_counts(texts(CUSTOMERS))} GROUP BY id, dimension"""
