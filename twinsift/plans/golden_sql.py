"""DuckDB reference queries for the golden record jobs."""

from twinsift.entities import CUSTOMER_DOMAIN, CUSTOMERS, PROVIDERS
from twinsift.plans.fragments_sql import clusters, union_all_sql


def _latest_non_blank_sql(*columns: str) -> str:
    return ", ".join(
        f"""first({name} ORDER BY last_updated_date DESC NULLS LAST, customer_id)
                FILTER (trim({name}::VARCHAR, ' ') <> '') AS {name}"""
        for name in columns
    )


GOLDEN_CUSTOMERS = f"""
    SELECT cluster_id,
           {_latest_non_blank_sql("first_name", "last_name", "middle_name", "gender", "date_of_birth", "email", "phone")},
           min(created_date) AS created_date, max(last_updated_date) AS last_updated_date, {_latest_non_blank_sql("status")},
           count(*) AS member_count
    FROM customer_profiles JOIN {clusters(CUSTOMERS)} USING (customer_id) GROUP BY cluster_id"""

PROVIDER_DIRECTORY = f"""
    WITH members AS MATERIALIZED (SELECT * FROM providers JOIN {clusters(PROVIDERS)} USING (provider_id)),
    spoken AS (SELECT DISTINCT cluster_id, lower(trim(unnest(split(languages_spoken, ',')), ' ')) AS entry
               FROM members),
    entries AS (
        SELECT cluster_id, count(*) OVER (PARTITION BY cluster_id) AS member_count, full_name, npi_number FROM members
        QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY last_updated_date DESC NULLS LAST, provider_id) = 1)
    SELECT *,
           (SELECT coalesce(string_agg(entry, ',' ORDER BY entry), '') FROM spoken
            WHERE entry <> '' AND cluster_id = entries.cluster_id) AS languages,
           (SELECT count(*) FROM provider_locations JOIN members USING (provider_id)
            WHERE cluster_id = entries.cluster_id) AS location_count,
           (SELECT count(DISTINCT (identifier_type, identifier_value))
            FROM provider_identifiers JOIN members USING (provider_id)
            WHERE identifier_type IS NOT NULL AND identifier_value IS NOT NULL
              AND cluster_id = entries.cluster_id) AS identifier_count
    FROM entries"""

REKEYED_ROWS = f"WITH members AS MATERIALIZED {clusters(CUSTOMERS)}\n" + union_all_sql(
    CUSTOMER_DOMAIN[1:],
    lambda entity: f"""
        SELECT '{entity.name}' AS entity_name, {entity.key} AS record_id, customer_id AS old_customer_id,
               cluster_id AS new_customer_id
        FROM {entity.name} JOIN members USING (customer_id) WHERE customer_id <> cluster_id""",
)

MERGED_PREFERENCES = f"""
    SELECT cluster_id, preference_type, bool_and(opted_in) AS opted_in,
           arg_max(preference_value, preference_id) AS preference_value, count(*) AS source_rows,
           count(DISTINCT opted_in) = 2 AS has_conflict
    FROM customer_preferences JOIN {clusters(CUSTOMERS)} USING (customer_id)
    WHERE preference_type IS NOT NULL GROUP BY cluster_id, preference_type"""

UNIFIED_CUSTOMERS = f"""
    WITH members AS MATERIALIZED {clusters(CUSTOMERS)}
    SELECT cluster_id, member_count, main_address_id, coalesce(contacts, 0) AS contact_count,
           coalesce(payments, 0) AS transaction_count, coalesce(cents, 0)::BIGINT AS total_cents, last_transaction_date
    FROM (SELECT cluster_id, count(*) AS member_count FROM members GROUP BY ALL)
    LEFT JOIN (SELECT cluster_id, first(address_id ORDER BY is_primary IS TRUE DESC, address_id DESC) AS main_address_id
               FROM customer_addresses JOIN members USING (customer_id) GROUP BY ALL) USING (cluster_id)
    LEFT JOIN (SELECT cluster_id, count(DISTINCT lower(contact_value)) AS contacts
               FROM customer_contacts JOIN members USING (customer_id) GROUP BY ALL) USING (cluster_id)
    LEFT JOIN (SELECT cluster_id, count(*) AS payments, max(transaction_date) AS last_transaction_date,
                      sum(try_cast(round(transaction_amount::DOUBLE * 100) AS BIGINT)) AS cents
               FROM customer_transactions JOIN members USING (customer_id) GROUP BY ALL) USING (cluster_id)"""
