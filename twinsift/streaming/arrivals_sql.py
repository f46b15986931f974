"""DuckDB reference queries for the output of the file ingestion streams after all files are processed."""

from twinsift.plans.licenses_sql import VALIDATED_INTAKE

DISTINCT_TRANSACTIONS = """
    SELECT min(transaction_id) AS transaction_id, * EXCLUDE (transaction_id), count(*) AS copies
    FROM customer_transactions GROUP BY ALL"""

INTAKE_SUMMARY = f"""
    SELECT batch_name, count(*) FILTER (NOT (bad_number OR bad_date)) AS accepted_rows,
           count(*) FILTER (bad_number OR bad_date) AS rejected_rows, count(*) FILTER (bad_number) AS bad_number_rows,
           count(*) FILTER (bad_date) AS bad_date_rows,
           max(expiration_date) FILTER (NOT (bad_number OR bad_date)) AS latest_expiration
    FROM ({VALIDATED_INTAKE}) GROUP BY batch_name"""
