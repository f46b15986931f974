"""Streaming tests. Each input is shuffled into three files, and the stream is interrupted during the second batch."""

import random
import shutil

import pytest

from tests.expected import assert_same_rows, run_sql
from tests.made_up import read_table, write_table
from twinsift.plans import pairs_sql
from twinsift.streaming import arrivals, arrivals_sql, customers, customers_sql
from twinsift.streaming.trigger import process_available

STREAMS = {
    customers.stream_index_sync: ("customer_changes", customers_sql.FINAL_INDEX),
    customers.stream_match_arrivals: (
        "customer_changes",
        customers_sql.REGISTRATION_MATCHES,
    ),
    customers.stream_change_monitor: ("customer_changes", customers_sql.DAILY_CHANGES),
    customers.stream_gold_refresh: (
        "customer_changes",
        customers_sql.CURRENT_CUSTOMER_SURVIVORS,
    ),
    arrivals.stream_candidate_pairs: ("providers", pairs_sql.SIMILAR_PROVIDER_PAIRS),
    arrivals.stream_exact_duplicates: (
        "customer_transactions",
        arrivals_sql.DISTINCT_TRANSACTIONS,
    ),
    arrivals.stream_license_intake: ("license_intake", arrivals_sql.INTAKE_SUMMARY),
}


def fail_on_second_batch(stream, target, name, batch_handler):
    def process_batch_then_fail(batch_df, batch_number):
        batch_handler(batch_df, batch_number)
        if batch_number == 2:
            raise OSError("lost before the commit")

    process_available(stream, target, name, process_batch_then_fail)


def test_daily_counts_use_utc_regardless_of_session_time_zone(spark, odd_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    counts_df = customers.stream_change_monitor(session, odd_tables)
    assert_same_rows(counts_df, run_sql(odd_tables, customers_sql.DAILY_CHANGES))
