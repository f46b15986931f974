"""Read back the tables that jobs write as side outputs and compare them with the source rows."""

from collections import Counter

import pytest
from pyspark.errors import ArithmeticException

from tests.made_up import read_table, write_table
from twinsift.entities import CORE_ENTITIES, CUSTOMER_DOMAIN
from twinsift.plans.exact import exact_duplicate_groups
from twinsift.plans.golden import (
    golden_customers,
    rekey_child_tables,
    unified_customer_view,
)
from twinsift.plans.survivors import (
    address_dedupe_within_customer,
    dedupe_strict,
    dedupe_survivors,
)


def assert_gold_table_equals(target, table_name, expected_rows):
    """Assert that a gold table holds the expected rows, comparing by ``repr`` so that NaN equals NaN."""
    actual_rows = target.table("gold", table_name).read().toArrow().to_pylist()
    assert Counter(map(repr, actual_rows)) == Counter(map(repr, expected_rows))


def test_strict_dedupe_splits_unmatched_and_held_back_customers(
    spark, target, odd_tables
):
    unmatched_ids = {
        row.customer_id for row in dedupe_strict(spark, odd_tables, target).collect()
    }
    rows = read_table(odd_tables, "customer_profiles")
    assert_gold_table_equals(
        target,
        "unmatched_customers",
        [row for row in rows if row["customer_id"] in unmatched_ids],
    )
    assert_gold_table_equals(
        target,
        "held_back_customers",
        [row for row in rows if row["customer_id"] not in unmatched_ids],
    )


def test_first_addresses_table_excludes_duplicates(spark, target, odd_tables):
    results = address_dedupe_within_customer(spark, odd_tables, target).collect()
    survivor_ids = {row.address_id for row in results if row.duplicate_of is None}
    rows = read_table(odd_tables, "customer_addresses")
    assert_gold_table_equals(
        target,
        "first_addresses",
        [row for row in rows if row["address_id"] in survivor_ids],
    )


def test_survivor_and_distinct_tables_preserve_all_columns(spark, target, odd_tables):
    survivor_keys = {
        row[:2] for row in dedupe_survivors(spark, odd_tables, target).collect()
    }
    exact_duplicate_groups(spark, odd_tables, target)
    for entity in CORE_ENTITIES:
        rows = sorted(
            read_table(odd_tables, entity.name), key=lambda row: -row[entity.key]
        )
        survivors = [
            row for row in rows if (entity.name, row[entity.key]) in survivor_keys
        ]
        assert_gold_table_equals(target, f"{entity.name}_survivors", survivors)
        contents = [
            [
                value + 0 if isinstance(value, float) else value
                for value in row.values()
            ][1:]
            for row in rows
        ]
        assert_gold_table_equals(
            target,
            f"{entity.name}_distinct",
            dict(zip(map(repr, contents), rows)).values(),
        )


def test_child_rows_are_rekeyed_to_stored_golden_ids(spark, target, odd_tables):
    golden_ids = {
        row[0] for row in golden_customers(spark, odd_tables, target).collect()
    }
    golden_id_map = dict(target.table("gold", "golden_customer_ids").read().collect())
    rekey_child_tables(spark, odd_tables, target)
    customers, *children = (
        read_table(odd_tables, entity.name) for entity in CUSTOMER_DOMAIN
    )
    assert (
        len(golden_id_map) == len(customers)
        and set(golden_id_map.values()) == golden_ids
    )
    assert_gold_table_equals(
        target,
        "customer_profiles_rekeyed",
        [row for row in customers if row["customer_id"] in golden_ids],
    )
    for entity, rows in zip(CUSTOMER_DOMAIN[1:], children):
        rekeyed = [
            row
            | {"customer_id": golden_id_map.get(row["customer_id"], row["customer_id"])}
            for row in rows
        ]
        assert_gold_table_equals(target, f"{entity.name}_rekeyed", rekeyed)


def test_amount_overflow_raises_only_for_known_customers(spark, tmp_path):
    for name in ("customer_addresses", "customer_contacts"):
        write_table(tmp_path, name, [])
    amounts = [(1, 2.5), (None, 3e38), (2, 3e38), (3, 9e16), (3, 9e16)]
    transactions = [
        {"customer_id": key, "transaction_amount": amount} for key, amount in amounts
    ]
    write_table(tmp_path, "customer_transactions", transactions)
    write_table(tmp_path, "customer_profiles", [{"customer_id": 1}], part=0)
    assert unified_customer_view(spark, tmp_path).first().total_cents == 250
    write_table(tmp_path, "customer_profiles", [{"customer_id": 2}], part=1)
    with pytest.raises(ArithmeticException):
        unified_customer_view(spark, tmp_path).collect()
