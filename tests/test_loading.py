from collections import Counter

import pytest

from tests.expected import assert_same_rows, collect_row_counts, run_sql
from tests.made_up import write_table
from twinsift.entities import (
    CUSTOMER_DOMAIN,
    CUSTOMERS,
    LICENSES,
    METRICS,
    PROVIDER_DOMAIN,
)
from twinsift.plans.defaults import (
    assign_default_preferences,
    backfill_customer_contacts,
)
from twinsift.plans.defaults_sql import MISSING_CONTACTS
from twinsift.plans.licenses import merge_licenses
from twinsift.plans.licenses_sql import ACCEPTED_LICENSES, DISTINCT_LICENSES
from twinsift.plans.setup import (
    PrimaryKeyViolationError,
    append_keyless,
    create_tables,
    keyless_delivery_load,
    load_entity,
    provider_setup_load,
    setup,
)
from twinsift.sources.inputs import SchemaMismatchError, read_input
from twinsift.sources.schemas import column_types
from twinsift.sources.target import LAYERS


def test_setup_creates_all_layers_and_typed_tables(spark, target):
    create_tables(target, CUSTOMER_DOMAIN + PROVIDER_DOMAIN)
    assert all(
        spark.catalog.databaseExists(f"{target.name}_{layer}") for layer in LAYERS
    )
    assert all(
        target.records(entity).dtypes == column_types(entity.name)
        for entity in PROVIDER_DOMAIN
    )
    assert sum(len(column_types(entity.name)) for entity in PROVIDER_DOMAIN) == 194


@pytest.mark.parametrize("keys", [[2, 2], [2, None], [2, 1]])
def test_load_with_primary_key_violation_writes_no_rows(target, tmp_path, keys):
    write_table(tmp_path / "first", CUSTOMERS.name, [{"customer_id": 1}])
    write_table(
        tmp_path / "second", CUSTOMERS.name, [{"customer_id": key} for key in keys]
    )
    setup(target, [CUSTOMERS], tmp_path / "first")
    with pytest.raises(PrimaryKeyViolationError):
        setup(target, [CUSTOMERS], tmp_path / "second")
    assert target.records(CUSTOMERS).count() == 1


def test_rejects_input_with_mismatched_schema(spark, target, tmp_path):
    spark.range(1).toDF("customer_id").write.parquet(
        str(tmp_path / "customer_profiles.parquet")
    )
    with pytest.raises(SchemaMismatchError):
        setup(target, [CUSTOMERS], tmp_path)


def test_licenses_are_cast_and_assigned_keys_or_quarantined(spark, target, odd_tables):
    first_load = provider_setup_load(spark, odd_tables, target).toArrow()
    assert_same_rows(
        first_load.drop_columns(LICENSES.key), run_sql(odd_tables, ACCEPTED_LICENSES)
    )
    intake_counts = collect_row_counts(read_input(spark, odd_tables, "license_intake"))
    rejected_rows = target.table("bronze", "license_quarantine").read().collect()
    assert Counter(row[:-1] for row in rejected_rows) <= intake_counts and all(
        row.reject_reason for row in rejected_rows
    )
    assert first_load.num_rows + len(rejected_rows) == intake_counts.total()

    setup(target, [LICENSES], odd_tables)
    old_keys = set(first_load[LICENSES.key].to_pylist())
    new_keys = {row[0] for row in target.records(LICENSES).collect()} - old_keys
    assert len(old_keys) == len(new_keys) == first_load.num_rows and 0 < min(
        old_keys
    ) <= max(old_keys) < min(new_keys)


def test_license_merge_is_order_independent_and_idempotent(spark, target, odd_tables):
    intake_df = read_input(spark, odd_tables, "license_intake")
    for batch_names in (["z"], ["a", "é", "z"], ["B", "a"]):
        merged_df = merge_licenses(
            target, intake_df.filter(intake_df.batch_name.isin(batch_names))
        )
    assert_same_rows(merged_df, run_sql(odd_tables, DISTINCT_LICENSES))
    rejected_count = target.batch_table("silver", "license_quarantine").read().count()
    assert (
        rejected_count
        == intake_df.count() - run_sql(odd_tables, ACCEPTED_LICENSES).num_rows
    )


def test_backfill_is_idempotent_and_assigns_new_keys(spark, target, odd_tables):
    existing_rows = collect_row_counts(
        read_input(spark, odd_tables, "customer_contacts")
    )
    added_df = backfill_customer_contacts(spark, odd_tables, target)
    assert_same_rows(added_df.drop("contact_id"), run_sql(odd_tables, MISSING_CONTACTS))
    assert backfill_customer_contacts(spark, odd_tables, target).count() == 0
    new_rows = Counter((*row, None) for row in added_df.collect())
    assert (
        collect_row_counts(target.table("bronze", "customer_contacts").read())
        == existing_rows + new_rows
    )
    assert (
        len({row[0] for row in new_rows}) == len(new_rows)
        and min(new_rows)[0] > max(existing_rows)[0]
    )


def test_default_preferences_are_stored_with_unique_keys(spark, target, odd_tables):
    assigned_df = assign_default_preferences(spark, odd_tables, target).drop(
        "row_position"
    )
    stored_df = target.table("bronze", "customer_preferences").read()
    assert collect_row_counts(stored_df.drop("preference_id")) == collect_row_counts(
        assigned_df
    )
    assert set(collect_row_counts(stored_df.select("preference_id")).values()) == {1}


def test_surrogate_keys_increase_across_keyless_loads(spark, odd_tables):
    stored_df = keyless_delivery_load(spark, odd_tables)
    load_dfs = [
        stored_df.filter(f"load_number = {load_number}").drop("load_number")
        for load_number in range(3)
    ]
    inserts_df = read_input(spark, odd_tables, "customer_changes").filter(
        "change_type = 'insert'"
    )
    fields = load_dfs[0].columns[1:]
    assert collect_row_counts(load_dfs[0]) == collect_row_counts(
        read_input(spark, odd_tables, CUSTOMERS.name)
    )
    assert (
        collect_row_counts(load_dfs[1].select(fields))
        == collect_row_counts(load_dfs[2].select(fields))
        == collect_row_counts(inserts_df.select(fields))
    )
    keys = [
        key
        for _, key in sorted(stored_df.select("load_number", "customer_id").collect())
    ]
    assert keys == sorted(set(keys))


def test_keyless_load_allows_missing_columns_but_rejects_keys_and_type_mismatches(
    spark, target, tmp_path
):
    batch_df = spark.range(2).selectExpr("'visits' AS metric_name")
    batch_df.write.parquet(str(tmp_path / f"{METRICS.name}.parquet"))
    for skip_loaded in (False, True):
        load_entity(target, METRICS, tmp_path, skip_loaded)
    with pytest.raises(PrimaryKeyViolationError):
        append_keyless(
            target, METRICS, batch_df.selectExpr("*", f"1L AS {METRICS.key}")
        )
    with pytest.raises(SchemaMismatchError):
        append_keyless(target, METRICS, batch_df.selectExpr("*", "1 AS provider_id"))
    assert collect_row_counts(
        target.records(METRICS).select("provider_id", "metric_name")
    ) == {(None, "visits"): 2}
