"""Tests that jobs run sequentially on a shared target do not corrupt each other's stored state."""

import shutil

import pytest
from tests.made_up import read_table, write_table
from twinsift.plans.changes import cluster_id_changes, incremental_match_refresh
from twinsift.plans.index import index_sync
from twinsift.plans.index_sql import CURRENT_INDEX
from twinsift.streaming.customers import stream_index_sync
from twinsift.streaming.customers_sql import FINAL_INDEX

SYNC_JOBS = {index_sync: CURRENT_INDEX, stream_index_sync: FINAL_INDEX}


@pytest.mark.parametrize("job", [incremental_match_refresh, cluster_id_changes])
def test_late_arriving_stale_changes_are_ignored(
    spark, target, odd_tables, tmp_path, job
):
    assert job(spark, odd_tables, target).count()
    change_feed = sorted(
        read_table(odd_tables, "customer_changes"),
        key=lambda change: change["change_id"],
    )
    latest_change_ids = {
        change["customer_id"]: change["change_id"] for change in change_feed
    }.values()
    write_table(
        tmp_path,
        "customer_changes",
        [
            change
            for change in change_feed
            if change["change_id"] not in latest_change_ids
        ],
    )
    shutil.copy(f"{odd_tables}/customer_profiles.parquet", tmp_path)
    assert job(spark, tmp_path, target).collect() == []
