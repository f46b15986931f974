import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from twinsift import scratch
from twinsift.parallel import run_concurrently
from twinsift.sources import files
from twinsift.sources.inputs import SchemaMismatchError
from twinsift.sources.tables import UpsertTable, Table
from twinsift.sources.target import Target


def create_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS (key, value)"
    )


def with_injected_failure(df):
    return df.selectExpr("key", "if(key > 0, raise_error('lost'), value) AS value")


def simulate_restart(target):
    """Return a target at the same location whose databases are not yet registered in the catalog."""
    return replace(target, name=f"{target.name}_again")


@pytest.mark.parametrize("name", [None, "", "two words", "a;drop"])
def test_target_rejects_invalid_name(spark, name):
    with pytest.raises(ValueError, match="target name"):
        Target(spark, name)


def test_append_resolves_columns_by_name_and_rejects_schema_mismatch(spark, target):
    table = target.table("bronze", "things")
    assert table.overwrite(create_df(spark, (1, "a"))) == 1
    table.append(create_df(spark, (2, "b")).select("value", "key"))
    table.append(create_df(spark, (3, "c")).select("key"))
    for mismatched_expr in ("string(key) AS key", "key AS other"):
        with pytest.raises(SchemaMismatchError):
            table.append(create_df(spark, (4, "d")).selectExpr(mismatched_expr))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b"), (3, None)]


def test_tables_are_recovered_after_restart(spark, target):
    target = replace(target, location=f"{target.location} with space")
    target.table("gold", "things").overwrite(
        create_df(spark, (1, "a")), partition_by=["value"]
    )
    target.keyed_table("gold", "keyed", ["key"]).create(create_df(spark, (1, "a")))
    restarted = simulate_restart(target)
    table = restarted.table("gold", "things")
    upsert_table = restarted.keyed_table("gold", "keyed", ["key"])
    assert table.exists() and table.read().collect() == [(1, "a")]
    assert table.store(create_df(spark, (2, "b"))).collect() == [(2, "b")]
    upsert_table.merge(create_df(spark, (2, "b")))
    assert sorted(upsert_table.read().collect()) == [(1, "a"), (2, "b")]

    table.drop()
    reopened_table = simulate_restart(restarted).table("gold", "things")
    assert not table.exists() and not reopened_table.exists()
    assert reopened_table.store(create_df(spark, (3, "c"))).collect() == [(3, "c")]


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_failed_overwrite_preserves_existing_data(spark, target, partition_by):
    target.table("gold", "things").overwrite(create_df(spark, (1, "a")), partition_by)
    for key, current_target in enumerate([target, simulate_restart(target)], start=1):
        table = current_target.table("gold", "things")
        with pytest.raises(Exception, match="lost"):
            table.overwrite(
                with_injected_failure(create_df(spark, (9, "z"))), partition_by
            )
        assert table.exists() and table.read().collect() == [(key, "a")]
        assert table.store(
            table.read().selectExpr("key + 1 AS key", "value"), partition_by
        ).first() == (key + 1, "a")


def test_interrupted_table_swap_completes_after_restart(spark, target, monkeypatch):
    table = target.table("gold", "things")
    table.overwrite(create_df(spark, (1, "a")))
    assert table.store(create_df(spark, (2, "b"))).collect() == [(2, "b")]
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_take_over", Table.drop)
        table.overwrite(create_df(spark, (3, "c")))
    recovered_table = simulate_restart(target).table("gold", "things")
    assert recovered_table.exists() and recovered_table.read().collect() == [(3, "c")]


def test_batch_append_is_idempotent_and_atomic(spark, target):
    table = target.batch_table("silver", "things")
    table.append(create_df(spark, (1, "a")), 0)
    snapshot_df = table.read()
    with pytest.raises(Exception, match="lost"):
        table.append(with_injected_failure(create_df(spark, (2, "b"))), 1)
    assert table.batches() == [0]
    table.append(create_df(spark, (2, "b")), 1)
    table.append(create_df(spark, (2, "again")), 1)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]
    assert snapshot_df.collect() == table.read(before=1).collect() == [(1, "a")]


def test_read_ignores_uncommitted_batch_files(spark, target):
    target.batch_table("silver", "things").append(create_df(spark, (1, "a")))
    path = Path(target.location, "silver", "things")
    shutil.copytree(
        path / "batch_number=0",
        path / "batch_number=1",
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )
    for table in (
        current.batch_table("silver", "things")
        for current in (target, simulate_restart(target))
    ):
        assert table.read().collect() == [(1, "a")]


def test_upsert_table_applies_upserts_and_deletes_across_snapshots(
    spark, target, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "SNAPSHOT_EVERY", 3)
    table = target.keyed_table("gold", "things", ["key"])
    expected = {}
    for step, key in enumerate([1, 2, 1, 3, 2, 2, 1, 3]):
        is_deleted = step in (2, 4, 7)
        table.merge(
            create_df(spark, (key, step)).selectExpr("*", f"{is_deleted} AS is_deleted")
        )
        expected[key] = step
        if is_deleted:
            del expected[key]
        assert sorted(table.read().collect()) == sorted(expected.items())
    for batch in range(6):
        spark.sql(
            f"ALTER TABLE {table.log.name} DROP PARTITION (batch_number = {batch})"
        )
    assert sorted(table.read().collect()) == sorted(expected.items())


def test_materialize_writes_to_checkpoint_dir(spark):
    assert (
        scratch.get_shared_dir(spark)
        in scratch.materialize(spark.range(3)).inputFiles()[0]
    )


def test_scratch_space_cleans_up_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_space(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3)).inputFiles()[0]
        )
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file) and unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert scratch.get_shared_dir(session) == "hdfs:///shared"
