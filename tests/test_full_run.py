import json
import random
from dataclasses import replace

import pytest

from tests.expected import exact_candidates, collect_row_counts, build_token_bags
from tests.made_up import generate_entity_rows, write_table
from twinsift import cli
from twinsift.entities import PROVIDER_DOMAIN, PROVIDERS
from twinsift.plans.dedupe_sql import PROVIDER_RUN_SUMMARY
from twinsift.plans.full_run import FullRun


@pytest.mark.parametrize(
    "fault",
    [
        {"entities": []},
        {"entities": [PROVIDERS, PROVIDERS]},
        {"entities": [replace(PROVIDERS, threshold=None)]},
        {"num_results": 0},
        {"retries": -1},
        {"report_thresholds": [1.5]},
        {"run_id": "a b"},
    ],
)
def test_validates_parameters_before_creating_databases(spark, target, fault):
    with pytest.raises(ValueError):
        FullRun(
            **{"target": target, "entities": [PROVIDERS], "data_dir": "unused"} | fault
        )
    assert not spark.catalog.databaseExists(f"{target.name}_bronze")


def test_full_run_completes_all_stages_for_all_provider_entities(target, tmp_path):
    rng = random.Random(0)
    tables = {
        entity: generate_entity_rows(rng, entity.name, entity.owner and range(20))
        for entity in PROVIDER_DOMAIN
    }
    for entity, rows in tables.items():
        write_table(tmp_path, entity.name, rows)
    summary = {
        row.entity_name: row[1:]
        for row in FullRun(target, PROVIDER_DOMAIN, tmp_path).start().collect()
    }
    for entity, rows in tables.items():
        exact = exact_candidates(build_token_bags(rows, entity), 4)
        duplicate_ids = {
            key for (key, _), score in exact.items() if score >= entity.threshold
        }
        gold_ids = [
            key for (key, _), score in exact.items() if score < entity.threshold
        ]
        assert summary[entity.name] == (
            "done",
            len(rows),
            len(exact),
            len(duplicate_ids),
            13,
            len(gold_ids),
            len(set(gold_ids)),
        )


def execute(spark, *args):
    return cli.execute(spark, cli.build_parser().parse_args(map(str, args)))


def test_cli_runs_stages_on_custom_table(spark, target):
    rows = [("k1", "Ada", "x"), ("k2", "ada", "y"), ("k3", "Bo", "x")]
    spark.createDataFrame(
        rows, "`Code No` string, name string, note string"
    ).write.saveAsTable(f"{target.name}_people")
    table_args = [
        "--table",
        f"default.{target.name}_people",
        "--key",
        "Code No",
        "--exclude",
        "Code No,note",
    ]
    common_args = ["--target", target.name, "--location", target.location, *table_args]
    execute(spark, "detect", *common_args, "--num-results", 2)
    assert (
        execute(spark, "analyze", *common_args, "--report-thresholds", 0.9)
        .first()
        .duplicate_count
        == 2
    )
    execute(spark, "dedupe", *common_args, "--threshold", 0.9)
    assert collect_row_counts(
        spark.table(f"{target.name}_gold.{target.name}_people")
    ) == {rows[2]: 1}


def test_cli_runs_on_data_directory(spark, target, tmp_path):
    config_path = tmp_path / "entities.json"
    config_path.write_text(
        json.dumps(
            [{"name": "customer_contacts", "key": "contact_id", "threshold": 0.99}]
        )
    )
    common_args = [
        "--target",
        target.name,
        "--location",
        target.location,
        "--data",
        tmp_path / "data",
    ]
    write_table(
        tmp_path / "data",
        "customer_profiles",
        [{"customer_id": key} for key in range(20)],
    )
    write_table(
        tmp_path / "data",
        "customer_contacts",
        [{"contact_id": key, "customer_id": key} for key in range(20)],
    )
    summary_df = execute(spark, "run", *common_args, "--entities", config_path)
    assert summary_df.collect() == [
        ("customer_contacts", "done", 20, 60, 0, 13, 60, 20)
    ]
    assert (
        execute(spark, "job", "plans.quality.foreign_key_orphans", *common_args).count()
        == 0
    )


def test_cli_requires_target(capsys):
    with pytest.raises(SystemExit):
        cli.main(["detect", "--domain", "customer"])
    assert "--target" in capsys.readouterr().err
