import os
import uuid
from pathlib import Path

import pytest
from pyarrow.parquet import read_metadata

from tests import made_up
from twinsift import scratch
from twinsift.session import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    MAX_LISTED_MATCHES,
    TASK_EDGES,
    TILE_ROWS,
    build_session,
)
from twinsift.sources.target import Target


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tables this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cramped(spark):
    """Return a session with low limits so that small inputs exercise the large-input code paths."""
    session = spark.newSession()
    limits = {
        TILE_ROWS: 8,
        HOT_KEY_ROWS: 20,
        TASK_EDGES: 20,
        BROADCAST_ROWS: 400,
        MAX_LISTED_MATCHES: 2,
    }
    for limit, value in limits.items():
        session.conf.set(limit.setting, str(value))
    return session


@pytest.fixture
def scratch_writes(monkeypatch):
    """Record each intermediate write as (DataFrame before materialization, row count)."""
    writes, original_write = [], scratch._written

    def record_write(df, directory):
        materialized_df = original_write(df, directory)
        writes.append(
            (
                df,
                sum(
                    read_metadata(path).num_rows
                    for path in materialized_df.inputFiles()
                ),
            )
        )
        return materialized_df

    monkeypatch.setattr(scratch, "_written", record_write)
    return writes


@pytest.fixture
def task_inputs(spark, monkeypatch):
    """Record the input DataFrame of each ``mapInArrow`` call."""
    dataframe_cls = type(spark.range(0))
    inputs = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_input(df, *args):
        inputs.append(df)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", record_input)
    return inputs


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, f"test_{uuid.uuid4().hex[:8]}", str(tmp_path / "target"))


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def damaged_tables():
    """Return the path to a copy of the test tables with nulls, duplicate rows and duplicate keys."""
    if not Path(get_test_data_path("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR holds no folder named odd")
    return get_test_data_path("odd")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write synthetic tables with nulls, duplicates, match chains, hot keys and edge-case values."""
    directory = tmp_path_factory.mktemp("odd")
    for name, rows in made_up.odd_tables().items():
        made_up.write_table(directory, name, rows)
    return str(directory)
