"""Materialize intermediate results to shared storage so that they survive executor loss.

Writing to Parquet truncates lineage like a checkpoint. It also gives the optimizer accurate size
statistics and enables column pruning in downstream steps.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from twinsift.session import COMPRESSION
from twinsift.sources.files import TemporaryDirectory

_scratch_roots: dict[tuple[str, str], TemporaryDirectory] = {}
_scratch_roots_lock = threading.Lock()
_current_scratch_dir: ContextVar[str | None] = ContextVar("scratch_space", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Only local sessions fall back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_application_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    with _scratch_roots_lock:
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = TemporaryDirectory(spark, shared_dir)
            _scratch_roots[cache_key].remove_on_exit()
        return _scratch_roots[cache_key].path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, valid until the current ``scratch_space`` or the application exits."""
    return f"{_current_scratch_dir.get() or _get_application_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Use for steps that write all their results to tables."""
    scratch_dir = TemporaryDirectory(spark, _get_application_dir(spark))
    token = _current_scratch_dir.set(scratch_dir.path)
    try:
        yield
    finally:
        _current_scratch_dir.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage once and return a DataFrame that scans the result."""
    return _written(rows, new_scratch_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate results it materialized."""
    output_path = new_scratch_path(spark)
    with scratch_space(spark):
        return _written(compute(), output_path)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized, metrics["count"]
