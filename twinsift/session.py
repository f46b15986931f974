"""Spark session settings and configurable size limits for the operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The jobs consist of many short stages; these four settings reduce per-stage overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Compression codec for all tables and intermediate results.
COMPRESSION = "zstd"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("twinsift").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that the session config can override. Limits affect the query plan, but never exact results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Number of rows on each side of a similarity search tile.
TILE_ROWS = ConfigurableLimit("spark.twinsift.tileRows", 4096)
# Target size in bytes of the shuffle data sorted by each similarity search task.
TASK_BYTES = ConfigurableLimit("spark.twinsift.taskBytes", 256_000_000)
# Data size in bytes at which the shuffle savings from compressing rows in bundles outweigh the overhead.
BUNDLE_THRESHOLD_BYTES = ConfigurableLimit("spark.twinsift.bundleFromBytes", 32_000_000)
# Row count above which a join key is salted.
HOT_KEY_ROWS = ConfigurableLimit("spark.twinsift.hotKeyRows", 50_000)
# Maximum number of edges of one graph to process in a single task.
TASK_EDGES = ConfigurableLimit("spark.twinsift.taskEdges", 500_000)
# Maximum number of narrow rows to broadcast, based on an actual row count.
BROADCAST_ROWS = ConfigurableLimit("spark.twinsift.broadcastRows", 2_000_000)
# Maximum average matches per record for which a match graph is built as an explicit edge list.
MAX_LISTED_MATCHES = ConfigurableLimit("spark.twinsift.listedMatches", 32)
