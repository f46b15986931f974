"""Process all available input in micro-batches with the ``availableNow`` trigger, then stop.

On restart, Spark replays the unfinished batch with the same batch number. These jobs keep their
state in tables rather than the streaming state store: each batch reads the state from before its
batch number and writes under that number. As a result, retries are idempotent, late data is never
dropped, and state does not have to fit in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from twinsift.scratch import scratch_space
from twinsift.sources.target import Target

FILES_PER_BATCH = 1000
# Batch number reserved for a table's initial state. Micro-batches are numbered after it.
INITIAL_BATCH = 0


def process_available(
    stream_df: DataFrame,
    target: Target,
    checkpoint_name: str,
    batch_handler: Callable[[DataFrame, int], object],
) -> None:
    """Call ``batch_handler`` with each new batch and its number, checkpointing in the target under ``checkpoint_name``."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_space(target.spark):
            batch_handler(batch_df, INITIAL_BATCH + 1 + epoch_id)

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", target.path("streams", checkpoint_name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
