"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A chunk with a length in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of
class k holds exactly k chunks. A chunk's rank within its class therefore determines its sequence, so
workers only need to share the per-class counts. Documents are split so that chunks nearly fill their slots.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)

from twinsift.llm.kernels.bpe import packed
from twinsift.operators.numbering import with_row_number
from twinsift.scratch import materialize


def chunk_documents(
    encoded: DataFrame, capacity: int, eos_id: int | None = 0, max_waste: int = 12
) -> DataFrame:
    """Append ``eos_id`` to each document's ``token_ids`` and split them into chunks.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the chunk's ``token_ids``. Full-length
    chunks come first. The remainder is split until it leaves at most ``max_waste`` tokens of its slot
    unused, so a higher value means fewer splits and more padding. Null ``token_ids`` are treated as
    empty. Each row is chunked independently, regardless of its ``doc_id``. Other columns are ignored.
    """
    if capacity < 1 or max_waste < 0:
        raise ValueError("capacity must be positive and max_waste must not be negative")
    eos_suffix = lit(packed([] if eos_id is None else [eos_id]))
    offsets_json = json.dumps(
        [
            _compute_split_offsets(remainder, capacity, max_waste)
            for remainder in range(capacity)
        ]
    )

    def boundary_sql(chunk_index: str) -> str:
        return f"least({chunk_index}, whole) * {capacity} + cuts[int(greatest({chunk_index} - whole, 0))]"

    return (
        encoded.select(
            "doc_id", concat(coalesce("token_ids", lit(b"")), eos_suffix).alias("ids")
        )
        .withColumn("doc_tokens", expr("length(ids) div 4"))
        .withColumn("whole", expr(f"doc_tokens div {capacity}"))
        .withColumn(
            "cuts",
            expr(
                f"from_json('{offsets_json}', 'array<array<int>>')[int(doc_tokens % {capacity})]"
            ),
        )
        .selectExpr(
            "*",
            "posexplode(array_repeat(0, int(whole) + size(cuts) - 1)) AS (piece, unused)",
        )
        .withColumn("start", expr(boundary_sql("piece")))
        .withColumn("length", expr(f"{boundary_sql('piece + 1')} - start"))
        .withColumn(
            "token_ids", expr("substring(ids, int(4 * start + 1), int(4 * length))")
        )
        .select("doc_id", "start", "length", "doc_tokens", "token_ids")
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are
    carried through the shuffle, so drop the token ids if only the packing plan is needed. Leftover
    chunks that do not fill a sequence of their own class are packed into mixed-class sequences.
    Empty input produces no sequences.
    """
    classified = materialize(
        chunks.select(
            struct("*").alias("piece"), expr(f"{capacity} div length AS class")
        )
    )
    class_counts = dict(classified.groupBy("class").count().collect())
    if not all(slots and slots > 0 for slots in class_counts):
        raise ValueError(f"Pieces must have a length from 1 to {capacity}")
    class_starts, leftover_assignments = _plan_sequence_layout(class_counts, capacity)
    spark = chunks.sparkSession
    numbered = with_row_number(
        classified, ["class", "piece.doc_id", "piece.start"], "number"
    )
    assigned = (
        numbered.join(
            _create_lookup_df(spark, class_starts, "class", "first", "base"), "class"
        )
        .join(
            _create_lookup_df(spark, leftover_assignments, "number", "shared"),
            "number",
            "left",
        )
        .withColumn(
            "sequence_id", expr("coalesce(shared, base + (number - first) div class)")
        )
    )
    offset = F.sum("piece.length").over(
        Window.partitionBy("sequence_id").orderBy("number")
    ) - col("piece.length")
    updated_chunk = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        assigned.withColumn("offset", offset)
        .select(updated_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence: ``token_ids`` padded to ``capacity``, ``n_tokens``, and ``pieces`` for masking."""
    chunk_metadata = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset) AS token_ids"),
        F.sum("length").alias("n_tokens"),
        chunk_metadata.alias("pieces"),
    )
    return sequences.withColumn(
        "token_ids", rpad("token_ids", 4 * capacity, lit(packed([pad_id])))
    )


def _compute_split_offsets(length: int, capacity: int, max_waste: int) -> list[int]:
    """Return split offsets from 0 to ``length`` (below ``capacity``). Each split fills the largest possible slot."""
    offsets = [0]
    while remainder := length - offsets[-1]:
        slots = capacity // remainder
        offsets.append(
            length
            if capacity // slots - remainder <= max_waste
            else offsets[-1] + capacity // (slots + 1)
        )
    return offsets


def _plan_sequence_layout(
    class_counts: dict[int, int], capacity: int
) -> tuple[list[tuple], list[tuple]]:
    """Return each class's first chunk number and sequence id, and a first-fit assignment of leftover chunks.

    Class k has fewer than k leftover chunks, so the size of both lists is bounded by the capacity alone.
    """
    class_starts, leftovers = [], []
    row_number, sequence_id = 1, 0
    for slots, count in sorted(class_counts.items()):
        class_starts.append((slots, row_number, sequence_id))
        row_number, sequence_id = row_number + count, sequence_id + count // slots
        leftovers += [
            (chunk, capacity // slots)
            for chunk in range(row_number - count % slots, row_number)
        ]
    free_space = [capacity] * len(class_starts)
    leftover_assignments = []
    for chunk, slot_size in leftovers:
        first_fit = next(
            index for index, free in enumerate(free_space) if free >= slot_size
        )
        free_space[first_fit] -= slot_size
        leftover_assignments.append((chunk, sequence_id + first_fit))
    return class_starts, leftover_assignments


def _create_lookup_df(
    spark: SparkSession, rows: list[tuple], *columns: str
) -> DataFrame:
    """Create an integer lookup table with a broadcast hint. Using Arrow avoids starting extra Python workers."""
    return broadcast(
        spark.createDataFrame(
            pa.table(
                list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns
            )
        )
    )
