"""Lossless columnar compression of rows that are shuffled to the same partition."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.kernels.batches import (
    Batches,
    to_list_array,
    entries,
    concat_batches,
    row_offsets,
    values,
)

# Maximum size of the dictionary used to encode frequent terms. Also the sentinel code for all other terms.
INFREQUENT_TERM_CODE = np.iinfo(np.uint16).max
# Bytes a task buffers before packing bundles, and the byte and row limits for each unpacked batch.
GATHERED_BYTES = 48_000_000
RESTORED_BYTES = 8_000_000
RESTORED_ROWS = 50_000
# Name suffix of the column that stores the list lengths of a bundled list column.
SIZES_SUFFIX = " sizes"


def assign_partitions(
    batches: Batches, schema: pa.Schema, key: str, num_partitions: int
) -> Batches:
    """Select and cast the columns in ``schema``, and add a ``part`` column by hash partitioning on ``key``."""
    for batch in batches:
        partition_ids = (
            pd.util.hash_array(values(batch, key)) % num_partitions
        ).astype(np.int32)
        yield pa.record_batch(
            {field.name: batch[field.name].cast(field.type) for field in schema}
            | {"part": partition_ids}
        )


def pack_bundles(batches: Batches, frequent: pd.Index | None) -> Batches:
    """Buffer rows and compress them by partition into (``part``, ``bundle``) rows."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(
            batch if frequent is None else _encode_term_vectors(batch, frequent)
        )
        pending_bytes += pending[-1].nbytes
        if pending_bytes >= GATHERED_BYTES:
            yield _bundle_by_partition(concat_batches(pending))
            pending, pending_bytes = [], 0
    if pending:
        yield _bundle_by_partition(concat_batches(pending))


def unpack_bundles(
    batches: Batches, order: list[tuple[str, str]], frequent: pd.Index | None
) -> Batches:
    """Decompress all bundles and yield their rows in batches, sorted by ``order``."""
    chunks = [
        _deserialize_bundle(bundle.as_buffer())
        for batch in batches
        for bundle in batch["bundle"]
    ]
    if not chunks:
        return
    rows = (
        pa.concat_tables(map(pa.table, chunks), promote_options="permissive")
        .combine_chunks()
        .to_batches()[0]
    )
    chunks.clear()
    sort_indices = pc.sort_indices(rows, order)
    batch_size = min(RESTORED_BYTES * len(rows) // rows.nbytes + 1, RESTORED_ROWS)
    for start in range(0, len(rows), batch_size):
        block = rows.take(sort_indices[start : start + batch_size])
        yield block if frequent is None else _decode_term_vectors(block, frequent)


def _bundle_by_partition(rows: pa.RecordBatch) -> pa.RecordBatch:
    partition_ids, rows = values(rows, "part"), rows.drop_columns("part")
    order = np.argsort(partition_ids, kind="stable")
    offsets = np.flatnonzero(np.diff(partition_ids[order], prepend=-1))
    bundles = [
        _serialize_bundle(rows.take(indices))
        for indices in np.split(order, offsets[1:])
    ]
    return pa.record_batch({"part": partition_ids[order[offsets]], "bundle": bundles})


def _serialize_bundle(rows: pa.RecordBatch) -> bytes:
    """Serialize rows as a single compressed Arrow IPC row, with each field holding an entire column.

    List columns without nulls are stored with lengths instead of offsets, which compress poorly.
    """
    columns = {}
    for name, column in zip(rows.schema.names, rows.columns):
        if pa.types.is_list(column.type) and not column.null_count:
            columns[name + SIZES_SUFFIX], column = (
                column.value_lengths(),
                column.flatten(),
            )
        columns[name] = column
    packed_row = pa.record_batch(
        {
            name: to_list_array([0, len(column)], _shuffle_bytes(column))
            for name, column in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, packed_row.schema, options=options) as writer:
        writer.write_batch(packed_row)
    return sink.getvalue().to_pybytes()


def _deserialize_bundle(bundle: pa.Buffer) -> pa.RecordBatch:
    packed_row = pa.ipc.open_stream(
        bundle, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    columns = {
        name: _shuffle_bytes(packed_row[name].values, back=True)
        for name in packed_row.schema.names
    }
    for name in packed_row.schema.names:
        if name + SIZES_SUFFIX in columns:
            columns[name] = to_list_array(
                np.append(0, np.cumsum(columns.pop(name + SIZES_SUFFIX).to_numpy())),
                columns[name],
            )
    return pa.record_batch(columns)


def _shuffle_bytes(column: pa.Array, back: bool = False) -> pa.Array:
    """Separate the high and low bytes of 16-bit codes, or reverse the shuffle if ``back`` is set.

    This improves compression because the high bytes of the most frequent terms are all zero.
    """
    if column.type != pa.uint16() or column.null_count:
        return column
    codes = column.to_numpy()
    shape = (codes.itemsize, len(codes)) if back else (len(codes), codes.itemsize)
    return pa.array(codes.view(np.uint8).reshape(shape).T.ravel().view(codes.dtype))


def _encode_term_vectors(rows: pa.RecordBatch, frequent: pd.Index) -> pa.RecordBatch:
    """Dictionary-encode frequent ``terms`` and run-length encode ``weights``."""
    row_indices, terms = entries(rows, "terms")
    offsets = row_offsets(row_indices, len(rows))
    weights = rows["weights"].flatten().to_numpy()
    codes = frequent.get_indexer(terms).astype(np.uint16)
    is_rare = codes == INFREQUENT_TERM_CODE
    is_run_start = np.ones(len(terms), bool)
    is_run_start[1:] = (weights[1:] != weights[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    columns = {
        "places": to_list_array(offsets, codes),
        "changes": to_list_array(offsets, is_run_start),
        "terms": to_list_array(
            row_offsets(row_indices[is_rare], len(rows)), terms[is_rare]
        ),
        "weights": to_list_array(
            row_offsets(row_indices[is_run_start], len(rows)), weights[is_run_start]
        ),
    }
    return pa.record_batch(dict(zip(rows.schema.names, rows.columns)) | columns)


def _decode_term_vectors(rows: pa.RecordBatch, frequent: pd.Index) -> pa.RecordBatch:
    columns = dict(zip(rows.schema.names, rows.columns))
    offsets = rows["places"].offsets
    codes = columns.pop("places").flatten().to_numpy()
    terms = np.append(frequent.to_numpy(np.int64), 0).take(codes, mode="clip")
    terms[codes == INFREQUENT_TERM_CODE] = rows["terms"].flatten().to_numpy()
    is_run_start = columns.pop("changes").flatten().to_numpy(zero_copy_only=False)
    weights = rows["weights"].flatten().to_numpy()[np.cumsum(is_run_start) - 1]
    return pa.record_batch(
        columns
        | {
            "terms": to_list_array(offsets, terms),
            "weights": to_list_array(offsets, weights),
        }
    )
