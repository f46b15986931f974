import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.made_up import read_table
from twinsift.llm.jobs import packed_documents, packing_plan
from twinsift.llm.kernels.bpe import packed
from twinsift.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from twinsift.llm.tokenization import vocabulary_path


def validate_and_group_sequences(chunks, capacity):
    """Group chunks by sequence in offset order, asserting that they are contiguous and fit the capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        boundaries = list(accumulate((chunk.length for chunk in sequence), initial=0))
        assert [chunk.offset for chunk in sequence] == boundaries[:-1] and boundaries[
            -1
        ] <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_packs_every_token_once_with_low_padding(spark, small_tables):
    tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    chunks = sorted(packed_documents(spark, small_tables).collect())
    for row in read_table(small_tables, "documents"):
        token_ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        start = 0
        for chunk in (chunk for chunk in chunks if chunk.doc_id == row["doc_id"]):
            assert (chunk.start, chunk.doc_tokens) == (start, len(token_ids))
            assert chunk.ids_crc32 == crc32(
                packed(token_ids[start : start + chunk.length])
            )
            start += chunk.length
        assert start == len(token_ids)
    assert sum(chunk.length for chunk in chunks) >= 0.98 * 1024 * len(
        validate_and_group_sequences(chunks, 1024)
    )


@pytest.mark.parametrize("max_waste", [0, 60])
def test_sequence_of_size_class_k_contains_k_chunks(spark, max_waste):
    rng = random.Random(0)
    rows = [
        (doc_id, packed(range(1, rng.choice([20, rng.randint(1, 200)]))))
        for doc_id in range(900)
    ]
    chunks_df = chunk_documents(
        create_df(spark, "doc_id long, token_ids binary", rows), 60, max_waste=max_waste
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), 60)
    chunks = packed_df.collect()
    sequences = validate_and_group_sequences(chunks, 60)
    single_class_sequences = [
        sequence
        for sequence in sequences.values()
        if {60 // chunk.length for chunk in sequence} == {len(sequence)}
    ]
    class_counts = Counter(60 // chunk.length for chunk in chunks)
    assert Counter(map(len, single_class_sequences)) == Counter(
        {slots: count // slots for slots, count in class_counts.items()}
    )
    assert all(
        60 // (60 // chunk.length) - chunk.length <= max_waste for chunk in chunks
    )
    assert_conflicting_columns_preserved(chunks)
    for row in assemble_sequences(packed_df, 60, pad_id=7).collect():
        content = b"".join(chunk.token_ids for chunk in sequences[row.sequence_id])
        assert row.token_ids == content + packed([7] * (60 - row.n_tokens))


def test_packs_edge_case_rows_once_per_occurrence(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a"),
        (3, "a"),
        (4, " a" * 1023),
        (5, " a" * 1_000_000),
    ]
    chunks = packing_plan(documents(spark, rows)).collect()
    validate_and_group_sequences(chunks, 1024)
    token_counts = Counter()
    for chunk in chunks:
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {1: 1, 2: 1, None: 2, 3: 4, 4: 1024, 5: 1_000_001}
    assert packing_plan(documents(spark, [])).collect() == []


def test_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_chunks(
            create_df(spark, "doc_id long, start long, length long", [(1, 0, 9)]), 8
        )
