from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    get_physical_plan,
)
from tests.made_up import read_table
from twinsift.llm.jobs import bpe_round_trip
from twinsift.llm.kernels import bpe
from twinsift.llm.tokenization import (
    decode_tokens,
    encode_texts,
    unpack_token_ids,
    read_ranks,
    tokenize,
    vocabulary_path,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,'!aeS7é語🙂\x00",
    "'s",
    "'ll",
    "the",
    "ing",
    "  ",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
)
deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=400
)


def build_reference_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_to_ids(encode, texts):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encode(pa.array(texts, pa.string())).to_pylist()
    ]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    ranks = read_ranks(vocabulary_path(request.param))
    return bpe.build_rank_encoder(ranks), build_reference_encoder(ranks)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def library_encoders(request):
    tokenizer_json = vocabulary_path(request.param).read_text()
    return bpe.build_huggingface_encoder(tokenizer_json), Tokenizer.from_str(
        tokenizer_json
    )


@deterministic_settings
@given(texts=edge_case_texts)
def test_backtracking_encoder_matches_tiktoken(encoders, texts):
    assert encode_to_ids(encoders[0], texts) == list(map(encoders[1], texts))


@deterministic_settings
@given(texts=edge_case_texts)
def test_cached_encoder_matches_huggingface_tokenizer(library_encoders, texts):
    encode, tokenizer = library_encoders
    assert encode_to_ids(encode, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_matches_tiktoken_across_unicode_scripts(encoders):
    code_points = [
        code_point
        for code_point in range(0, 0x33500, 7)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    assert encode_to_ids(encoders[0], texts) == list(map(encoders[1], texts))


def test_full_word_cache_does_not_affect_encoding(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 2)
    encode = bpe.build_rank_encoder(ranks)
    assert [encode_to_ids(encode, ["one two three four"]) for _ in range(3)] == [
        [build_reference_encoder(ranks)("one two three four")]
    ] * 3


def test_edge_case_rows_round_trip_without_shuffle(spark, ranks):
    rows = [
        (1, None),
        (2, ""),
        (None, "né 🙂"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 10_000),
        (5, "long " * 700_000),
    ]
    decoded_df = decode_tokens(
        encode_texts(
            documents(spark, rows).withColumnRenamed("id", "token_ids"), ranks
        ),
        ranks,
    )
    reference_encode = build_reference_encoder(ranks)
    assert [
        (row.doc_id, row.token_ids, row.decoded) for row in decoded_df.collect()
    ] == [
        (doc_id, bpe.packed(reference_encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_very_long_word_round_trips_in_linear_time(ranks):
    word = pa.array(["abcdefg" * 100_000])
    assert bpe.build_rank_decoder(ranks)(
        bpe.build_rank_encoder(ranks)(word)
    ) == word.cast(pa.binary())


def test_decodes_null_and_unknown_token_ids(spark, ranks):
    encoded_df = create_df(
        spark, "token_ids binary", [(None,), (bpe.packed([ranks[b"a"], 2**32 - 1]),)]
    )
    assert [
        row.decoded.decode() for row in decode_tokens(encoded_df, ranks).collect()
    ] == ["", "a�"]
    assert encoded_df.select(unpack_token_ids("token_ids")).collect() == [
        (None,),
        ([ranks[b"a"], 2**32 - 1],),
    ]


def test_handles_empty_input_and_preserves_extra_columns(spark, ranks):
    assert (
        decode_tokens(encode_texts(documents(spark, []), ranks), ranks).collect() == []
    )
    assert_conflicting_columns_preserved(
        tokenize(
            documents(spark, [(1, "a")]), vocabulary_path("byte_bpe_50k.json")
        ).collect()
    )


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(tmp_path / "ranks")


def test_round_trip_job_digests_match_reference(spark, ranks, small_tables):
    encode = build_reference_encoder(ranks)
    expected = []
    for row in read_table(small_tables, "documents"):
        ids = encode(row["text"])
        digests = [
            sha256(content).hexdigest()
            for content in (bpe.packed(ids), row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(bpe_round_trip(spark, small_tables).collect()) == sorted(expected)
