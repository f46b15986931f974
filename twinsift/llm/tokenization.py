"""Byte-level BPE encoding and decoding.

A document's ``token_ids`` are packed into one binary value of little-endian unsigned 32-bit integers,
the layout that training data loaders memory-map. Use ``unpack_token_ids`` to convert them to an array.
None of these operations requires a shuffle.
"""

from __future__ import annotations

import base64
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from twinsift.llm.corpus import cache_per_worker, make_text_udf
from twinsift.llm.kernels.bpe import (
    build_huggingface_encoder,
    build_rank_decoder,
    build_rank_encoder,
)


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Resolve a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``). Only the driver needs access to it."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its id per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: it lacks some single bytes"
        )
    return ranks


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each full ``text`` into ``token_ids`` by applying BPE merges in rank order.

    Null or empty text produces no ids, and special token strings are treated as ordinary text. Runtime
    is linear in text length, even for a single very long word. All rows, including duplicates, and all
    columns are preserved; an existing ``token_ids`` column is overwritten.
    """
    return documents.withColumn(
        "token_ids", _apply_codec(documents, "text", build_rank_encoder, ranks)
    )


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids``, adding or overwriting the binary ``decoded`` column. Cast it to get a string.

    Null ``token_ids`` produce no bytes, and out-of-vocabulary ids decode to the replacement character.
    """
    return encoded.withColumn(
        "decoded", _apply_codec(encoded, "token_ids", build_rank_decoder, ranks)
    )


def tokenize(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Like ``encode_texts``, but using any Hugging Face ``tokenizers`` file and its special tokens."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return documents.withColumn(
        "token_ids",
        _apply_codec(documents, "text", build_huggingface_encoder, tokenizer_json),
    )


def unpack_token_ids(token_ids: Column | str) -> Column:
    """Convert packed binary token ids to an array of longs."""
    big_endian_hex = regexp_replace(F.hex(token_ids), "(..)(..)(..)(..)", "$4$3$2$1")
    return transform(
        regexp_extract_all(big_endian_hex, lit(".{8}"), 0),
        lambda x: conv(x, 16, 10).cast("long"),
    )


def _apply_codec(df: DataFrame, column: str, build_codec, vocabulary) -> Column:
    get_codec = cache_per_worker(df.sparkSession, build_codec, vocabulary)
    return make_text_udf(df.sparkSession, lambda values: get_codec()(values), "binary")(
        column
    )
