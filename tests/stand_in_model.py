"""A stub sentence embedding model for tests.

It is a valid ONNX model with a real tokenizer, but its only layer is a lookup table of seeded random token
embeddings. The ``onnx`` package is not installed, so the few required protobuf fields are encoded manually.
"""

from __future__ import annotations

import string
from itertools import product
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

FLOAT, INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = []
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(encoded)


def build_lookup_model(table: np.ndarray) -> bytes:
    """Build a serialized ONNX model that looks up a row of ``table`` for each of its ``input_ids``."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    weights = _encode_message(
        (1, table.shape[0]),
        (1, table.shape[1]),
        (2, FLOAT),
        (8, "table"),
        (9, table.tobytes()),
    )
    gather_node = _encode_message(
        (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
    )
    io_fields = (11, encode_value_info("input_ids", INT64)), (
        12,
        encode_value_info("states", FLOAT),
    )
    graph = _encode_message((1, gather_node), (2, "lookup"), (5, weights), *io_fields)
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def build_letter_pair_tokenizer() -> Tokenizer:
    """Build a byte-level BPE tokenizer that can encode any text and merges pairs of ASCII letters or digits."""
    merges = [
        *product(string.ascii_lowercase, repeat=2),
        *product(string.digits, repeat=2),
    ]
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def generate_token_embeddings(embedding_dim: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal(
        (build_letter_pair_tokenizer().get_vocab_size(), embedding_dim), np.float32
    )


def write_model(model_dir: Path, embedding_dim: int = 1024) -> str:
    (model_dir / "model.onnx").write_bytes(
        build_lookup_model(generate_token_embeddings(embedding_dim))
    )
    build_letter_pair_tokenizer().save(str(model_dir / "tokenizer.json"))
    return str(model_dir)
