"""Byte-level BPE on batches of texts. Token ids are serialized as little-endian uint32 in one binary value."""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from twinsift.llm.kernels.texts import (
    DIGIT,
    LOWER,
    UPPER,
    from_byte_buffers,
    byte_set,
    to_byte_buffers,
    concat_binary_groups,
    hash_spans,
    lengths_to_offsets,
)

# Pre-tokenization pattern for byte-level vocabularies; no token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of slots in the word cache, and each slot's byte capacity for a word and its token ids.
REMEMBERED_WORDS = 1 << 20
WORD_BYTES, ID_BYTES = 23, 31
PAIR_CACHE_SIZE = 200_000
WORDS_PER_CALL = 1000

ALPHANUMERIC = UPPER | LOWER | DIGIT
WORD_END_BYTES = byte_set(b" \n.,")
# ASCII letters, plus UTF-8 lead bytes that never start a whitespace character.
WORD_START_BYTES = (
    UPPER | LOWER | byte_set(bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]))
)


def packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class BacktrackingEncoder:
    """Computes the rank-based BPE encoding by backtracking instead of applying merges.

    A token sequence is the BPE encoding if and only if each adjacent pair is the encoding of its own
    bytes. The encoder picks the longest token compatible with the previous one and backtracks if there
    is none. Only one valid sequence ends at any position, so none is explored twice and time is linear.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.strict_pattern = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self.compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        return [packed(self.encode(text)) for text in texts]

    def encode(self, text: bytes) -> list[int]:
        latin1_pieces = [
            piece.encode().decode("latin-1")
            for piece in self._split(text.decode("utf-8", "replace"))
        ]
        return [
            self.ranks[token]
            for piece in latin1_pieces
            for token in self._tokens(piece)
        ]

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize text, using the faster ``regex`` engine only for ASCII or printable input.

        That engine treats recently added Unicode characters as letters, which tokenizer libraries do not yet do.
        """
        if text.isascii() or text.isprintable():
            return self.pattern.findall(text)
        return [piece for piece, _ in self.strict_pattern.pre_tokenize_str(text)]

    def _tokens(self, piece: str) -> list[str]:
        if piece in self.ranks:
            return [piece]
        candidates: list[list[str]] = [[] for _ in piece]
        for last_index, token in self.automaton.iter(piece):
            candidates[last_index + 1 - len(token)].append(token)
        tokens: list[str] = []
        position = 0
        end = len(piece)
        compatible = self.compatible
        while position < end:
            if not candidates[position]:
                position -= len(tokens.pop())
                continue
            token = candidates[position].pop()
            if not tokens or compatible(tokens[-1], token):
                tokens.append(token)
                position += len(token)
        return tokens

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding the concatenation of two tokens yields the same two tokens."""
        parts, ranks = list(left + right), self.ranks
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == [left, right]


class WordCache:
    """Encodes texts word by word and caches recent words, splitting only at ``SPLIT_PATTERN`` boundaries.

    The cache is direct-mapped by word hash, so it has a fixed size and needs no per-word objects.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]):
        self.encode_words = encode_words
        self.words, self.ids = (
            np.zeros((REMEMBERED_WORDS, 1 + width), np.uint8)
            for width in (WORD_BYTES, ID_BYTES)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ALPHANUMERIC[data[:-1]] & WORD_END_BYTES[data[1:]]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & WORD_START_BYTES[data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, word_offsets).dictionary_encode()
        return concat_binary_groups(
            self._ids(words.dictionary).take(words.indices),
            np.searchsorted(word_offsets, offsets),
        )

    def _ids(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(words)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) % len(self.words)
        padded_words = _pad_values(words, WORD_BYTES)
        is_hit = (self.words[slots] == padded_words).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_ids = _unpad_values(self.ids[slots[hits]])
        new_ids = pa.array(
            self.encode_words(
                words.take(misses).to_numpy(zero_copy_only=False).tolist()
            ),
            pa.binary(),
        )

        padded_ids = _pad_values(new_ids, ID_BYTES)
        cacheable = np.flatnonzero(
            (padded_words[misses, 0] <= WORD_BYTES) & (padded_ids[:, 0] <= ID_BYTES)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self.words[target_slots], self.ids[target_slots] = (
            padded_words[misses[cacheable[first_indices]]],
            padded_ids[cacheable[first_indices]],
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )


def _pad_values(values: pa.Array, width: int) -> np.ndarray:
    """Pad binary values to rows of a length prefix plus ``width`` bytes. A length above ``width`` marks truncation."""
    data, offsets = to_byte_buffers(values)
    lengths = np.minimum(np.diff(offsets), width + 1).astype(np.uint8)[:, None]
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(width, np.uint8)), width
    )
    return np.hstack(
        [lengths, windows[offsets[:-1]] * (np.arange(width, dtype=np.uint8) < lengths)]
    )


def _unpad_values(rows: np.ndarray) -> pa.Array:
    is_content = np.arange(rows.shape[1] - 1, dtype=np.uint8) < rows[:, :1]
    return from_byte_buffers(
        rows[:, 1:][is_content], lengths_to_offsets(rows[:, 0].astype(np.int64))
    )


def build_rank_encoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    return WordCache(BacktrackingEncoder(ranks))


def build_rank_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens) + 1
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    vocabulary = pa.array(
        [tokens.get(rank, replacement) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode(encoded: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(encoded)
        if (offsets % 4).any():
            raise ValueError("Token ids must take four bytes each")
        return concat_binary_groups(
            vocabulary.take(np.minimum(data.view("<u4"), unknown_id)), offsets // 4
        )

    return decode


def build_huggingface_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder from a Hugging Face ``tokenizers`` JSON definition. No special tokens are added."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[bytes]) -> list[bytes]:
        encoded_words = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = [
                word.decode("utf-8", "replace")
                for word in words[start : start + WORDS_PER_CALL]
            ]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids, offsets = packed(encoding.ids), 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            encoded_words += [
                ids[begin:end] for begin, end in pairwise(offsets.tolist())
            ]
        return encoded_words

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([packed(encoding.ids) for encoding in encodings], pa.binary())

    return (
        WordCache(encode_words)
        if _splits_by_pattern(json.loads(definition))
        else encode_full_texts
    )


def _splits_by_pattern(config: dict) -> bool:
    """Return whether the tokenizer encodes the words produced by ``WordCache`` independently of each other."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_safe = all(
        regex.fullmatch(r"<[^\s.,]*", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    uses_split_pattern = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        uses_split_pattern
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and added_tokens_safe
    )
