"""Clause matching on batches of texts with a weighted finite-state transducer."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.kernels.batches import Batches, values
from twinsift.llm.kernels.texts import (
    DIGIT,
    LOWER,
    NON_ASCII,
    from_byte_buffers,
    byte_set,
    to_byte_buffers,
    iter_row_slices,
)

# Transducer alphabet: word roles, then punctuation, then the output symbol that marks a match.
SYMBOLS = (
    OTHER,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    BREAK,
    ABUSE,
) = range(12)
PUNCTUATION = {
    '"': QUOTE,
    ",": PAUSE,
    ":": PAUSE,
    ";": STOP,
    ".": STOP,
    "!": STOP,
    "?": STOP,
    "\n": BREAK,
}
# Maximum number of ``OTHER`` tokens that any rule tracks.
MAX_TOKEN_GAP = 4
# Supported prefix lengths for wildcard lexicon entries such as ``idio*``, which match any word with that prefix.
STEM_LENGTHS = range(4, 9)
# Cap on occurrences of an entry per text during training; further repeats add no information.
MAX_TERM_FREQUENCY = 4

NORMALIZATION_RULES = (
    ("n['’]t\\b", " not"),
    ("[“”„«»]", '"'),
    (r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " "),
)
# Digits and symbols substituted for letters to evade filters.
LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"01345@$", b"oieasas"), np.uint8)
WORD_BYTES = LOWER | DIGIT | NON_ASCII
PUNCTUATION_BYTES = byte_set("".join(PUNCTUATION).encode())


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with transition, output and weight tables indexed by state and symbol.

    The initial state is 0, and weights are multiplicative.
    """

    following: np.ndarray
    output: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_rule(
        cls,
        start: Hashable,
        rule: Callable[[Hashable, int], tuple[Hashable, int, float]],
    ) -> Transducer:
        """Build a transducer from a rule's reachable states. A line break always resets to the start state."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            for symbol in SYMBOLS:
                next_state, output, weight = (
                    (start, BREAK, 1.0) if symbol == BREAK else rule(state, symbol)
                )
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                arcs.append((state_ids[next_state], output, weight))
        return cls(
            *(np.array(column).reshape(-1, len(SYMBOLS)) for column in zip(*arcs))
        )

    def then(self, other: Transducer) -> Transducer:
        """Return the composed transducer that applies ``other`` to this transducer's output."""

        def composed_rule(state: tuple[int, int], symbol: int):
            first_arc = state[0], symbol
            second_arc = state[1], self.output[first_arc]
            next_state = self.following[first_arc], other.following[second_arc]
            return (
                next_state,
                other.output[second_arc],
                self.weight[first_arc] * other.weight[second_arc],
            )

        return Transducer.from_rule((0, 0), composed_rule)

    def match_weights(self, symbols: np.ndarray) -> np.ndarray:
        """Return the arc weight for each input symbol whose arc emits ``ABUSE``, and 0 for the others."""
        transitions = self.following.tolist()
        path = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        arcs = np.fromiter(path, np.int64, len(symbols)), symbols
        return np.where(self.output[arcs] == ABUSE, self.weight[arcs], 0.0)


class Tokens:
    """Lowercased word and punctuation tokens for a batch of texts. A line break is appended to each text."""

    def __init__(self, texts: pa.Array):
        texts = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        for pattern, replacement in NORMALIZATION_RULES:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        self.data, offsets = to_byte_buffers(
            pc.binary_join_element_wise(texts, "\n", "")
        )
        normalized = LEETSPEAK_TABLE[self.data]
        in_word = WORD_BYTES[normalized]
        in_token = in_word | PUNCTUATION_BYTES[normalized]
        is_start = in_token & ~(in_word & np.roll(in_word, 1))
        self.starts = np.flatnonzero(is_start)
        self.rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self.starts, offsets))
        )
        tokens = from_byte_buffers(
            normalized[in_token], np.flatnonzero(np.append(is_start[in_token], True))
        ).dictionary_encode()
        self.distinct = tokens.dictionary.cast(pa.string())
        self.codes = tokens.indices.to_numpy()

    def spellings(self) -> Iterator[pa.Array]:
        """Yield the lexicon lookup keys for each distinct token, from the shortest stem to the full word."""
        lengths = pc.utf8_length(self.distinct)
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.distinct, 0, length), "*", ""
            )
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)
        yield self.distinct

    def uses(self, token_entry_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted row indices and entry ids of occurrences, capped at ``MAX_TERM_FREQUENCY`` per pair.

        ``token_entry_ids`` holds an entry id or null for each distinct token.
        """
        entry_ids = token_entry_ids.fill_null(-1).to_numpy()[self.codes]
        pairs = np.sort((self.rows << 32 | entry_ids)[entry_ids >= 0])
        pairs = pairs[
            pairs != np.append(np.full(MAX_TERM_FREQUENCY, -1), pairs)[: len(pairs)]
        ]
        return pairs >> 32, pairs & 0xFFFFFFFF


def match_clauses(
    texts: pa.Array, grammar: Transducer, lexicon: dict[str, tuple[int, float]]
) -> pa.Array:
    """Return each text's word count, matched clause count, total match weight and highest-weighted clause."""
    tokens = Tokens(texts)
    roles = {
        **lexicon,
        **{mark: (symbol, 1.0) for mark, symbol in PUNCTUATION.items()},
        "": (OTHER, 1.0),
    }
    token_entry_ids = pc.coalesce(
        *reversed(
            [pc.index_in(terms, pa.array(list(roles))) for terms in tokens.spellings()]
        )
    )
    entry_ids = token_entry_ids.fill_null(len(roles) - 1).to_numpy()[tokens.codes]
    symbols, token_weights = (
        np.array(column)[entry_ids] for column in zip(*roles.values())
    )

    # Skip ``OTHER`` tokens beyond the maximum gap, which cannot change state, and texts with no trigger to match.
    positions = np.arange(len(symbols))
    last_role_pos = np.maximum.accumulate(
        np.where((symbols > OTHER) & (symbols < QUOTE), positions, -MAX_TOKEN_GAP - 1)
    )
    has_trigger = (
        np.bincount(
            tokens.rows[(symbols == INSULT) | (symbols == HARM)], minlength=len(texts)
        )
        > 0
    )
    scan_indices = np.flatnonzero(
        has_trigger[tokens.rows]
        & ((symbols != OTHER) | (positions - last_role_pos <= MAX_TOKEN_GAP))
    )

    clause_ends = np.flatnonzero(symbols >= STOP)
    match_weights = (
        grammar.match_weights(symbols[scan_indices]) * token_weights[scan_indices]
    )
    clause_weights = np.bincount(
        np.searchsorted(clause_ends, scan_indices), match_weights, len(clause_ends)
    )
    matched_clauses = np.flatnonzero(clause_weights)
    matched_clauses = matched_clauses[
        np.argsort(clause_weights[matched_clauses], kind="stable")
    ]
    rows = tokens.rows[clause_ends[matched_clauses]]
    clause_offsets = np.append(0, tokens.starts[clause_ends] + 1)
    worst_clauses: list[str | None] = [None] * len(texts)
    for row, clause in dict(zip(rows.tolist(), matched_clauses.tolist())).items():
        worst_clauses[row] = (
            tokens.data[clause_offsets[clause] : clause_offsets[clause + 1]]
            .tobytes()
            .decode()
            .strip()
        )
    columns = {
        "n_words": np.bincount(tokens.rows[symbols < QUOTE], minlength=len(texts)),
        "matched_clauses": np.bincount(rows, minlength=len(texts)),
        "weight": np.bincount(rows, clause_weights[matched_clauses], len(texts)).astype(
            float
        ),
        "worst_clause": pa.array(worst_clauses, pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()


def count_lexicon_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per word and stem: occurrences, occurrences in toxic texts and toxic document frequency."""
    for batch in batches:
        for row_slice in iter_row_slices(batch.column("text")):
            tokens = Tokens(batch.column("text")[row_slice])
            is_toxic = values(batch, "label")[row_slice] == 1
            for terms in map(pc.dictionary_encode, tokens.spellings()):
                rows, entry_ids = tokens.uses(terms.indices)
                is_first = np.diff(rows << 32 | entry_ids, prepend=-1) > 0
                subsets = (
                    entry_ids,
                    entry_ids[is_toxic[rows]],
                    entry_ids[is_toxic[rows] & is_first],
                )
                counts = [
                    np.bincount(subset, minlength=len(terms.dictionary))
                    for subset in subsets
                ]
                yield pa.record_batch(
                    [terms.dictionary, *counts],
                    names=["entry", "uses", "toxic_uses", "texts"],
                )


def count_entries_per_document(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield ``doc_id``, ``entry`` and the capped term frequency ``times`` for each word and stem in each text."""
    for batch in batches:
        for row_slice in iter_row_slices(batch.column("text")):
            tokens = Tokens(batch.column("text")[row_slice])
            doc_ids = batch.column("doc_id")[row_slice]
            for terms in map(pc.dictionary_encode, tokens.spellings()):
                rows, entry_ids = tokens.uses(terms.indices)
                pairs, counts = np.unique(rows << 32 | entry_ids, return_counts=True)
                columns = [
                    doc_ids.take(pairs >> 32),
                    terms.dictionary.take(pairs & 0xFFFFFFFF),
                    counts,
                ]
                yield pa.record_batch(columns, names=["doc_id", "entry", "times"])
