"""Render pairs of a chosen and a rejected conversation for preference training. Only built-in functions are used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    least,
    length,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from twinsift.llm.corpus import adaptive_join
from twinsift.scratch import materialize

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``begin``, role, ``after_role``, text, ``end`` and ``between``. The default is ChatML."""

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"
    default_role: str = "user"

    def render(self, turns: Column) -> Column:
        def one(turn: Column) -> Column:
            return concat(self._header(turn), self._body(turn), lit(self.between))

        return array_join(transform(turns, one), "")

    def mask(self, turns: Column) -> Column:
        """Where ``render`` puts the text and end marker of each trained turn, in code points from 0, end excluded."""

        def advance(state: Column, turn: Column) -> Column:
            start = state["at"] + length(self._header(turn))
            end = start + length(self._body(turn))
            span = struct(start.alias("start"), end.alias("end"))
            spans = when(
                turn["role"] == self.trained_role, array_append(state["spans"], span)
            )
            return struct(
                (end + len(self.between)).alias("at"),
                spans.otherwise(state["spans"]).alias("spans"),
            )

        nothing = expr(
            "cast(struct(0, array()) AS struct<at int, spans array<struct<start int, end int>>>)"
        )
        return aggregate(turns, nothing, advance)["spans"]

    def _header(self, turn: Column) -> Column:
        return concat(
            lit(self.begin), self._defused(turn["role"]), lit(self.after_role)
        )

    def _body(self, turn: Column) -> Column:
        return concat(self._defused(turn["text"]), lit(self.end))

    def _defused(self, text: Column) -> Column:
        """Put a space into the template's markers where they occur in content, so that it cannot forge a turn."""
        for marker in (self.begin.strip(), self.end.strip()):
            if len(marker) > 1:
                text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split ``chosen`` and ``rejected``, two arrays of ``role`` and ``text``, after their longest common run of turns.

    The ``shared_turns`` are rendered once as ``prompt``. The rest of each side replaces its array as a
    completion, with the spans to train on in ``chosen_mask`` and ``rejected_mask``. A pair is
    ``trainable`` if both have such a span, which equal conversations have not. Nothing is shuffled.

    A null conversation has no turns, a null turn is skipped, a null text is empty and a null role is
    the template's default. Roles are trimmed and lower-cased. Every row stays, repeated or not, with
    its other columns, except that those named here are replaced.
    """
    turns = pairs.select(
        struct("*").alias("row"),
        *[_normalize_turns(col(side), template).alias(side) for side in SIDES],
    )
    forked = turns.withColumn("shared", _common_prefix_length())
    answered = [
        array_contains(_completion_turns(side)["role"], template.trained_role)
        for side in SIDES
    ]
    columns = {
        "shared_turns": col("shared"),
        **_render_pair_columns(template),
        "trainable": answered[0] & answered[1],
    }
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return forked.select(row.alias("row")).select("row.*")


def format_conversations(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``format_preferences`` for two tables of turn rows, as ``gather_turns`` reads them: one pair per ``conv_id``.

    A pair of up to ``turns_per_part`` turns is one row, and a longer one continues in further rows.
    Joined in the order of ``part``, their ``prompt``, ``chosen`` and ``rejected`` are those of the whole
    pair. A mask refers to the piece in its row, and ``shared_turns`` and ``trainable`` to the whole pair.
    """
    one, other = (
        gather_turns(number_turns(turns), turns_per_part).withColumnRenamed(
            "turns", side
        )
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    tidied = {side: _normalize_turns(col(side), template) for side in SIDES}
    parts = materialize(
        one.join(other, ["conv_id", "part"], "full").withColumns(tidied)
    )
    start = col("part") * turns_per_part
    common = _common_prefix_length()
    fork = coalesce(
        F.min(when(common < turns_per_part, start + common)), F.max(start + common)
    )

    def answered(side: str) -> Column:
        answers = transform(
            side,
            lambda turn, at: when(turn["role"] == template.trained_role, start + at),
        )
        return coalesce(F.max(array_max(answers)) >= fork, lit(False))

    trainable = answered("chosen") & answered("rejected")
    whole = parts.groupBy("conv_id").agg(
        fork.cast("int").alias("shared_turns"), trainable.alias("trainable")
    )
    shared = least(
        greatest(col("shared_turns") - start, lit(0)), lit(turns_per_part)
    ).cast("int")
    pieces = [
        value.alias(name) for name, value in _render_pair_columns(template).items()
    ]
    forked = adaptive_join(parts, whole, "conv_id").withColumn("shared", shared)
    return forked.select("conv_id", "part", "shared_turns", *pieces, "trainable")


def number_turns(turns: DataFrame) -> DataFrame:
    """The turn rows that ``gather_turns`` keeps, with ``turn`` counting them in its order from 0, without gaps."""
    parts = materialize(gather_turns(turns))
    earlier = "sum(size) OVER (PARTITION BY conv_id ORDER BY part) - size AS start"
    starts = parts.selectExpr("conv_id", "part", "size(turns) AS size").selectExpr(
        "conv_id", "part", earlier
    )
    return (
        parts.join(starts.filter("start > 0"), ["conv_id", "part"], "left")
        .selectExpr("conv_id", "start", "posexplode(turns) AS (at, said)")
        .selectExpr("conv_id", "coalesce(start, 0) + at AS turn", "said.*")
    )


def gather_turns(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``conv_id``, ``part`` and an array ``turns``.

    So that no row grows without bound, an endless conversation continues in a new part every
    ``turns_per_part`` turn numbers. Repeated rows count once, rows with one number are ordered by role
    and text, and those without a number come first. Rows without a ``conv_id`` are left out.
    """
    part = expr(f"coalesce(turn div {turns_per_part}, 0) AS part")
    ordered = sort_array(collect_set(struct("turn", "role", "text")))
    spoken = turns.select("conv_id", "turn", "role", "text").filter(
        "conv_id IS NOT NULL"
    )
    return spoken.groupBy("conv_id", part).agg(
        transform(ordered, lambda one: one.dropFields("turn")).alias("turns")
    )


def _common_prefix_length() -> Column:
    agree = zip_with(*SIDES, lambda one, other: one.eqNullSafe(other))
    return (array_position(array_append(agree, False), False) - 1).cast("int")


def _completion_turns(side: str) -> Column:
    return F.slice(side, col("shared") + 1, size(side))


def _render_pair_columns(template: ChatTemplate) -> dict[str, Column]:
    """The prompt, completions and masks of two sides whose first ``shared`` turns are the prompt."""
    return {
        "prompt": template.render(F.slice("chosen", 1, col("shared"))),
        **{side: template.render(_completion_turns(side)) for side in SIDES},
        **{f"{side}_mask": template.mask(_completion_turns(side)) for side in SIDES},
    }


def _normalize_turns(turns: Column, template: ChatTemplate) -> Column:
    def one(turn: Column) -> Column:
        role = coalesce(lower(trim(turn["role"])), lit(template.default_role))
        return struct(role.alias("role"), coalesce(turn["text"], lit("")).alias("text"))

    return coalesce(transform(array_compact(turns), one), array())
