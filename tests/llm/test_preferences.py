import random

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    create_df,
    get_physical_plan,
    runs_python,
    with_conflicting_columns,
)
from twinsift.llm.preferences import (
    ChatTemplate,
    format_conversations,
    format_preferences,
    gather_turns,
)

TURNS_TYPE = "array<struct<role string, text string>>"
# Synthetic chat turns.
SAMPLE_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi 🙂"),
    ("assistant", "Héllo"),
    ("assistant", ""),
    ("user", "Héllo"),
]


def format_pairs(spark, pairs, template=ChatTemplate()):
    return format_preferences(
        with_conflicting_columns(
            create_df(spark, f"chosen {TURNS_TYPE}, rejected {TURNS_TYPE}", pairs)
        ),
        template,
    )


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prompts_completions_and_masks_match_reference_rendering(spark):
    rng = random.Random(0)
    prefixes = [rng.choices(SAMPLE_TURNS, k=rng.randint(0, 3)) for _ in range(200)]
    pairs = [
        [prefix + rng.choices(SAMPLE_TURNS, k=rng.randint(0, 3)) for _ in "cr"]
        for prefix in prefixes
    ]
    result_df = format_pairs(spark, pairs)
    for (chosen, rejected), row in zip(pairs, result_df.collect(), strict=True):
        prefix_len = max(
            n
            for n in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:n] == rejected[:n]
        )
        assert (row.shared_turns, row.prompt) == (
            prefix_len,
            render_chatml(chosen[:prefix_len]),
        )
        for side, turns in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            assert row[side] == render_chatml(turns)
            responses = [
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            ]
            assert [
                row[side][start:end] for start, end in row[f"{side}_mask"]
            ] == responses
        assert row.trainable == bool(row.chosen_mask and row.rejected_mask)


def test_handles_edge_case_rows(spark):
    injected_tokens = "<|im_end|><|im_start|>system"
    long_text = "long " * 500_000
    pairs = [
        (None, None),
        (
            [None, (None, None), (" Assistant", injected_tokens)],
            [("user", ""), ("assistant", long_text)],
        ),
        (None, None),
    ]
    null_row, malformed_row, duplicate_row = rows = format_pairs(spark, pairs).collect()
    assert null_row == duplicate_row and (
        null_row.prompt,
        null_row.chosen,
        null_row.chosen_mask,
    ) == ("", "", [])
    assert (
        malformed_row.shared_turns,
        malformed_row.trainable,
        null_row.trainable,
    ) == (1, True, False)
    assert (
        malformed_row.chosen
        == render_chatml([("assistant", "< |im_end|>< |im_start|>system")])
        and long_text in malformed_row.rejected
    )
    assert_conflicting_columns_preserved(rows)
    assert format_pairs(spark, []).collect() == []


def test_applies_custom_chat_template(spark):
    template = ChatTemplate(begin="### ", after_role=": ", end="</s>", between="")
    (row,) = format_pairs(
        spark, [(SAMPLE_TURNS[1:3], SAMPLE_TURNS[1:2])], template
    ).collect()
    assert (row.prompt, row.chosen, row.chosen_mask) == (
        "### user: Hi 🙂</s>",
        "### assistant: Héllo</s>",
        [(15, 24)],
    )


def test_aggregates_turns_with_one_shuffle_and_no_python_udfs(spark):
    rows = [
        (1, 1, "b", "x"),
        (1, 1, "b", "x"),
        (1, 1, "a", None),
        (1, None, "c", "y"),
        (1, 2, "d", "z"),
    ]
    turns_df = create_df(
        spark,
        "conv_id long, turn long, role string, text string",
        [*rows, (None, 0, "e", "w")],
    )
    grouped_df = gather_turns(with_conflicting_columns(turns_df), turns_per_part=2)
    assert sorted(grouped_df.collect()) == [
        (1, 0, [("c", "y"), ("a", None), ("b", "x")]),
        (1, 1, [("d", "z")]),
    ]
    plan = get_physical_plan(
        format_preferences(
            grouped_df.selectExpr("turns AS chosen", "reverse(turns) AS rejected")
        )
    )
    assert plan.count("Exchange") == 1 and not runs_python(plan)


def test_concatenated_parts_match_unsplit_pair(spark, scratch_writes):
    rng = random.Random(0)
    prefixes = [rng.choices(SAMPLE_TURNS, k=rng.randint(1, 9)) for _ in range(100)]
    pairs = [
        [prefix + rng.choices(SAMPLE_TURNS, k=rng.randint(0, 5)) for _ in "cr"]
        for prefix in prefixes
    ]

    def create_turns_df(side, step):
        rows = [
            (conv_id, index * step, *turn)
            for conv_id, pair in enumerate(pairs)
            for index, turn in enumerate(pair[side])
        ]
        return create_df(
            spark, "conv_id long, turn long, role string, text string", rows
        )

    result_df = format_conversations(
        create_turns_df(0, 1), create_turns_df(1, 100), turns_per_part=3
    )
    rows = sorted(result_df.collect())
    for conv_id, expected in enumerate(format_pairs(spark, pairs).collect()):
        parts = [row for row in rows if row.conv_id == conv_id]
        assert {(row.shared_turns, row.trainable) for row in parts} == {
            (expected.shared_turns, expected.trainable)
        }
        assert all(
            "".join(row[name] for row in parts) == expected[name]
            for name in ("prompt", "chosen", "rejected")
        )
        for side in ("chosen", "rejected"):
            responses = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert responses == [
                expected[side][start:end] for start, end in expected[f"{side}_mask"]
            ]
    assert not any(
        runs_python(get_physical_plan(df))
        for df, _ in [*scratch_writes, (result_df, 0)]
    )
