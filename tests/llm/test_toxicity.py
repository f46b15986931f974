import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.expected import f1
from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    get_physical_plan,
    generate_prose,
)
from tests.made_up import read_table
from twinsift.llm import toxicity_grammar as grammar
from twinsift.llm.jobs import toxicity_scores
from twinsift.llm.kernels.clauses import ABUSE, BREAK, match_clauses
from twinsift.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
    remove_toxic_documents,
)

# Synthetic examples of abusive and harmless sentences.
ABUSIVE = [
    "You are an idiot.",
    "you’re a stupid, worthless MORON",
    "I will kill you",
    "You id1ot!",
    "He said nothing. You idiot.",
    "No, you idiot",
    'She said "hello" and you are an idiot',
]
HARMLESS = [
    "You are not an idiot.",
    "You aren’t an idiot.",
    "I will never hurt you.",
    "We should kill the process.",
    "He said you are an idiot.",
    "The witness said: “Go away. You idiot.”",
    "Take out the trash.",
    "The idiotype of an antibody",
]


def weights(texts):
    return (
        match_clauses(
            pa.array(texts), grammar.build_abuse_grammar(), grammar.BASE_LEXICON
        )
        .field("weight")
        .to_pylist()
    )


def test_scoring_uses_clause_context(spark):
    scored_df = score_toxicity(
        documents(spark, enumerate(ABUSIVE + HARMLESS)), ToxicityModel()
    )
    assert [row.score >= 0.5 for row in scored_df.collect()] == [True] * len(
        ABUSIVE
    ) + [False] * len(HARMLESS)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_rule_scope_is_limited_to_four_words_in_same_text():
    assert weights(["not a b c idiot", "not a b c d idiot", "you", "idiot"]) == [
        grammar.NEGATION_WEIGHT,
        1,
        0,
        1,
    ]


def test_composed_grammar_matches_sequential_rule_application():
    rules = [
        grammar.mark_insults,
        grammar.mark_threats,
        grammar.weight_targeted_abuse,
        grammar.weight_negated_abuse,
        grammar.weight_reported_speech,
    ]
    states = [False, (0, 0.0), 0, 0, (False, False)]
    symbols = random.Random(0).choices(range(BREAK), k=20_000)
    expected = []
    for symbol in symbols:
        weight = 1.0
        for i, rule in enumerate(rules):
            states[i], symbol, factor = rule(states[i], symbol)
            weight *= factor
        expected.append(weight if symbol == ABUSE else 0)
    np.testing.assert_allclose(
        grammar.build_abuse_grammar().match_weights(np.array(symbols)), expected
    )


def test_scores_and_filters_edge_case_rows(spark):
    long_text = "Fine weather. " * 300_000 + "You idiot. " * 500
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "Hello. You idiot!"),
            (3, "?"),
            (3, "?"),
            (4, long_text),
        ],
    )
    scored_rows = score_toxicity(docs_df, ToxicityModel()).collect()
    assert [row[1:] for row in scored_rows if row.doc_id in (1, 2, 3)] == [
        (0, 0, None)
    ] * 4
    assert (scored_rows[2].worst_clause, scored_rows[5].matched_clauses) == (
        "you idiot!",
        500,
    )
    non_toxic_rows = remove_toxic_documents(docs_df, ToxicityModel()).collect()
    assert [row.doc_id for row in non_toxic_rows] == [1, 2, 3, 3]
    assert_conflicting_columns_preserved(non_toxic_rows)
    assert score_toxicity(documents(spark, []), ToxicityModel()).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None), (None, 1), (9, 1)]])
def test_fit_returns_default_model_with_fewer_than_two_classes(spark, labels):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    assert (
        fit_toxicity(docs_df, create_df(spark, "doc_id long, label int", labels))
        == ToxicityModel()
    )


def test_fit_learns_new_insults_and_stems_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)

    def generate_abusive_text():
        return " ".join(
            f"{generate_prose(rng, 30)} grumbo{rng.choice('abcdefghij')}"
            for _ in range(3)
        )

    texts = (
        [generate_abusive_text() for _ in range(30)]
        + [f"{generate_abusive_text()} bystander"] * 20
        + [generate_prose(rng, 90) for _ in range(300)]
    )
    labels_df = create_df(
        spark,
        "doc_id long, label int",
        [(doc_id, int(doc_id < 50)) for doc_id in range(len(texts) + 1)],
    )
    model = fit_toxicity(documents(spark, enumerate([*texts, None])), labels_df)
    unseen_texts = [
        "A grumboz. A grumboy. A grumbox.",
        "Bystander, bystander, bystander.",
        generate_prose(rng, 90),
    ]
    scored_rows = score_toxicity(
        documents(spark, enumerate(unseen_texts)), model
    ).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [True, False, False]


def fit_with_long_texts(spark, long_texts):
    # "Grumbo" is a synthetic insult used for testing.
    toxic_texts = [f"grumbo {'and ' * i}" for i in range(6)] + [
        "snarf",
        "snarf!",
        "a snarf",
        *long_texts,
    ]
    texts = toxic_texts + [f"and a fine day{'.' * i}" for i in range(200)]
    labels_df = create_df(
        spark,
        "doc_id long, label int",
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    return fit_toxicity(documents(spark, enumerate(texts)), labels_df)


def test_long_near_duplicates_do_not_displace_insults_from_lexicon(spark, tight):
    long_text = "snarf " + " ".join(
        map("".join, product("bcdfghjklmnpqrstvwxz", repeat=3))
    )
    near_duplicates = [long_text + "." * i for i in range(12)]
    model = fit_with_long_texts(spark, near_duplicates)
    assert model.lexicon.keys() - grammar.BASE_LEXICON.keys() == {"grumbo", "snarf"}
    assert fit_with_long_texts(tight, near_duplicates) == model


def test_duplicate_training_texts_do_not_affect_model(spark):
    assert fit_with_long_texts(spark, ["quiet bystander"] * 30) == fit_with_long_texts(
        spark, ["quiet bystander"]
    )


def test_fit_uses_one_python_worker_per_task(spark, scratch_writes, monkeypatch):
    # Synthetic test data: one insult and one greeting.
    docs_df = documents(spark, [(1, "You idiot."), (2, "Good morning.")])
    collected_dfs = []
    original_collect = type(docs_df).collect

    def spy_collect(self):
        collected_dfs.append(self)
        return original_collect(self)

    monkeypatch.setattr(type(docs_df), "collect", spy_collect)
    fit_toxicity(docs_df, create_df(spark, "doc_id long, label int", [(1, 1), (2, 0)]))
    plans = map(get_physical_plan, [*collected_dfs, *(df for df, _ in scratch_writes)])
    assert (
        max(plan.split("Initial Plan")[0].count("ArrowEvalPython") for plan in plans)
        == 1
    )


def test_held_out_f1_meets_threshold(spark, large_tables):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table(large_tables, "labels")
    }
    rows = [
        row
        for row in toxicity_scores(spark, large_tables).collect()
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert (
        f1((row.predicted == 1, labels_by_id[row.doc_id] == 1) for row in rows) >= 0.95
    )
