import random
from statistics import mean

import pytest

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    generate_prose,
)
from tests.made_up import read_table
from twinsift.llm.jobs import quality_scores
from twinsift.llm.quality import QualityTrainer, score_quality, filter_by_quality

# Transformations that produce synthetic low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:2] * 60),
    lambda text: " ".join(str(len(word) * 7919) for word in text.split()),
)


@pytest.fixture(scope="module")
def trained(spark):
    """Train on 700 clean and 300 corrupted texts, with labels for only a third of the clean ones."""
    rng = random.Random(0)
    texts = [generate_prose(rng, rng.randint(30, 400)) for _ in range(1000)]
    texts[700:] = [rng.choice(TEXT_CORRUPTIONS)(text) for text in texts[700:]]
    positive_ids_df = create_df(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in [*range(0, 700, 3), 0, None, 5000]],
    )
    trainer = QualityTrainer(documents(spark, enumerate(texts)), positive_ids_df)
    return trainer, trainer.fit()


def test_estimates_prior_and_detects_low_quality_without_negative_labels(trained):
    trainer, model = trained
    assert model.prior == pytest.approx(0.7, abs=0.06)
    assert (
        mean(
            (score >= 0.3) == (doc_id < 700)
            for doc_id, score in trainer.scores(model).collect()
        )
        >= 0.99
    )


def test_handles_edge_case_rows(spark, trained):
    clean_text = generate_prose(random.Random(1), 200)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, clean_text),
        (4, clean_text),
        (4, clean_text),
        (5, "SPAM!! " * 500_000),
    ]
    docs = documents(spark, docs)
    scores = [row.score for row in score_quality(docs, trained[1]).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] == pytest.approx(scores[5])
        and 0.9 < scores[3] <= 1
    )
    filtered_rows = filter_by_quality(docs, trained[1]).collect()
    assert [row.doc_id for row in filtered_rows] == [None, 4, 4]
    assert_conflicting_columns_preserved(filtered_rows)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "word"), (2, None)], [(1, 0.5), (2, 0)])]
)
def test_scores_are_neutral_without_positive_labels(spark, rows, expected):
    trainer = QualityTrainer(
        documents(spark, rows), create_df(spark, "doc_id long", [])
    )
    assert sorted(trainer.scores(trainer.fit()).collect()) == expected


def test_accuracy_on_held_out_documents(spark, medium_tables):
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_table(medium_tables, "labels")
    }
    rows = [
        row
        for row in quality_scores(spark, medium_tables).collect()
        if row.held_out and row.doc_id in quality_labels
    ]
    assert mean(row.predicted == quality_labels[row.doc_id] for row in rows) >= 0.97
