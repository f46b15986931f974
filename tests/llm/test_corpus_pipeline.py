import random
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from twinsift.llm.jobs import load_training_labels
from twinsift.scratch import materialize
from twinsift.sources.inputs import input_path, read_input


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        )
    )
    docs_df.write.parquet(input_path(data_dir, "documents"))
    create_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        input_path(data_dir, "labels")
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        doc_id: generate_prose(rng, rng.randint(100, 600)) for doc_id in range(300)
    }
    # Inject synthetic toxic, low-quality and duplicate documents.
    texts |= {
        doc_id: generate_prose(rng, 80).replace(".", ", you idiot.")
        for doc_id in range(300, 330)
    }
    texts |= {
        doc_id: generate_prose(rng, 200).upper().replace(" ", "!! ")
        for doc_id in range(330, 380)
    } | {380: None, 381: ""}
    texts |= {
        382: texts[0],
        383: texts[1].split("\n")[0] + "\n" + generate_prose(rng, 200),
    }
    sentences = texts[2].replace("\n", " ").split(". ")
    texts[384] = (
        ".\n".join(
            ". ".join(sentences[start : start + 5])
            for start in range(0, len(sentences), 5)
        )
        + " End."
    )
    labels = [
        (doc_id, int(doc_id < 330), int(300 <= doc_id < 330))
        for doc_id in range(0, 380, 2)
    ]
    write_corpus(spark, tmp_path, texts.items(), [*labels, (1, None, None)])

    docs_df = read_input(spark, tmp_path, "documents")
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(300, 330), range(330, 382), [382], [384]]
    ):
        docs_df, remaining_ids = materialize(
            stage(spark, docs_df, tmp_path)
        ), remaining_ids - set(dropped_ids)
        rows = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.dtypes == expected_dtypes and rows.keys() == remaining_ids
    assert rows[383].text == texts[383].partition("\n")[2]
    assert all(len(row.text) == row.n_chars for row in rows.values())
    assert_conflicting_columns_preserved(rows.values())
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, tmp_path).collect()
    } == remaining_ids


@pytest.mark.parametrize(
    ("texts", "packed"),
    [([], []), ([(1, "a"), (1, "a"), (None, "b"), (2, None)], [0, 1, 1])],
)
def test_handles_tiny_corpora_without_labels(spark, tmp_path, texts, packed):
    write_corpus(spark, tmp_path, texts, [])
    assert (
        sorted(
            row.doc_id or 0 for row in corpus_pipeline.run(spark, tmp_path).collect()
        )
        == packed
    )


def test_training_labels_exclude_held_out_documents(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [(doc_id, 1, 0) for doc_id in range(-50, 50)])
    expected = [doc_id for doc_id in range(-50, 50) if crc32(str(doc_id).encode()) % 5]
    assert (
        sorted(
            row.doc_id
            for row in load_training_labels(spark, tmp_path, "toxic").collect()
        )
        == expected
    )
