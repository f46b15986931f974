import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tests.expected import components
from tests.llm.frames import assert_conflicting_columns_preserved, documents
from tests.made_up import read_table
from twinsift.llm.jaccard_join import (
    jaccard_components,
    jaccard_pairs,
    remove_near_duplicates,
)
from twinsift.llm.jobs import near_duplicate_documents
from twinsift.llm.kernels import shingles


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(shingle_sets, threshold):
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    similarities = (
        (a, b, Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): float(similarity)
        for a, b, similarity in similarities
        if 100 * similarity >= round(100 * threshold)
    }


def brute_force_components(rows, width, threshold):
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in components(
            shingle_sets, similar_pairs(shingle_sets, threshold)
        ).items()
    )


def generate_near_duplicate_texts(width, threshold, seed):
    """Generate texts of varying length, with randomly edited variants near the similarity threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = [f"b{i}" for i in range(30)]
    for size in [*range(1, 12), *range(12, 330, 9)]:
        variants = [
            boilerplate[: rng.randint(0, size)]
            + [f"w{rng.randrange(3000)}" for _ in range(size)]
        ]
        for _ in range(40 if size == 120 else 5):
            words = list(rng.choice(variants))
            for _ in range(
                rng.randint(0, 1 + round(len(words) * (1 - threshold) / width))
            ):
                pos = rng.choice([len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(50)}"][
                    : rng.randint(0, 1)
                ]
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


@pytest.mark.parametrize(
    ("session", "width", "threshold"),
    [("spark", 3, 0.9), ("tight", 5, 0.8), ("spark", 1, 0.6)],
)
def test_components_match_brute_force(request, session, width, threshold):
    rows = generate_near_duplicate_texts(width, threshold, seed=width)
    result_df = jaccard_components(
        documents(request.getfixturevalue(session), rows), width, threshold
    )
    assert sorted(result_df.collect()) == brute_force_components(rows, width, threshold)


def test_deletion_probes_find_all_pairs_with_too_few_segments(spark, monkeypatch):
    monkeypatch.setattr(shingles, "SPARE_SHARE", -0.5)
    rows = generate_near_duplicate_texts(1, 0.8, seed=9)
    shingle_sets = {doc_id: frozenset(shingle_set(text, 1)) for doc_id, text in rows}
    canonical_ids = {
        content: doc_id
        for doc_id, content in sorted(shingle_sets.items(), reverse=True)
        if content
    }
    pairs_df, members_df = jaccard_pairs(documents(spark, rows), 1, 0.8)
    expected = similar_pairs(
        {doc_id: content for content, doc_id in canonical_ids.items()}, 0.8
    )
    assert sorted(pairs_df.collect()) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]
    assert sorted(members_df.collect()) == [
        (doc_id, len(content), canonical_ids.get(content, doc_id))
        for doc_id, content in shingle_sets.items()
    ]


def test_corpus_components_match_brute_force(spark, medium_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table(medium_tables, "documents")
    ]
    assert sorted(
        near_duplicate_documents(spark, medium_tables).collect()
    ) == brute_force_components(rows, 3, 0.9)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Two\vWORDS"),
        (5, "two  words\n"),
        (5, "two  words\n"),
        (6, "two"),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (9, "two\xa0words"),
        (None, "two words"),
        (10, long_text),
        (11, f"{long_text} more"),
    ]
    deduped_rows = remove_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id or 0 for row in deduped_rows) == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
    ]
    assert_conflicting_columns_preserved(deduped_rows)


def test_handles_empty_input_and_duplicate_ids(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    rows = [(1, None), (2, "a"), (2, "a b c"), (None, "a")]
    assert sorted(jaccard_components(documents(spark, rows), 2).collect()) == [
        (1, 0, 1),
        (2, 2, 2),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, scratch_writes
):
    words = [f"w{i}" for i in range(200)]
    rows = [
        (
            doc_id,
            " ".join(
                [*words[: doc_id % 200], f"own{doc_id}", *words[doc_id % 200 + 1 :]]
            ),
        )
        for doc_id in range(2000)
    ]
    assert {
        row.component_id
        for row in jaccard_components(documents(spark, rows), 3, 0.9).collect()
    } == {0}
    assert max(count for _, count in scratch_writes) <= 60 * len(rows)
