import random
from collections import Counter

import pytest

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    runs_python,
)
from twinsift.llm.jobs import deduplicated_lines
from twinsift.llm.line_dedup import remove_duplicate_lines


def is_within_edit_distance(left, right, max_edits):
    if left == right:
        return True
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return False
    prefix_len = next(
        (pos for pos, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_line_dedup(rows, max_edits, min_length):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), []
        for index, line in enumerate(lines):
            fuzzy_matches = (
                is_within_edit_distance(line, seen_line, max_edits)
                for seen_line in seen
                if min(len(line), len(seen_line)) >= min_length
            )
            if line.strip() and (line in seen or any(fuzzy_matches)):
                removed_indices.append(index)
            seen.add(line)
        results.append(
            (
                doc_id,
                "\n".join(
                    line
                    for index, line in enumerate(lines)
                    if index not in removed_indices
                ),
                removed_indices,
            )
        )
    return results


def generate_near_duplicate_lines(lengths, seed):
    """Generate documents whose lines differ from each other by a few random edits."""
    rng, lines = random.Random(seed), []
    for length in lengths:
        original = "".join(rng.choices("ab é🙂", k=length))
        for _ in range(5):
            line = original
            for _ in range(rng.randint(0, 2)):
                pos = rng.choice(
                    [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
                )
                line = (
                    line[:pos]
                    + rng.choice(["", "a", "x"])
                    + line[pos + rng.randint(0, 1) :]
                )
            lines.append(line)
    lines += [f"the same notice, number {chr(0x4E00 + i)}" for i in range(60)]
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]


@pytest.mark.parametrize(
    ("session", "max_edits", "lengths"),
    [
        ("spark", 0, range(20)),
        ("spark", 1, [*range(75), *range(60, 70), *range(120, 137), 900, 2047, 2048]),
        ("tight", 1, [5, 16, 63, 64, 65, 300]),
        ("spark", 2, [*range(30), *range(30)]),
    ],
)
def test_removed_lines_match_brute_force(request, session, max_edits, lengths):
    rows = generate_near_duplicate_lines(lengths, seed=max_edits)
    result_df = remove_duplicate_lines(
        documents(request.getfixturevalue(session), rows), max_edits, min_length=4
    )
    assert sorted(
        result_df.select("doc_id", "text", "removed_lines").collect()
    ) == brute_force_line_dedup(rows, max_edits, 4)


def test_handles_edge_case_rows_and_long_lines_without_python_udfs(
    spark, scratch_writes
):
    long_line = "".join(random.Random(0).choices("abcdef", k=400_000))
    one_edit = long_line[:777] + long_line[778:]
    two_edits = long_line[:5] + "x" + long_line[6:150_000] + "x" + long_line[150_001:]
    rows = [
        (1, None),
        (2, ""),
        (None, "first\nnew"),
        (3, "first\n \n \nfirst"),
        (3, "first\n \n \nfirst"),
    ]
    rows += [(4, "firsts"), (5, long_line), (6, one_edit), (7, two_edits)]
    result_df = remove_duplicate_lines(documents(spark, rows))
    actual = result_df.collect()
    expected = [
        (1, None),
        (2, ""),
        (None, "new"),
        (3, "first\n \n "),
        (3, "first\n \n "),
    ]
    assert Counter(row[:2] for row in actual) == Counter(
        [*expected, (4, "firsts"), (5, long_line), (6, ""), (7, two_edits)]
    )
    assert_conflicting_columns_preserved(actual)
    assert scratch_writes and not any(
        runs_python(get_physical_plan(df))
        for df, _ in [*scratch_writes, (result_df, 0)]
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []


def test_deduplicated_corpus_has_no_duplicate_lines(spark, small_tables):
    rows = deduplicated_lines(spark, small_tables).collect()
    line_counts = Counter(
        line for row in rows for line in row.text.split("\n") if line.strip()
    )
    assert max(line_counts.values()) == 1 and any(row.removed_lines for row in rows)
