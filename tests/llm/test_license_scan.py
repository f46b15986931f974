import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.frames import create_df, with_conflicting_columns
from twinsift.llm.license_scan import WORD_PATTERN, TemplateVectors, scan_licenses
from twinsift.llm.license_templates import LICENSE_PASSAGES, TEMPLATES

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def run_license_scan(spark, rows):
    files_df = create_df(
        spark, "doc_id long, repo string, path string, text string", rows
    )
    return scan_licenses(with_conflicting_columns(files_df)).collect()


def test_detects_every_template_in_header_comment(spark):
    def build_source_file(text):
        # The copyright holder is fictitious.
        comment = f"Copyright 2020 Example Ltd.\n\n{textwrap.fill(' '.join(text.split()), 50)}"
        return (
            textwrap.indent(comment, " * ", lambda line: True)
            + "\n\nint main() { return 0; }\n"
        )

    actual = run_license_scan(
        spark,
        [
            (doc_id, "r", f"{doc_id}.c", build_source_file(text))
            for doc_id, (_, text) in enumerate(TEMPLATES)
        ],
    )
    assert [row.license for row in sorted(actual)] == [name for name, _ in TEMPLATES]


def test_scores_match_reference_cosine_similarity(spark):
    vectors = TemplateVectors(TEMPLATES)
    texts = [
        "This project is released under the MIT licence",
        "Our code is licensed under the GNU Lesser General Public License version 3 only",
        "He lost his driving license under the bridge.",
        "A version of the general public opinion",
    ]
    for text, row in zip(
        texts,
        sorted(
            run_license_scan(
                spark, [(doc_id, "r", "a", text) for doc_id, text in enumerate(texts)]
            )
        ),
    ):
        words = re.findall(WORD_PATTERN, text.lower().replace("licence", "license"))
        term_counts = Counter([*words, *map(" ".join, pairwise(words))])
        tfidf = {
            term: (1 + math.log(n)) * vectors.rarity.get(term, vectors.unknown_rarity)
            for term, n in term_counts.items()
        }
        score, name = max(
            (
                sum(tfidf.get(term, 0) * weight for term, weight in template.items())
                / math.hypot(*template.values()),
                name,
            )
            for name, template in zip(vectors.licenses, vectors.vectors)
        )
        expected = (
            (name, pytest.approx(score / math.hypot(*tfidf.values())))
            if row.doc_id < 2
            else (None, None)
        )
        assert (row.license, row.score) == expected


@pytest.mark.parametrize("session", ["spark", "tight"])
def test_files_inherit_license_from_nearest_ancestor_directory(request, session):
    bsd_text = f"Copyright\nAll rights reserved.\n\n{dict(LICENSE_PASSAGES)['BSD-3-Clause']}".replace(
        ". ", ".\n\n"
    )
    expected_by_file = {
        ("a", "LICENSE", MIT): ("MIT", "LICENSE", False),
        ("a", "./src//deep/x.py", None): ("MIT", "LICENSE", True),
        ("a", "own.py", "code\n" * 200_000 + APACHE): ("Apache-2.0", "own.py", False),
        ("a", "lib/COPYING.txt", bsd_text): ("BSD-3-Clause", "lib/COPYING.txt", False),
        ("a", "lib/sub/y.c", ""): ("BSD-3-Clause", "lib/COPYING.txt", True),
        ("a", "library/license.py", "x"): ("MIT", "LICENSE", True),
        ("a", "odd/Licence.md", "Ask us first."): (
            "NOASSERTION",
            "odd/Licence.md",
            False,
        ),
        ("a", "odd/z.c", "x"): ("NOASSERTION", "odd/Licence.md", True),
        ("a", None, "x"): (None, None, False),
        ("b", "x.py", "x"): (None, None, False),
        (None, "LICENSE", APACHE): ("Apache-2.0", "LICENSE", False),
        (None, "x.py", "x"): ("Apache-2.0", "LICENSE", True),
    }
    input_files = [*expected_by_file, *[("a", "lib/sub/y.c", "")] * 50]
    actual = run_license_scan(
        request.getfixturevalue(session), [(None, *file) for file in input_files]
    )
    assert Counter((*row[1:4], *row[5:]) for row in actual) == Counter(
        (*file[:2], *expected_by_file[file]) for file in input_files
    )


def test_handles_empty_input(spark):
    assert run_license_scan(spark, []) == []
