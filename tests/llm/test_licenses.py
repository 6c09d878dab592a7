import random
import re
import textwrap
from itertools import pairwise, product

import pytest

from swipelake.llm import queries
from swipelake.llm.license_templates import get_standard_templates
from swipelake.llm.licenses import scan_licenses
from tests.builders import get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

LICENSE_TEMPLATES = dict(reversed(get_standard_templates()))


def dice_coefficient(left: str, right: str) -> float:
    left_bigrams, right_bigrams = (
        set(pairwise(text.split())) for text in (left, right)
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def best_match_score(text: str, template: str, threshold: float) -> float | None:
    """Return the Dice score of the candidate sharing the most bigrams with the template.

    Candidates are the full text and its template-sized windows, and must meet the threshold.
    """
    words = text.split()
    size = len(template.split())
    template_bigrams = set(pairwise(template.split()))
    windows = [
        words[i : i + size]
        for i, bigram in enumerate(pairwise(words))
        if bigram in template_bigrams
    ]
    matches = [
        (len(template_bigrams & set(pairwise(candidate))), score)
        for candidate in (words, *windows)
        if (score := dice_coefficient(" ".join(candidate), template)) >= threshold
    ]
    return max(matches)[1] if matches else None


def scan_license_scores(spark, texts: list[str], **options) -> list[dict[str, float]]:
    scanned_df = scan_licenses(
        documents(spark, list(enumerate(texts))), **options
    ).orderBy("doc_id")
    return [
        {hit.license: hit.score for hit in row.licenses} for row in scanned_df.collect()
    ]


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(10)
    templates = [(f"L{size}", generate_text(rng, size)) for size in (4, 9, 20, 45, 100)]
    texts = []
    for _, template in templates * 60:
        words = template.split()
        start = rng.randrange(2, len(words) - 1)
        inserted = [f"x{n}" for n in range(rng.randrange(9))]
        words[start : rng.randint(start, len(words) - 2)] = inserted
        texts.append(" ".join(words))
    expected = [
        {
            name: score
            for name, template in templates
            if (score := best_match_score(text, template, 0.7))
        }
        for text in texts
    ]
    assert (
        scan_license_scores(spark, texts, templates=templates, threshold=0.7)
        == expected
    )
    assert 50 < sum(map(bool, expected)) < 280


def test_detects_licenses_regardless_of_formatting_and_surrounding_text(spark):
    filler = generate_text(random.Random(11), 20_000)
    mit_comment = textwrap.indent(
        textwrap.fill(LICENSE_TEMPLATES["MIT"].upper(), 40), " * "
    )
    # The copyright holders are fictional.
    edited_bsd = LICENSE_TEMPLATES["BSD-3-Clause"].replace(
        "the copyright holder nor", "Example Widgets Ltd nor"
    )
    cases = {
        f"/* Copyright (c) 2031 Someone\n{mit_comment} */\n{filler}": ["MIT"],
        f"Copyright 2031 Example Widgets Ltd. All rights reserved.\n{edited_bsd}": [
            "BSD-3-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
        LICENSE_TEMPLATES["BSD-2-Clause"]: ["BSD-2-Clause"],
        f"{filler} released under the MIT\r\nlicence": ["MIT"],
        "Licensed under CC BY-SA 4.0\n" * 2
        + "Released under the ISC License": [
            "CC-BY-SA-4.0",
            "ISC",
        ],
        "The rights of the public under the license of the author.": [],
    }
    assert [list(scores) for scores in scan_license_scores(spark, list(cases))] == list(
        cases.values()
    )


def test_detects_adjacent_licenses_without_matching_similar_templates(spark):
    names = (
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "GPL-2.0",
        "LGPL-3.0",
    )
    groups = [*product(names, repeat=2), names, names * 2]
    texts = [
        textwrap.fill(" ".join(LICENSE_TEMPLATES[name] for name in group), 70)
        for group in groups
    ]
    assert scan_license_scores(spark, texts) == [
        dict.fromkeys(group, 1) for group in groups
    ]


def test_edited_license_match_does_not_consume_adjacent_license(spark):
    # The copyright holder is fictional.
    edited_bsd = LICENSE_TEMPLATES["BSD-3-Clause"].replace(
        "the copyright holder", "Example Widgets Ltd"
    )
    actual = scan_license_scores(
        spark, [LICENSE_TEMPLATES["BSD-2-Clause"] + edited_bsd, edited_bsd + edited_bsd]
    )
    assert list(map(sorted, actual)) == [
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["BSD-3-Clause"],
    ]


def test_detects_notices_inside_english_sentences(spark):
    # The copyright holder and sentences are synthetic test data.
    cases = {
        "Copyright (c) 2020 Foo. All rights reserved. Licensed under the MIT License.": [
            "MIT",
            "LicenseRef-All-Rights-Reserved",
        ],
        "Most of the code is released under the MIT License, as is the rest of the site.": [
            "MIT"
        ],
        "One of the parts is licensed under CC BY-NC-SA 4.0, one released under the ISC License": [
            "CC-BY-NC-SA-4.0",
            "ISC",
        ],
        "Most of the time this work is licensed under the terms that a client asks for.": [],
    }
    assert [list(scores) for scores in scan_license_scores(spark, list(cases))] == list(
        cases.values()
    )

    templates = get_standard_templates()
    texts = [
        f"Some of the files say: {template} and so on, in the end."
        for _, template in templates
    ]
    assert scan_license_scores(spark, texts) == [{name: 1} for name, _ in templates]


def test_breaks_ties_by_license_name(spark):
    templates = [("B", "one two three"), ("A", "One, two; three!"), ("C", "word")]
    assert scan_license_scores(spark, ["one two three"], templates=templates) == [
        {"A": 1}
    ]
    assert scan_license_scores(spark, ["one two three"], templates=[]) == [{}]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_edge_case_rows_have_no_license(spark, rows):
    scanned_rows = scan_licenses(documents(spark, rows)).collect()
    assert [(row.licenses, row.score) for row in scanned_rows] == [([], "mine")] * len(
        rows
    )


def test_query_detects_sample_notices_without_python_udfs_or_shuffles(
    spark, larger_data
):
    scanned_df = queries.license_scan(spark, larger_data)
    assert not re.search("Python|Arrow|Exchange|Join", get_physical_plan(scanned_df))
    rows = load_sample_rows(larger_data)
    expected = {
        row[0] for row in rows if re.search("(?i)licen[sc]e|rights reserved", row[1])
    }
    assert {row.doc_id for row in scanned_df.collect() if row.license} == expected
