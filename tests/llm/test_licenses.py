import random
import re
from itertools import pairwise

import pytest

from gloomcast.llm import queries
from gloomcast.llm.license_texts import EXCERPTS, TEMPLATES, TEXTS
from gloomcast.llm.licenses import scan_licenses
from tests.comparing import column, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def names(spark, texts: list[str | None]) -> list[list[str]]:
    matches_per_doc = column(
        scan_licenses(documents(spark, texts)), "licenses", "doc_id"
    )
    return [[match.license for match in matches] for matches in matches_per_doc]


def brute_force_license_matches(
    text: str, templates: list[tuple[str, str]], threshold: float
) -> list[tuple]:
    def dice_coefficient(left: str, right: str) -> float:
        a, b = (set(pairwise(re.findall(r"\w+", passage))) for passage in (left, right))
        return 2 * len(a & b) / (len(a) + len(b))

    passages = [text, *re.split(r"\n\s*\n", text), *text.split("\n")]
    passages += re.split(r"(?<=\.)\s|\n", text)
    best_scores = {}
    for negated_score, name in sorted(
        min((-dice_coefficient(p, t), name) for name, t in templates) for p in passages
    ):
        if -negated_score >= threshold:
            best_scores.setdefault(name, -negated_score)
    return list(best_scores.items())


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(7)
    template_texts = [
        " ".join(rng.choices("abcd", k=rng.randint(2, 14))) for _ in range(12)
    ]
    templates = [(f"L{n % 9}", text) for n, text in enumerate(template_texts)]
    fragments = ["a ", "b ", "c ", "d ", "e "] * 3 + [". ", "\n", "\n\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    result_df = scan_licenses(documents(spark, texts), templates, threshold=threshold)
    expected = [
        brute_force_license_matches(text, templates, threshold) for text in texts
    ]
    assert [
        list(map(tuple, matches)) for matches in column(result_df, "licenses", "doc_id")
    ] == expected
    assert sum(map(bool, expected)) > 10


def test_each_template_best_matches_its_own_license(spark):
    best_matches = [
        matches[0] for matches in names(spark, [text for _, text in TEMPLATES])
    ]
    assert best_matches == [name for name, _ in TEMPLATES]


def test_detects_licenses_embedded_in_other_text(spark):
    # The copyright holder is fictional.
    header = f"Copyright (c) 2021 Ann Example\n\n{TEXTS['BSD-3-Clause']}"
    source = (
        "".join(f" * {line}\n" for line in header.splitlines()) + f"\n{prose(1, 900)}"
    )
    cases = {
        source: ["BSD-3-Clause"],
        f"{prose(2, 30_000)}\n\n{TEXTS['MIT'].upper()}\n\n{prose(3, 500)}": ["MIT"],
        f"{prose(4, 50)}. This project is released under the MIT licence! {prose(5, 50)}": [
            "MIT"
        ],
        "Licensed under CC BY-SA 4.0\n© Ann. All rights reserved": [
            "CC-BY-SA-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "The MIT campus lies under the snow, and all its rights of way are reserved.": [],
    }
    assert names(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("line_break", ["\n\n", "\n# ", " "])
def test_detects_long_licenses_regardless_of_line_breaks(spark, line_break):
    long_licenses = [
        (name, text)
        for name, text in [*TEXTS.items(), *EXCERPTS.items()]
        if len(text) > 100
    ]
    # The copyright holder is fictional.
    bodies = [
        text.replace("THE COPYRIGHT HOLDERS", "ANN EXAMPLE AND SONS")
        for _, text in long_licenses
    ]
    texts = [
        " ".join([prose(n, 700), body.replace("\n", line_break), prose(n + 1, 700)])
        for n, body in enumerate(bodies)
    ]
    assert [matches[:1] for matches in names(spark, texts)] == [
        [name] for name, _ in long_licenses
    ]


def test_shuffled_or_scattered_license_words_do_not_match(spark):
    words = TEXTS["BSD-3-Clause"].split()
    shuffled = " ".join(random.Random(3).sample(words, len(words)))
    scattered = " ".join(
        f"{a} {b} {prose(n, 12)}" for n, (a, b) in enumerate(pairwise(words))
    )
    assert names(spark, [shuffled, scattered]) == [[], []]


def test_edge_case_rows_have_no_license_matches(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).selectExpr(
        "*", "1 AS licenses"
    )
    assert column(scan_licenses(docs_df), "licenses", "doc_id") == [[]] * len(
        EDGE_CASE_TEXTS
    )
    assert scan_licenses(docs_df, []).filter("size(licenses) = 0").count() == len(
        EDGE_CASE_TEXTS
    )
    assert names(spark, []) == []


def test_query_detects_sample_notices_without_udfs_or_shuffles(spark, data_dir):
    result_df = queries.document_licenses(spark, data_dir)
    docs_df = queries.read_table(spark, data_dir, "documents")
    with_notice_df = docs_df.filter(
        "text RLIKE '(?i)licensed under|released under|rights reserved'"
    )
    assert rows(result_df.dropna(), "doc_id") == rows(with_notice_df, "doc_id") != []
    assert result_df.count() == docs_df.count()
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
