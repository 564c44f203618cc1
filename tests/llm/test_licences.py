"""The licence notices in this module are synthetic test data and do not grant any licence."""

import random
import re

import pytest

from halfstar.llm.licence_templates import BASE_PHRASES, TEMPLATES, Template
from halfstar.llm.licences import WORD_PATTERN, scan_licences
from halfstar.llm.queries import licence_report
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_texts,
)


def tokenize_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def base_places(text):
    words = tokenize_words(text)
    return [
        (start, phrase.label)
        for start in range(len(words))
        for phrase in BASE_PHRASES
        if words[start : start + len(phrase.text.split())] == phrase.text.split()
    ]


def collect_licence_matches(spark, texts):
    return [
        matches
        for *_, matches in collect_sorted_rows(
            scan_licences(make_documents_df(spark, texts))
        )
    ]


def test_finds_all_base_phrase_occurrences(spark):
    rng = random.Random(0)
    parts = [
        "under the",
        "MIT",
        "License",
        "apache",
        "version 2",
        "cc",
        "BY-NC",
        "by",
        "x",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(
                p + rng.choice([" ", ", ", "\n", "_", ""])
                for p in rng.choices(parts, k=200)
            )
            for _ in range(60)
        ),
        "Apache License, Version 2.0",
        "under the MİT license, cc by nc",
        f"{LONG_TEXT} under the mit license",
        "cc by nc " * 3000,
    ]
    actual = [
        [(m.start, m.label) for m in matches if m.is_base]
        for matches in collect_licence_matches(spark, texts)
    ]
    assert actual == list(map(base_places, texts))


def test_each_template_matches_its_own_text_with_full_coverage(spark):
    actual = collect_licence_matches(
        spark, [f"Some words. {template.text.title()}." for template in TEMPLATES]
    )
    for template, matches in zip(TEMPLATES, actual, strict=True):
        assert {match.label for match in matches} == {template.label}
        assert (2, 1.0) in [(match.start, match.coverage) for match in matches]


def test_matching_tolerates_rewording_but_requires_key_phrases(spark):
    notice = (
        "under the terms of the GNU General Public License as {} by the Free Software "
        "Foundation, either version {} of the License"
    )
    texts = [
        notice.format("first issued", 3),
        notice.format("published", 9),
        "gnu mit rights",
    ]
    (reworded_match,), wrong_version_matches, keyword_only_matches = (
        collect_licence_matches(spark, texts)
    )
    assert reworded_match.label == "gpl-3" and 0.8 < reworded_match.coverage < 1
    assert wrong_version_matches == keyword_only_matches == []


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = sorted((len(tokenize_words(text)), []) for _, text, _ in EDGE_CASE_ROWS)
    assert (
        collect_sorted_rows(scan_licences(odd_docs), "n_words", "matches") == expected
    )
    assert scan_licences(no_docs).count() == 0


def test_rejects_key_phrase_missing_from_template(no_docs):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(no_docs, [Template("odd", "some words", ("other words",))])


def test_query_matches_brute_force_and_uses_no_python_udfs(spark, medium_dir, capsys):
    expected = []
    for doc_id, text in read_texts(medium_dir).items():
        matches = base_places(text)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(matches),
                *start_bounds,
                ",".join(labels),
            )
        )
    report_df = licence_report(spark, medium_dir)
    assert collect_sorted_rows(report_df.drop("labels", "score")) == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df, capsys))
