"""The repetitive texts in this module are synthetic test data."""

import hashlib
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.periodic_runs import (
    RunRule,
    collapse_runs,
    find_runs,
    build_run_report,
    compute_runs,
)
from halfstar.llm.words import split_words
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
)


def brute_force_runs(words, rule=RunRule()):
    min_periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        pairs = enumerate(zip(words, words[period:], strict=False))
        start = 0
        for stop in [*(pos for pos, (a, b) in pairs if a != b), len(words) - period]:
            length = stop + period - start
            if length >= max(rule.min_words, rule.min_repeats * period):
                min_periods.setdefault((start, length), period)
            start = stop + 1
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=lambda r: r[::2]
    )


def brute_force_report(words):
    runs = brute_force_runs(words)
    dropped_positions = {
        pos for start, n, period in runs for pos in range(start + period, start + n)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    collapsed = b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        hashlib.sha256(
            "".join("{},{},{}\n".format(*run) for run in runs).encode()
        ).hexdigest(),
        hashlib.sha256(collapsed).hexdigest(),
    )


def nested_loops(seed):
    rng = random.Random(seed)
    words = random_words(seed, rng.randrange(1, 5), 3)
    while len(words) < 150:
        words = words * rng.randrange(1, 6) + words[: rng.randrange(len(words))]
        words.insert(
            rng.choice([0, len(words), rng.randrange(len(words))]), f"w{seed % 4}"
        )
    return " ".join(words)


repetitive_texts = st.recursive(
    st.text("ab", max_size=4),
    lambda inner: st.builds(lambda a, n, b: a * n + b, inner, st.integers(1, 6), inner),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(repetitive_texts, min_size=1, max_size=4),
    st.integers(3, 5),
    st.integers(1, 8),
)
def test_runs_match_brute_force_and_respect_document_boundaries(
    texts, min_repeats, min_words
):
    rule, texts = RunRule(min_repeats, min_words), [text[:400] for text in texts]
    _, words = split_words(pa.array([" ".join(text) for text in texts]))
    expected = [
        [offset + start, length, period]
        for text, offset in zip(texts, words.offsets, strict=False)
        for start, length, period in brute_force_runs(text, rule)
    ]
    assert compute_runs(words, rule).tolist() == expected


def test_report_matches_brute_force(spark):
    special_cases = [
        "a a a a a a x b c b c b c b c b c b c",
        "a A a A a A a",
        "é\té\né é\x0bé\ré é",
    ]
    texts = [*EDGE_CASE_TEXTS, *special_cases, *map(nested_loops, range(150))]
    expected = [brute_force_report(text.encode().split()) for text in texts]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            build_run_report(make_documents_df(spark, texts))
        )
    ] == expected


def test_detects_long_periods_and_long_runs_without_truncation(spark):
    pattern = [f"w{i}" for i in range(50_001)]
    texts = [
        " ".join(["start", *pattern * 4, "w0", "end"]),
        " ".join(pattern * 4)[3:],
        "ha " * 300_000,
    ]
    runs_df = make_documents_df(spark, texts).select(
        "doc_id", find_runs("text")["runs"]
    )
    assert collect_sorted_rows(runs_df) == [
        (0, [(1, 200_005, 50_001)]),
        (1, []),
        (2, [(0, 300_000, 1)]),
    ]


def test_collapse_modifies_only_texts_with_runs(spark):
    docs_df = make_documents_df(
        spark, ["buy\tnow " * 5 + "or never", "left  as\nit is", None]
    )
    assert collect_sorted_rows(collapse_runs(docs_df)) == [
        (0, "buy now or never", "a"),
        (1, "left  as\nit is", "a"),
        (2, None, "a"),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    report_df = build_run_report(odd_docs)
    assert collect_sorted_rows(report_df, "n_runs", "start") == [(0, None)] * len(
        EDGE_CASE_ROWS
    )
    assert (
        collect_sorted_rows(report_df.where("doc_id IN (3, 4)").drop("doc_id"))
        == [brute_force_report([])] * 2
    )
    collapsed_df = collapse_runs(odd_docs)
    assert collapsed_df.columns == odd_docs.columns and collect_sorted_rows(
        collapsed_df
    ) == collect_sorted_rows(odd_docs)
    assert build_run_report(no_docs).collect() == collapse_runs(no_docs).collect() == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="repeats"):
        RunRule(min_repeats=2)
