import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.collocations import counting, ranges
from halfstar.llm.collocations.automata import Automata, Paths, sort_keys
from halfstar.llm.collocations.mining import (
    CollocationRule,
    score_phrases,
    get_top_collocations,
)
from halfstar.llm.collocations.ranges import (
    build_balanced_ranges,
    count_paths_per_shard,
)
from halfstar.llm.queries import PHRASE_COLLOCATIONS_SQL, phrase_collocations
from halfstar.storage.scratch import create_local_df
from tests.helpers import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, EDGE_CASE_ROWS

WIDTH = 4

phrases = st.lists(
    st.sampled_from([b"", b"a", b"ab", b"b", b"\xff"]), min_size=1, max_size=WIDTH
)
counters = st.dictionaries(
    phrases.map(tuple), st.sampled_from([1, 2, 2**40]), min_size=1
)


def make_paths(entries):
    lists = pa.array([list(phrase) for phrase, _ in entries], pa.list_(pa.binary()))
    return Paths.of_lists(lists, WIDTH)._replace(
        weights=np.array([n for _, n in entries])
    )


def build_automata(counts):
    """Build one automaton per counter in a batch, then round-trip them through pack and unpack."""
    automaton_ids = np.repeat(np.arange(len(counts)) * 3, list(map(len, counts)))
    automata = Automata.of(
        make_paths([entry for counter in counts for entry in counter.items()]),
        automaton_ids,
    )
    return Automata.unpack(automata.pack(), WIDTH)


def paths_to_entries(paths):
    return list(
        zip(map(tuple, paths.to_lists().to_pylist()), paths.weights, strict=True)
    )


def reference_top_k(rows, k, rule=CollocationRule()):
    counts = {}
    for lang, text in rows:
        lang_counts = counts.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = segment.split()
            lang_counts[()] += len(words)
            for n in range(1, rule.max_words + 1):
                lang_counts.update(
                    tuple(words[i : i + n]) for i in range(len(words) - n + 1)
                )
    ranked = []
    for lang, freq in sorted(counts.items()):
        candidates = [
            p for p in freq if len(p) >= rule.min_words and freq[p] >= rule.min_count
        ]
        subsumed = {
            p[i:j]
            for p in candidates
            for j in range(len(p) + 1)
            for i in range(j)
            if j - i < len(p) and freq[p] >= rule.absorbing_share * freq[p[i:j]]
        }
        scored = []
        for p in set(candidates) - subsumed:
            splits = (
                (10**6 * freq[p] ** 2 // (freq[p[:i]] * freq[p[i:]]), i)
                for i in range(1, len(p))
            )
            score, split = min(splits)
            scored.append(
                (-score, -freq[p], b" ".join(p), freq[p[:split]], freq[p[split:]])
            )
        for rank, (score, neg_count, phrase, left, right) in enumerate(
            sorted(scored)[:k], start=1
        ):
            ranked.append(
                (lang, rank, phrase.decode(), -neg_count, left, right, freq[()], -score)
            )
    return ranked


def make_skewed_rows(n_rows):
    """Generate rows skewed towards one language, with one bigram making up a third of each text."""
    rng = random.Random(0)
    terms = ["of the"] * 8 + [
        "New York",
        "new York city",
        "a\x01",
        "é",
        "É",
        "x,",
        "y.\n",
        "z\t",
    ]

    def random_text():
        return " ".join(
            rng.choice([*terms, *[f"w{rng.randrange(40)}"] * 6]) for _ in range(60)
        )

    return [
        (rng.choice(["en"] * 6 + ["fr", "", None, "und"]), random_text())
        for _ in range(n_rows)
    ]


@settings(deadline=None)
@given(st.lists(counters, min_size=1, max_size=4))
def test_union_sums_weights(counts):
    assert dict(paths_to_entries(build_automata(counts).union())) == sum(
        map(Counter, counts), Counter()
    )


@settings(deadline=None)
@given(st.lists(counters, min_size=1, max_size=3), counters)
def test_compose_looks_up_weights_of_accepted_phrases(queries, lookup):
    paths, automaton_ids = build_automata(queries).compose(build_automata([lookup]))
    expected = [
        (i, (p, lookup[p]))
        for i, query in enumerate(queries)
        for p in query
        if p in lookup
    ]
    assert sorted(zip(automaton_ids, paths_to_entries(paths), strict=True)) == sorted(
        expected
    )
    weights = build_automata([lookup]).weights_of(make_paths(queries[0].items()))
    assert weights.tolist() == [lookup.get(phrase, 0) for phrase in queries[0]]


@settings(deadline=None)
@given(counters)
def test_automaton_has_one_state_per_depth_and_suffix_set(counts):
    prefixes = {phrase[:n] for phrase in counts for n in range(WIDTH + 1)}
    suffix_sets = {
        (
            depth,
            frozenset((p[depth:], n) for p, n in counts.items() if p[:depth] == prefix),
        )
        for depth, prefix in zip(map(len, prefixes), prefixes, strict=True)
    }
    assert len(build_automata([counts]).finals.values) == len(suffix_sets)


def test_sort_keys_preserve_order_when_packed_labels_exceed_64_bits():
    rows = np.random.default_rng(0).choice([-1, 0, 5, 2**30], size=(500, 6))
    assert rows[np.argsort(sort_keys(rows.T))].tolist() == sorted(rows.tolist())


@pytest.mark.parametrize(
    "rule, max_ranges",
    [(CollocationRule(), 4096), (CollocationRule(3, 5, 3, Fraction(2, 3)), 4)],
)
@pytest.mark.usefixtures("as_if_large")
def test_matches_reference_across_many_shards_slots_and_batches(
    spark, monkeypatch, rule, max_ranges
):
    """With four ranges, each has enough slots to force two extra rounds of automaton splitting."""
    overrides = {
        "SHARD_BYTES": 4000,
        "SHARD_WORDS": 700,
        "SLOT_PATHS": 300,
        "EXCERPT_SHARE": 0.5,
    }
    for name, value in {**overrides, "MAX_RANGES": max_ranges}.items():
        monkeypatch.setattr(ranges, name, value)
    for name, value in {"LOT_BYTES": 2000, "BLOCK_BYTES": 500, "FAN_OUT": 3}.items():
        monkeypatch.setattr(counting, name, value)
    rows = [
        *make_skewed_rows(200),
        *[("en", text) for text in EDGE_CASE_TEXTS * 10],
        ("de", "ja " * 900),
    ]
    result_df = get_top_collocations(
        create_local_df(spark, rows, "lang string, text string"), 150, rule
    )
    assert collect_sorted_rows(result_df) == reference_top_k(rows, 150, rule)


@pytest.mark.parametrize("max_ranges", [4096, 4])
def test_slots_stay_balanced_under_language_and_bigram_skew(
    spark, monkeypatch, max_ranges
):
    for name, value in {
        "EXCERPT_SHARE": 0.3,
        "SLOT_PATHS": 5000,
        "MAX_RANGES": max_ranges,
    }.items():
        monkeypatch.setattr(ranges, name, value)
    texts = [" ".join(f"of the w{row}-{n}" for n in range(80)) for row in range(300)]
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    balanced_ranges = build_balanced_ranges(
        spark.createDataFrame(pa.table(batch)), WIDTH
    )
    slot_sizes = np.bincount(
        balanced_ranges.slots_of(*count_paths_per_shard([batch], WIDTH))
    )
    assert len(slot_sizes) > 20 and slot_sizes.max() < 2 * 5000


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count = 3 * 10**15 + 1
    left = 9 * 10**15 + 3
    right = 4 * 10**15 + 1
    rows = [
        ("en", "huge", count, [left], [right], (count - 1) // 2, left),
        ("en", "absorbed", count, [left], [right], (count + 1) // 2, left),
        ("en", "just short", count, [count], [count + 1], 0, left),
        ("en", "tied", 10, [10**6, 2000], [60, 40_000], 0, left),
    ]
    schema = "heads array<long>, tails array<long>, longer long, n_words long"
    counts_df = create_local_df(
        spark, rows, f"lang string, phrase string, count long, {schema}"
    )
    assert collect_sorted_rows(
        score_phrases(counts_df, Fraction(1, 2)), "phrase", "l", "score"
    ) == [
        ("huge", left, 10**6 * count * count // (left * right)),
        ("just short", count, 999_999),
        ("tied", 10**6, 1),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rule = CollocationRule(min_count=1)
    result_df = get_top_collocations(
        odd_docs.withColumn("lang", F.col("source")), 20, rule
    )
    rows = [(source, text) for _, text, source in EDGE_CASE_ROWS]
    assert collect_sorted_rows(result_df) == reference_top_k(rows, 20, rule)
    assert (
        get_top_collocations(no_docs.withColumn("lang", F.lit("en")), 20).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(PHRASE_COLLOCATIONS_SQL, medium_dir)
    assert_same_table(phrase_collocations(spark, medium_dir).toArrow(), expected)
