"""Detect licence notices using a positional index of their rarest words, without Python UDFs.

Each template word is weighted by its inverse document frequency (IDF) in the input corpus. A template
is indexed by its anchor, the rarest word in its key phrases, which every match must contain. The
index also stores the offsets of its other words from the anchor. Matching runs only where an anchor
occurs in a document: the template's postings are intersected with the surrounding words, and its key
phrases are verified.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import text_or_empty
from halfstar.llm.licence_templates import TEMPLATES, Template
from halfstar.storage.scratch import SizedTable, create_literal_df, materialize

# Matches a word after ASCII lowercasing: a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Minimum IDF-weighted fraction of a template's words required for a match.
MIN_COVERAGE = 0.6
# Maximum shift from a word's expected position, e.g. when a name or year is inserted in the notice.
POSITION_TOLERANCE = 2

_INDEX_SCHEMA = """
    anchor string, label string, is_base boolean, start_shift int,
    postings array<struct<word: string, shift: int, weight: double>>,
    own_phrase array<string>, own_shift int, key_phrases array<string>
"""
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and the `matches` in its full text, sorted by position.

    Each match has the template's `start` (a zero-based word offset), `label`, `is_base` flag and
    `coverage` from 0 to 1. All matches are reported, including overlapping ones. Null or empty texts
    have no words and no matches. Duplicate rows and rows with null ids each get their own output row.
    """
    vocabulary = sorted(
        {word for template in templates for word in _split(template.text)}
    )
    context_radius = (
        max(len(_split(template.text)) for template in templates) + POSITION_TOLERANCE
    )
    tokenised_docs = _extract_licence_words(docs, vocabulary)
    idf = _inverse_document_frequencies(tokenised_docs, vocabulary)
    index = [_build_index_entry(template, idf) for template in templates]

    hits = _find_anchor_matches(
        tokenised_docs.frame,
        sorted({entry["anchor"] for entry in index}),
        context_radius,
    )
    # Safe to broadcast: the index has one row per template, regardless of corpus size.
    index = F.broadcast(create_literal_df(docs.sparkSession, index, _INDEX_SCHEMA))
    candidates = hits.join(index, "anchor", "left").withColumn(
        "coverage", F.when(_has_key_phrases(context_radius), _coverage(context_radius))
    )
    start = F.greatest(F.col("place") + F.col("start_shift"), F.lit(0)).cast("long")
    match = F.struct(start.alias("start"), "label", "is_base", "coverage")
    matches = F.collect_list(F.when(F.col("coverage") >= min_coverage, match))
    by_doc = candidates.groupBy("file_no", "doc_id", "n_words")
    return by_doc.agg(F.sort_array(matches).alias("matches")).drop("file_no")


def _split(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_TO_LOWER))


def _extract_licence_words(docs: DataFrame, vocabulary: list[str]) -> SizedTable:
    """Tokenise each text, replacing out-of-vocabulary words with empty strings to keep positions."""
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    masked_words = F.transform(
        words, lambda word: F.when(word.isin(vocabulary), word).otherwise("")
    )
    return materialize(
        docs.select("doc_id", masked_words.alias("words")).withColumns(
            {
                "file_no": F.monotonically_increasing_id(),
                "n_words": F.size("words").cast("long"),
                "vocabulary": F.array_distinct(F.array_remove("words", "")),
            }
        )
    )


def _inverse_document_frequencies(
    tokenised_docs: SizedTable, vocabulary: list[str]
) -> dict[str, float]:
    doc_words = tokenised_docs.frame.select(F.explode("vocabulary").alias("word"))
    doc_counts = dict(doc_words.groupBy("word").count().collect())
    doc_freqs = {
        word: (doc_counts.get(word, 0) + 1) / (tokenised_docs.n_rows + 1)
        for word in vocabulary
    }
    return {word: math.log1p(1 / freq) for word, freq in doc_freqs.items()}


def _build_index_entry(template: Template, idf: Mapping[str, float]) -> dict:
    """Build a template's postings and key phrases, with positions relative to its anchor."""
    words = _split(template.text)
    phrases = [_split(phrase) for phrase in template.key_phrases] or [words]
    candidates = []
    for phrase in phrases:
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not phrase or not starts:
            raise ValueError(
                f"a key phrase of {template.label} is not part of its text"
            )
        candidates += [(starts[0] + i, i, phrase) for i in range(len(phrase))]
    anchor_pos, pos_in_phrase, anchor_phrase = max(
        candidates, key=lambda candidate: idf[words[candidate[0]]]
    )
    return {
        "anchor": words[anchor_pos],
        "label": template.label,
        "is_base": not template.key_phrases,
        "start_shift": -anchor_pos,
        "postings": [
            {"word": word, "shift": pos - anchor_pos, "weight": idf[word]}
            for pos, word in enumerate(words)
        ],
        "own_phrase": anchor_phrase,
        "own_shift": -pos_in_phrase,
        "key_phrases": [f" {' '.join(phrase)} " for phrase in phrases],
    }


def _find_anchor_matches(
    tokenised_docs: DataFrame, anchors: list[str], context_radius: int
) -> DataFrame:
    """Return one row per `anchor` occurrence, with its position (`place`) and context (`around`).

    A document with no anchors yields a single row with nulls in these columns.
    """

    def build_hit(word: Column, pos: Column) -> Column:
        context = F.transform(
            F.sequence(pos - context_radius, pos + context_radius),
            lambda i: F.get("words", i),
        )
        passage = F.array_join(context, " ", "").alias("passage")
        hit = F.struct(pos.alias("place"), word.alias("anchor"), passage)
        return F.when(word.isin(anchors), hit)

    has_anchor = F.arrays_overlap("vocabulary", F.lit(anchors))
    hits = F.when(has_anchor, F.array_compact(F.transform("words", build_hit)))
    hit_rows = tokenised_docs.select(
        "file_no", "doc_id", "n_words", F.inline_outer(hits)
    )
    return hit_rows.withColumn("around", F.split("passage", " "))


def _has_key_phrases(context_radius: int) -> Column:
    """Check that the anchor's phrase is at its exact position and all key phrases are in the context."""
    actual_phrase = F.slice(
        "around", F.col("own_shift") + context_radius + 1, F.size("own_phrase")
    )
    has_all_phrases = F.forall(
        "key_phrases", lambda phrase: F.contains("passage", phrase)
    )
    return (actual_phrase == F.col("own_phrase")) & has_all_phrases


def _coverage(context_radius: int) -> Column:
    """Return the IDF-weighted fraction of template words found near their expected positions."""

    def is_matched(posting: Column) -> Column:
        span = F.slice(
            "around",
            posting["shift"] + context_radius + 1 - POSITION_TOLERANCE,
            2 * POSITION_TOLERANCE + 1,
        )
        return F.array_contains(span, posting["word"])

    def sum_weights(postings: Column) -> Column:
        return F.aggregate(
            postings, F.lit(0.0), lambda acc, posting: acc + posting["weight"]
        )

    return sum_weights(F.filter("postings", is_matched)) / sum_weights(
        F.col("postings")
    )
