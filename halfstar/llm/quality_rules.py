"""Quality filters: keep documents that are long enough, not too repetitive and mostly content.

A conditional random field (CRF) labels all lines of a text jointly as content or boilerplate. A
short line inside an article therefore counts as content, while the same line in a menu does not.

Training is weakly supervised and needs no line-level labels. HTML markup shows what menus, ads and
footers look like and where they appear, and document-level labels supply examples of prose and junk.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Ragged, map_texts, lengths_to_offsets
from halfstar.llm.crf import ChainCrf
from halfstar.llm.lines import N_FEATURES, Lines
from halfstar.llm.training import sample_labelled

BOILERPLATE, CONTENT, UNLABELLED = 0, 1, -1

# Size limits for each of the three training samples: good documents, bad documents and pages.
MAX_EXAMPLE_ROWS = 1_000
MAX_EXAMPLE_BYTES = 3 << 20

# Patterns for boilerplate elements (matched by tag name or class) and non-rendered elements.
_BOILERPLATE_TAG_PATTERN = (
    r"(?is)<(?=(?:nav|header|footer|aside)\b"
    r"|(?:div|section|ul)\s[^<>]*\bclass=[\"']?(?:ads?|menu|banner|sidebar)\b)"
    r"(\w+).*?(?:</\1\s*>|\z)"
)
_HIDDEN_HTML_PATTERN = (
    r"(?is)<(script|style|title)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|\x00"
)
_LINE_BREAK_PATTERN = r"(?i)</(p|div|li|tr|h\d)>|<br\s*/?>"
_NON_BLANK_LINE_PATTERN = r"[^\x20\x09-\x0D][^\n]*"

_UNTRAINED_CRF = ChainCrf(np.zeros(N_FEATURES), np.zeros((2, 2)))

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_COUNT_COLUMNS = ("n_lines", "n_boilerplate_lines")
_METRICS_SCHEMA = ", ".join(
    f"{name} long" for name in (*_COUNT_COLUMNS, *_LINE_COUNT_COLUMNS, "content_chars")
)


@dataclass(frozen=True)
class RetentionRule:
    """Thresholds for keeping a text: word count, words in repeated n-grams, and content share."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


@dataclass(frozen=True)
class LineLabeller:
    """Labels non-blank lines as content or boilerplate. Null or blank text has no lines or content."""

    crf: ChainCrf

    def is_content(self, text: Column | str) -> Column:
        """Return a boolean array indicating whether each line is content."""

        def label_batch(texts: pa.Array) -> pa.Array:
            lines, content_mask = self._label(texts)
            return Ragged(content_mask, lines.offsets).to_lists()

        return map_texts(text, label_batch, "array<boolean>")

    def content(self, text: Column | str) -> Column:
        """Return the content lines, joined by LF."""

        def strip_boilerplate(texts: pa.Array) -> pa.Array:
            lines, content_mask = self._label(texts)
            offsets = lengths_to_offsets(lines.per_text(content_mask)).astype(np.int32)
            content_lines = pa.ListArray.from_arrays(
                offsets, lines.texts.filter(content_mask)
            )
            return pc.binary_join(content_lines, "\n")

        return map_texts(text, strip_boilerplate, "string")

    def report(
        self, docs: DataFrame, rule: RetentionRule = RetentionRule()
    ) -> DataFrame:
        """Return quality metrics and a `kept` flag per row, including duplicates and null IDs.

        `word_chars` counts code points in words, and `n_symbols` counts those among `#*$%&|<>`.
        `n_dup_lines` counts duplicates of earlier lines, and `n_repeat_words` counts words in any
        repeated word trigram. `base_failed` is true if the text is too short or too repetitive.
        Otherwise the row is kept if its `content_share`, by characters, meets the rule's minimum.
        """
        evaluated = self._judge(docs, F.col("doc_id"), rule)
        result_columns = "base_failed", "kept", "content_share"
        return evaluated.select(
            "doc_id", *_COUNT_COLUMNS, *result_columns, *_LINE_COUNT_COLUMNS
        )

    def keep(self, docs: DataFrame, rule: RetentionRule = RetentionRule()) -> DataFrame:
        """Return the rows that pass `rule` unchanged, preserving duplicates and all columns."""
        return (
            self._judge(docs, F.struct("*").alias("row"), rule)
            .where("kept")
            .select("row.*")
        )

    def _judge(
        self, docs: DataFrame, passthrough: Column, rule: RetentionRule
    ) -> DataFrame:
        metrics = docs.select(
            passthrough,
            map_texts("text", self._measure, _METRICS_SCHEMA).alias("found"),
        )
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > rule.max_repeat_percent * n_words
        )
        base_failed = (n_words < rule.min_words) | is_repetitive
        content_share = F.zeroifnull(F.try_divide("content_chars", "word_chars"))
        is_kept = ~base_failed & (content_share >= rule.min_content_share)
        result_columns = {
            "base_failed": base_failed,
            "content_share": content_share,
            "kept": is_kept,
        }
        return metrics.select("*", "found.*").withColumns(result_columns)

    def _label(self, texts: pa.Array) -> tuple[Lines, np.ndarray]:
        lines = Lines.of(texts)
        return lines, self.crf.decode(lines.features(), lines.offsets)

    def _measure(self, texts: pa.Array) -> pa.Array:
        lines, content_mask = self._label(texts)
        line_metrics = {
            "n_words": lines.n_words,
            "word_chars": lines.n_chars,
            "n_symbols": lines.n_symbols,
            "n_dup_lines": lines.is_duplicate,
            "n_repeat_words": lines.n_repeat_words,
            "n_lines": np.ones_like(content_mask),
            "n_boilerplate_lines": ~content_mask,
            "content_chars": lines.n_chars * content_mask,
        }
        return pa.StructArray.from_arrays(
            list(map(lines.per_text, line_metrics.values())), line_metrics
        )


def fit_line_labeller(*examples: DataFrame) -> LineLabeller:
    """Fit on bounded samples, such as those from `examples_from_documents` or `examples_from_pages`.

    Each row has an array of `passages` in reading order, and a passage's `label` applies to every
    line of its `text`. An initial model, fitted on the fully labelled texts, pseudo-labels the
    unlabelled lines. Unless both classes are present, the model labels every line as content.
    """

    def expand_line_labels(passage: Column) -> Column:
        n_lines = F.regexp_count(passage["text"], F.lit(_NON_BLANK_LINE_PATTERN))
        return F.array_repeat(passage["label"], n_lines)

    def extract_line_features(texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        features = lines.features().astype(np.float32)
        return Ragged(features.ravel(), lines.offsets * N_FEATURES).to_lists()

    if not examples:
        return LineLabeller(_UNTRAINED_CRF)
    training_data = reduce(DataFrame.union, examples).select(
        F.xxhash64("passages").alias("draw"),
        F.flatten(F.transform("passages", expand_line_labels)).alias("labels"),
        map_texts(
            F.array_join("passages.text", "\n"), extract_line_features, "array<float>"
        ).alias("x"),
    )
    training_data = training_data.toArrow().sort_by("draw")
    labels, features = (
        Ragged.of_lists(training_data[name].combine_chunks())
        for name in ("labels", "x")
    )
    features, is_unlabelled = (
        features.values.reshape(-1, N_FEATURES),
        labels.values == UNLABELLED,
    )

    n_unlabelled = Ragged(is_unlabelled, labels.offsets).sums()
    fully_labelled = np.flatnonzero(n_unlabelled == 0)
    initial_crf = _fit_crf(
        Ragged(features, labels.offsets).take(fully_labelled).values,
        labels.take(fully_labelled),
    )
    filled_labels = labels.values.copy()
    filled_labels[is_unlabelled] = initial_crf.decode(
        features[is_unlabelled], lengths_to_offsets(n_unlabelled)
    )
    return LineLabeller(_fit_crf(features, Ragged(filled_labels, labels.offsets)))


def examples_from_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_EXAMPLE_ROWS,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> DataFrame:
    """Take a bounded sample per `label`: good documents (1) are content, bad ones (0) boilerplate."""
    sample = sample_labelled(docs, labels, max_rows, max_bytes)
    return sample.rows.select(F.array(F.struct("text", "label")).alias("passages"))


def examples_from_pages(
    pages: DataFrame,
    max_rows: int = MAX_EXAMPLE_ROWS,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> DataFrame:
    """Take a bounded sample of (`page_id`, `html`) rows and label boilerplate from their markup.

    The rest of each page stays unlabelled, since markup cannot distinguish an article from junk.
    """

    def build_passage(markup: Column, index: Column) -> Column:
        lines = F.regexp_replace(markup, _LINE_BREAK_PATTERN, "\n")
        plain = F.regexp_replace(
            F.replace(lines, F.lit("&copy;"), F.lit("©")), "<[^<>]*>", ""
        )
        label = F.when(index % 2 == 1, BOILERPLATE).otherwise(UNLABELLED)
        text = F.regexp_replace(plain, r"&#?\w+;", " ")
        return F.struct(text.alias("text"), label.alias("label"))

    docs = pages.select(F.col("page_id").alias("doc_id"), F.col("html").alias("text"))
    sample = sample_labelled(
        docs, docs.withColumn("label", F.lit(CONTENT)), max_rows, max_bytes
    )
    delimited = F.regexp_replace(
        F.regexp_replace("text", _HIDDEN_HTML_PATTERN, ""),
        _BOILERPLATE_TAG_PATTERN,
        "\0$0\0",
    )
    return sample.rows.select(
        F.transform(F.split(delimited, r"\x00"), build_passage).alias("passages")
    )


def _fit_crf(features: np.ndarray, labels: Ragged) -> ChainCrf:
    """Fit a CRF, splitting uniformly labelled texts into single-line sequences.

    Those texts were labelled at document level, so they carry no information about transitions.
    """
    if BOILERPLATE not in labels.values or CONTENT not in labels.values:
        return _UNTRAINED_CRF
    is_uniform = (labels.sums() == 0) | (labels.sums() == labels.lengths)
    offsets = np.union1d(labels.offsets, np.flatnonzero(is_uniform[labels.row_numbers]))
    return ChainCrf.fit(features.astype(np.float64), Ragged(labels.values, offsets))
