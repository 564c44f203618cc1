"""Toxicity scoring by the likelihood ratio of a toxic and a non-toxic language model.

Both are bigram models with interpolated Kneser-Ney smoothing. All counts are continuation counts:
a bigram counts once per distinct preceding word, and a word once per distinct bigram that it ends.
A passage duplicated a thousand times therefore has the same weight as one that occurs once.

An n-gram gets class-specific counts only if its document frequency differs significantly between
the classes. All other n-grams, including the rarest, back off to counts shared by both classes and
are equally likely under either model. Without this feature selection, sampling noise from hundreds
of harmless words would outweigh the few informative ones.

A heavily inflected insult can be common even though each of its forms is rare. Such forms,
including unseen ones, first back off to their stem: the class determines the probability of the
stem, and the shared counts determine the distribution over its forms.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    WorkerResource,
    Ragged,
    map_texts,
    lengths_to_offsets,
    release_memory,
    text_or_empty,
    slice_texts,
)
from halfstar.llm.stems import STEM_LENGTHS, choose_stems, find_stem_indices
from halfstar.llm.training import LabelledTexts, Logistic, join_all_labelled, sigmoid
from halfstar.llm.words import WHITE_SPACE, hash_vocabulary, split_words
from halfstar.operators.joins import repartition_by
from halfstar.storage.scratch import (
    materialize,
    cleanup_shuffle_files,
    scratch_scope,
    create_local_df,
    to_scratch,
)

THRESHOLD = 0.7

# Bigrams are hash-partitioned into one shard per this many bytes of text. The shards are counted in
# several passes, so that only a fraction of all occurrences is held in shuffle files at any time.
TEXT_BYTES_PER_SHARD = 4 << 20
COUNTING_PASSES = 4

DISCOUNT = 0.75
# Bigrams with a lower count are pruned, and all their probability mass goes to the unigram model.
MIN_PAIR_COUNT = 3

# The forms of a stem are bursty and correlated by language, which overstates their pooled evidence.
# A stem therefore also needs this lift in toxic texts, and a form found in this many toxic texts.
MIN_STEM_LIFT = 8
MIN_STEM_DOCS = 2

# Scores are calibrated as if this fraction of texts were non-toxic and in an unknown language.
UNKNOWN_SHARE = 0.05
CALIBRATION_PENALTY = 0.1

# A word's ID is 32 bits of its hash. Zero is reserved for the text boundary token.
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_WIDE_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# An occurrence record: a bigram, the preceding word and the label. The `news` bit flags mark
# whether it is the first occurrence of the bigram, or of its last word, in any text.
_USE = np.dtype([("pair", "<i8"), ("before", "<u4"), ("label", "u1"), ("news", "u1")])
_NEW_PAIR, _NEW_WORD = 1, 2
_PAIR_COUNTS = [
    f"{name}_{label}" for name in ("n", "docs", "word_docs") for label in (0, 1)
]
_PAIRS_PER_SLICE = 100_000


@dataclass(frozen=True)
class ToxicitySettings:
    """Corpus-dependent hyperparameters. The defaults were selected with `toxicity_tuning`.

    `min_evidence` is the log-likelihood ratio at which an n-gram gets class-specific counts.
    Each text is scored as if it had `prior_words` additional neutral words, so that a single
    ambiguous word cannot get a very short text flagged.
    """

    min_evidence: float = 8.0
    prior_words: int = 256

    def per_word(self, evidence: np.ndarray) -> np.ndarray:
        """Convert the output of `ClassModels.evidence` to a column of length-normalised ratios."""
        return evidence[:, :1] / (evidence[:, 1:] + self.prior_words)


class _TokenizedTexts(NamedTuple):
    """The vocabulary of a batch of texts, with the boundary token as its last entry.

    `uses` holds each text's vocabulary indices, followed by the index of the boundary token.
    """

    ids: np.ndarray
    spellings: pa.Array
    uses: Ragged

    @property
    def words(self) -> Ragged:
        return Ragged(self.ids[self.uses.values], self.uses.offsets)


@dataclass(frozen=True)
class ClassModels:
    """Per-class language models: row 0 of each table is non-toxic and row 1 is toxic.

    Columns are aligned with the matching index, plus a last column for out-of-vocabulary (OOV)
    entries. The probability of an OOV word with one of the `stems` is scaled by that stem's weight.

    Bigrams far outnumber words but have few distinct counts. They are therefore stored as a plain
    sorted array with dictionary-encoded counts: `pair_column` indexes the columns of `discounted`.
    """

    words: pd.Index
    word_probability: np.ndarray
    stems: pa.Array
    stem_weight: np.ndarray
    backoff_weight: np.ndarray
    context_total: np.ndarray
    pairs: np.ndarray
    pair_column: np.ndarray
    discounted: np.ndarray

    def probabilities(
        self, prev_words: np.ndarray, words: np.ndarray, stems: np.ndarray | int = -1
    ) -> np.ndarray:
        """Return the probability of each word given the previous word, under each model."""
        context = self.words.get_indexer(prev_words)
        columns = self.pair_column[
            _find_sorted_indices(self.pairs, _encode_bigrams(prev_words, words))
        ]
        bigram_probs = self.discounted.take(columns, axis=1) / self.context_total.take(
            context, axis=1
        )
        weight = self.backoff_weight.take(context, axis=1)
        word_indices = self.words.get_indexer(words)
        weight *= self.stem_weight.take(np.where(word_indices < 0, stems, -1), axis=1)
        return bigram_probs + weight * self.word_probability.take(word_indices, axis=1)

    @property
    def neutral_ratio(self) -> float:
        """The log-likelihood ratio of an uninformative word."""
        non_toxic, toxic = self.word_probability[:, -1]
        return np.log(toxic / non_toxic)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood ratio above the neutral baseline, and its length.

        In both values, a bigram's total weight stays below 2 however often it occurs in the text.
        A repeated line thus neither amplifies one ambiguous word nor dilutes the text's insults.
        """
        tokens = _tokenize(texts)
        words = tokens.words
        stems = find_stem_indices(tokens.spellings, self.stems)[tokens.uses.values]
        prev_words = np.roll(words.values, 1)
        non_toxic, toxic = self.probabilities(prev_words, words.values, stems)
        term_freqs = _count_within_rows(
            Ragged(_encode_bigrams(prev_words, words.values), words.offsets)
        )
        weights = (2 - 1 / term_freqs) / term_freqs
        totals = np.add.reduceat(
            weights * np.log(toxic / non_toxic), words.offsets[:-1]
        )
        lengths = np.add.reduceat(weights, words.offsets[:-1])
        return np.column_stack([totals - lengths * self.neutral_ratio, lengths])


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier. Null and empty texts score like texts of unknown words."""

    models: WorkerResource[ClassModels]
    settings: ToxicitySettings
    calibration: Logistic

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, based on the text alone."""

        def score_slice(texts: pa.Array) -> pa.Array:
            ratios = self.settings.per_word(self.models.get().evidence(texts))
            return pa.array(sigmoid(self.calibration.log_odds(ratios)))

        return map_texts(text, score_slice, "double")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving duplicates and all columns."""
        return docs.where(self.score("text") < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on all documents that have a `label` of 0 or 1 in `labels`.

    With no labels, every text scores 0.5. With a single class, every text is assigned to it.
    """
    with scratch_scope():
        labelled = join_all_labelled(docs, labels)
        smoothed = fit_smoothed_models(
            *gather_counts(labelled.rows), settings.min_evidence
        )
        release_memory()
        models = WorkerResource(docs.sparkSession, lambda fitted=smoothed: fitted)
        del smoothed
        calibration = _fit_calibration(models, settings, labelled)
    cleanup_shuffle_files(docs.sparkSession)
    return ToxicityModel(models, settings, calibration)


def _fit_calibration(
    models: WorkerResource[ClassModels],
    settings: ToxicitySettings,
    labelled: LabelledTexts,
) -> Logistic:
    """Fit a logistic calibration on the labelled ratios plus a synthetic unknown-language row."""

    def compute_ratios(texts: pa.Array) -> pa.Array:
        return pa.array(settings.per_word(models.get().evidence(texts))[:, 0])

    ratios_df = labelled.rows.select(
        map_texts("text", compute_ratios, "double").alias("x"), "label"
    )
    materialized = materialize(ratios_df, n_toxic=F.count_if(F.col("label") == 1))
    n_rows = materialized.n_rows
    n_toxic = materialized.stats["n_toxic"]
    non_toxic_weight = (1 - labelled.base_rate) * n_rows / max(n_rows - n_toxic, 1)
    toxic_weight = labelled.base_rate * n_rows / max(n_toxic, 1)
    train_df = materialized.frame.withColumn(
        "weight", F.get(F.lit([non_toxic_weight, toxic_weight]), "label")
    )
    if n_toxic < n_rows:
        unknown_rows = [
            (
                0.0,
                0,
                UNKNOWN_SHARE
                * (non_toxic_weight * (n_rows - n_toxic) + toxic_weight * n_toxic),
            )
        ]
        train_df = train_df.union(
            create_local_df(
                train_df.sparkSession, unknown_rows, train_df.schema.toDDL()
            )
        )
    return Logistic.fit_table(train_df, CALIBRATION_PENALTY)


@scratch_scope()
def gather_counts(labelled: DataFrame) -> tuple[pa.Table, pa.Table]:
    """Collect counts of all words and of frequent bigrams from rows of `text` and `label`."""
    bigrams_df = _count_bigrams(labelled)
    words_df = bigrams_df.groupBy(
        F.col("pair").bitwiseAND(_WORD_MASK).alias("word")
    ).agg(
        F.count("*").alias("shared"),
        *(F.count_if(F.col(f"n_{label}") > 0).alias(f"n_{label}") for label in (0, 1)),
        *(F.sum(f"word_docs_{label}").alias(f"docs_{label}") for label in (0, 1)),
    )
    total_count = F.col("n_0") + F.col("n_1")
    by_context = bigrams_df.groupBy(
        F.shiftrightunsigned("pair", _WORD_BITS).alias("word")
    )
    words_df = words_df.join(
        by_context.agg(F.sum(total_count).alias("n_after")), "word"
    )
    words_df = words_df.join(_word_prefixes(labelled), "word")
    frequent_df = bigrams_df.where(total_count >= MIN_PAIR_COUNT).drop(
        "word_docs_0", "word_docs_1"
    )
    word_counts = words_df.toArrow().sort_by("word")
    release_memory()
    return word_counts, frequent_df.orderBy("pair").toArrow()


def _word_prefixes(labelled: DataFrame) -> DataFrame:
    """Return each `word` with its `spelling` truncated to the maximum stem length."""

    def extract_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for ids, spellings, _ in (
                _tokenize(texts[chunk]) for chunk in slice_texts(texts)
            ):
                yield pa.record_batch({"word": ids, "spelling": spellings})

    vocabulary_df = labelled.select("text").mapInArrow(
        extract_vocabulary, "word long, spelling string"
    )
    prefix = F.substring("spelling", 1, STEM_LENGTHS[-1])
    return vocabulary_df.groupBy("word").agg(F.min(prefix).alias("spelling"))


def _count_bigrams(labelled: DataFrame) -> DataFrame:
    """Compute per-class statistics for each bigram.

    These are its continuation count, its document frequency, and the number of texts in which its
    last word first occurs as the end of this bigram.
    """
    n_bytes = labelled.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes / TEXT_BYTES_PER_SHARD)
    n_passes = min(COUNTING_PASSES, n_shards)
    texts_df = labelled.select("label", text_or_empty().alias("text"))
    schema = "pair long, " + ", ".join(f"{name} int" for name in _PAIR_COUNTS)

    def count_shards(shards: range) -> DataFrame:
        occurrences_df = texts_df.mapInArrow(
            partial(_partition_occurrences, shards), "shard long, uses binary"
        )
        by_shard = repartition_by(occurrences_df, "shard").groupBy("shard")
        return to_scratch(by_shard.applyInArrow(_count_shard, schema))

    pass_dfs = []
    for first_shard in range(n_passes):
        pass_dfs.append(count_shards(range(first_shard, n_shards, n_passes)))
        cleanup_shuffle_files(labelled.sparkSession)
    return reduce(DataFrame.union, pass_dfs)


def _partition_occurrences(
    shards: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, yield one row of packed occurrences per non-empty shard in `shards`."""
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            occurrences = _extract_occurrences(
                batch["text"][chunk], batch["label"][chunk].to_numpy(), shards
            )
            shard_ids = _shard_of(occurrences["pair"], shards)
            non_empty_shards, sizes = np.unique(shard_ids, return_counts=True)
            packed = occurrences[np.argsort(shard_ids, kind="stable")].view(np.uint8)
            payloads = Ragged(
                packed, lengths_to_offsets(sizes * _USE.itemsize)
            ).to_binary()
            yield pa.record_batch({"shard": non_empty_shards, "uses": payloads})


def _shard_of(pairs: np.ndarray, shards: range) -> np.ndarray:
    return (pd.util.hash_array(pairs) % shards.stop).astype(np.int64)


def _count_shard(shard: pa.Table) -> pa.Table:
    occurrences = _merge_occurrences(
        np.frombuffer(b"".join(shard["uses"].to_pylist()), _USE)
    )
    pairs, pair_indices = np.unique(occurrences["pair"], return_inverse=True)
    counts = [
        np.bincount(
            pair_indices[mask & (occurrences["label"] == label)], minlength=len(pairs)
        )
        for mask in (
            True,
            occurrences["news"] & _NEW_PAIR > 0,
            occurrences["news"] & _NEW_WORD > 0,
        )
        for label in (0, 1)
    ]
    return pa.table(
        [pairs, *(pa.array(n, pa.int32()) for n in counts)], ["pair", *_PAIR_COUNTS]
    )


def fit_smoothed_models(
    words: pa.Table, pairs: pa.Table, min_evidence: float
) -> ClassModels:
    """Fit both smoothed language models from the output of `gather_counts`."""
    word_index = pd.Index(words["word"].to_numpy())
    word_doc_freqs = _stack_class_columns(words, "docs")
    class_priors = (word_doc_freqs.sum(axis=1, keepdims=True) + 1) / (
        word_doc_freqs.sum() + 2
    )
    spellings = words["spelling"].combine_chunks()
    stems = _select_informative_stems(
        spellings, word_doc_freqs, class_priors, min_evidence
    )
    stem_indices = find_stem_indices(spellings, stems)
    is_informative_word = (
        _g_statistic(word_doc_freqs, class_priors) >= min_evidence
    ) | (stem_indices >= 0)
    word_probability, stem_weight = _word_probabilities(
        words, is_informative_word, stem_indices
    )
    release_memory()

    pair_keys = pairs["pair"].to_numpy()
    pair_column = np.zeros(len(pair_keys) + 1, np.uint32)
    distinct_counts = np.zeros((2, 1))
    totals = np.tile(words["n_after"].to_numpy().astype(np.float64), (2, 1))
    discounted_totals = np.zeros_like(totals)
    for start in range(0, len(pair_keys), _PAIRS_PER_SLICE):
        chunk = slice(start, min(start + _PAIRS_PER_SLICE, len(pair_keys)))
        context = word_index.get_indexer(pair_keys[chunk] >> _WORD_BITS & _WORD_MASK)
        is_informative_pair = (
            _g_statistic(_stack_class_columns(pairs[chunk], "docs"), class_priors)
            >= min_evidence
        )
        is_informative_pair |= is_informative_word[
            word_index.get_indexer(pair_keys[chunk] & _WORD_MASK)
        ]
        class_counts = _stack_class_columns(pairs[chunk], "n")
        shared_counts = class_counts.sum(axis=0)
        counts = np.where(
            is_informative_pair, class_counts / class_priors, shared_counts
        )
        totals += _sum_by(context, counts - shared_counts, len(word_index))
        discounted = np.maximum(counts - DISCOUNT, 0)
        for class_total, class_discounted in zip(
            discounted_totals, discounted, strict=True
        ):
            np.add.at(class_total, context, class_discounted)
        codes, uniques = pd.factorize(discounted[0] + 1j * discounted[1])
        pair_column[chunk] = distinct_counts.shape[1] + codes
        distinct_counts = np.hstack([distinct_counts, [uniques.real, uniques.imag]])

    # Mass not assigned to stored bigrams becomes backoff weight; an unseen context backs off fully.
    totals = np.maximum(totals, 1)
    return ClassModels(
        words=word_index,
        word_probability=word_probability,
        stems=stems,
        stem_weight=stem_weight,
        backoff_weight=_append_oov_column(1 - discounted_totals / totals, 1),
        context_total=_append_oov_column(totals, 1),
        pairs=pair_keys,
        pair_column=pair_column.astype(np.min_scalar_type(distinct_counts.shape[1])),
        discounted=distinct_counts,
    )


def _select_informative_stems(
    spellings: pa.Array,
    word_doc_freqs: np.ndarray,
    class_priors: np.ndarray,
    min_evidence: float,
) -> pa.Array:
    def score_groups(
        groups: np.ndarray, n_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_freqs = _sum_by(groups, word_doc_freqs, n_groups)
        non_toxic, toxic = doc_freqs / class_priors
        has_min_support = (
            np.bincount(groups[word_doc_freqs[1] >= MIN_STEM_DOCS], minlength=n_groups)
            > 0
        )
        can_pool = has_min_support & (toxic >= MIN_STEM_LIFT * non_toxic)
        return _g_statistic(doc_freqs, class_priors) - min_evidence, can_pool

    return choose_stems(spellings, score_groups)


def _word_probabilities(
    words: pa.Table, is_informative: np.ndarray, stem_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-class unigram probabilities and stem weights.

    Informative words use class-specific counts; the others split the remaining mass by the shared
    counts. The forms of a stem pool their probability and also split it by the shared counts. A
    stem's weight is the factor by which this scales the shared probability of its forms.
    """
    shared_probs = _interpolate(
        np.append(words["shared"].to_numpy(), 0), 2.0**-_WORD_BITS
    )
    class_probs = _interpolate(
        _append_oov_column(_stack_class_columns(words, "n"), 0), shared_probs
    )
    is_informative = np.append(is_informative, False)
    scale = (1 - class_probs[:, is_informative].sum(axis=1, keepdims=True)) / (
        1 - shared_probs[is_informative].sum()
    )
    probabilities = np.where(is_informative, class_probs, scale * shared_probs)

    forms = np.flatnonzero(stem_indices >= 0)
    stems = stem_indices[forms]
    weights = _sum_by(stems, class_probs[:, forms]) / np.bincount(
        stems, shared_probs[forms]
    )
    probabilities[:, forms] = weights[:, stems] * shared_probs[forms]
    return probabilities, _append_oov_column(weights / scale, 1)


def _interpolate(counts: np.ndarray, backoff_probs: np.ndarray | float) -> np.ndarray:
    """Apply absolute discounting and redistribute the freed mass according to `backoff_probs`."""
    discounted_probs = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return (
        discounted_probs
        + (1 - discounted_probs.sum(axis=-1, keepdims=True)) * backoff_probs
    )


def _g_statistic(doc_freqs: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Return the G-test log-likelihood ratio (G / 2) of document frequencies against the priors."""
    expected = class_priors * np.maximum(doc_freqs.sum(axis=0), 1)
    return (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(axis=0)


def _stack_class_columns(table: pa.Table, name: str) -> np.ndarray:
    return np.stack([table[f"{name}_{label}"].to_numpy() for label in (0, 1)]).astype(
        np.float64
    )


def _append_oov_column(table: np.ndarray, value: float) -> np.ndarray:
    return np.pad(table, ((0, 0), (0, 1)), constant_values=value)


def _sum_by(groups: np.ndarray, table: np.ndarray, n_groups: int = 0) -> np.ndarray:
    return np.stack([np.bincount(groups, row, n_groups) for row in table])


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    """Tokenize each text and append a boundary token, which is also the next text's first context."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_SEPARATORS, " ")
    vocabulary, tokens = split_words(normalized, _SEPARATORS)
    ids = np.maximum(hash_vocabulary(vocabulary) >> _WORD_BITS, 1).view(np.int64)
    return _TokenizedTexts(
        np.append(ids, 0),
        pa.concat_arrays([vocabulary.cast(pa.string()), pa.array([""])]),
        Ragged(
            np.insert(tokens.values, tokens.offsets[1:], len(ids)),
            lengths_to_offsets(tokens.lengths + 1),
        ),
    )


def _encode_bigrams(prev_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    return prev_words << _WORD_BITS | words


def _find_sorted_indices(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in a sorted array, or -1. Keys are sorted first for cache locality."""
    if len(sorted_values) == 0:
        return np.full(len(keys), -1)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    positions = np.searchsorted(sorted_values, unique_keys)
    return np.where(
        sorted_values.take(positions, mode="clip") == unique_keys, positions, -1
    )[inverse]


def _count_within_rows(rows: Ragged) -> np.ndarray:
    """Return the frequency of each value within its own row."""
    codes, uniques = pd.factorize(rows.values)
    codes, _ = pd.factorize(rows.row_numbers * len(uniques) + codes)
    return np.bincount(codes)[codes]


def _extract_occurrences(
    texts: pa.Array, labels: np.ndarray, shards: range
) -> np.ndarray:
    """Return deduplicated occurrence records for the bigrams that hash to the given shards."""
    words = _tokenize(texts).words
    prev_words = np.roll(words.values, 1)
    text_indices = words.row_numbers
    pairs = _encode_bigrams(prev_words, words.values)
    selected = np.flatnonzero(_shard_of(pairs, shards) % shards.step == shards.start)
    is_new_word = ~pd.Index(_encode_bigrams(text_indices, words.values)).duplicated()[
        selected
    ]
    is_new_pair = ~pd.Index(
        _encode_bigrams(text_indices[selected], pd.factorize(pairs[selected])[0])
    ).duplicated()
    occurrences = np.empty(len(selected), _USE)
    occurrences["pair"], occurrences["label"] = (
        pairs[selected],
        labels[text_indices[selected]],
    )
    occurrences["before"] = np.where(
        prev_words[selected] == 0, 0, prev_words[selected - 1]
    )
    occurrences["news"] = is_new_pair * _NEW_PAIR + is_new_word * _NEW_WORD
    return _merge_occurrences(occurrences)


def _merge_occurrences(uses: np.ndarray) -> np.ndarray:
    """Sort and deduplicate occurrences by (`pair`, `before`, `label`), OR-ing their `news` flags."""
    secondary_keys = uses["before"].astype(np.int64) << 1 | uses["label"]
    keys = (
        np.unique(uses["pair"], return_inverse=True)[1] << _WORD_BITS + 1
        | secondary_keys
    )
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    merged = uses[order[starts]]
    merged["news"] = np.bitwise_or.reduceat(uses["news"][order], starts)
    return merged
