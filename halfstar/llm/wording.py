"""Lexical text quality features from hashed words and character 4-grams.

Feature hashing keeps the tables at a fixed size regardless of the vocabulary. They hold each hash
bucket's document frequency in the good and in the bad labelled texts.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Ragged, isin_bytes, slice_texts
from halfstar.llm.words import hash_words

HASH_BITS = 18
N_FEATURES = 4

# A word or n-gram has familiarity 0.5 when it occurs in this fraction of the good texts, plus one.
FAMILIAR_MIN_DOC_FREQ = 0.002

# The first half of the hash buckets is for character n-grams and the second half for words.
_N_HASHES = 2 << HASH_BITS
_NGRAM_BYTES = 4
_PRIOR_PAIRS = 5
# An odd number near 2^32 divided by the golden ratio, as usual for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Lowercases A-Z and maps every non-letter ASCII byte to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalpha() else 32 for b in range(256)
).lower()
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))


@dataclass(frozen=True)
class NgramCounts:
    """Per-label text counts (`n_texts`) and document frequencies by hash bucket (`n_users`)."""

    n_texts: np.ndarray
    n_users: np.ndarray

    def scores(self, without_label: int | None = None) -> np.ndarray:
        """Return two rows: each bucket's familiarity in good texts and its good-to-bad log ratio.

        For leave-one-out scoring of a training text, pass its label as `without_label` to subtract
        the text's own contribution from the counts.
        """
        own_counts = np.array([[without_label == 0], [without_label == 1]])
        bad_freqs, good_freqs = np.maximum(self.n_users - own_counts, 0)
        good_prior = (self.n_texts[1] + 1) / (self.n_texts.sum() + 2)
        familiarity = good_freqs / (
            good_freqs + 1 + FAMILIAR_MIN_DOC_FREQ * self.n_texts[1]
        )
        log_ratio = np.log(
            (good_freqs / good_prior + 2) / (bad_freqs / (1 - good_prior) + 2)
        )
        return np.stack([familiarity, log_ratio]).astype(np.float32)


def count_ngrams(labelled: DataFrame) -> NgramCounts:
    """Compute document frequencies from `text` and `label`, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column holds the number of texts.
        counts = np.zeros((2, _N_HASHES + 1), np.int64)
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                labels = batch["label"][chunk].to_numpy()
                np.add.at(counts, (labels, _N_HASHES), 1)
                for hashes in _hash_ngrams_and_words(batch["text"][chunk]):
                    keys = np.sort(hashes.row_numbers * _N_HASHES + hashes.values)
                    rows, buckets = np.divmod(
                        keys[np.diff(keys, prepend=-1) > 0], _N_HASHES
                    )
                    np.add.at(counts, (labels[rows], buckets), 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = labelled.select("text", "label").mapInArrow(
        count_partition, "cell long, n long"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, _N_HASHES + 1), np.int32)
    counts.put(cells["cell"].to_numpy(), cells["n"].to_numpy())
    return NgramCounts(counts[:, -1], counts[:, :-1])


def ngram_features(texts: pa.Array, *scores: np.ndarray) -> np.ndarray:
    """Average both scores of each `NgramCounts.scores` table over each text's n-grams and words."""
    ngram_and_word_hashes = _hash_ngrams_and_words(texts)
    return np.column_stack(
        [
            Ragged(row.take(hashes.values), hashes.offsets).sums()
            / np.maximum(hashes.lengths, 1)
            for table in scores
            for hashes in ngram_and_word_hashes
            for row in table
        ]
    )


def spelling_order(text: np.ndarray) -> float:
    """Return the log ratio of observed letter-bigram repeats to those expected under independence.

    The score is well above 0 in any language and near 0 for gibberish, and needs no lookup table.
    """
    normalized = text.tobytes().translate(_NORMALIZATION_TABLE, delete=_UTF8_LEAD_BYTES)
    letters = np.frombuffer(normalized, np.uint8) % np.uint16(32)
    bigrams = np.bincount(letters[:-1] * 32 + letters[1:], minlength=32 * 32).reshape(
        32, 32
    )
    bigrams = bigrams[1:, 1:].astype(np.float64)
    bigram_matches, first_letter_matches, second_letter_matches, n_comparisons = (
        np.vdot(counts, counts - 1)
        for counts in (bigrams, bigrams.sum(1), bigrams.sum(0), bigrams.sum())
    )
    expected = first_letter_matches * second_letter_matches / max(n_comparisons, 1)
    return math.log((bigram_matches + _PRIOR_PAIRS) / (expected + _PRIOR_PAIRS))


def scramble_letters(texts: pa.Array) -> pa.Array:
    """Replace lowercase ASCII letters with pseudorandom ones, giving gibberish shaped like prose."""
    data = Ragged.of_bytes(texts)
    noise = (np.arange(len(data.values)) - data.offsets[1:][data.row_numbers]).astype(
        np.uint32
    )
    for _ in range(2):
        noise = (noise ^ noise >> 15) * _HASH_MULTIPLIER + data.values
    letters = (ord("a") + (noise >> 8) % 26).astype(np.uint8)
    is_lowercase = isin_bytes(data.values, string.ascii_lowercase.encode())
    scrambled = Ragged(np.where(is_lowercase, letters, data.values), data.offsets)
    return scrambled.to_binary().cast(pa.string())


def _hash_ngrams_and_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Hash each text's byte n-grams and words. Space padding stops n-grams from spanning texts."""
    padding = " " * _NGRAM_BYTES
    data, offsets = Ragged.of_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), padding, "")
    )
    normalized = (data.tobytes() + padding.encode()).translate(_NORMALIZATION_TABLE)
    ngram_buckets = (
        np.ndarray(len(data), "<u4", normalized, strides=1) * _HASH_MULTIPLIER
        >> 32 - HASH_BITS
    )
    ends = offsets[1:, None]
    ngram_buckets[ends - np.arange(1, _NGRAM_BYTES)] = ngram_buckets[
        ends - _NGRAM_BYTES
    ]

    word_hashes = hash_words(
        Ragged(np.frombuffer(normalized, np.uint8), offsets).to_binary()
    )
    word_buckets = (word_hashes.values >> 64 - HASH_BITS | 1 << HASH_BITS).astype(
        np.int64
    )
    return Ragged(ngram_buckets.astype(np.int64), offsets), Ragged(
        word_buckets, word_hashes.offsets
    )
