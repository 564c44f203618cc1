"""Tokenize batches of texts into words and shingles, as exact integer codes or 64-bit hashes."""

import numpy as np
import pyarrow as pa
import xxhash

from halfstar.llm.batches import (
    Ragged,
    concatenated_ranges,
    isin_bytes,
    lengths_to_offsets,
)

WHITE_SPACE = b" \t\n\v\f\r"

# The odd number nearest to 2^64 divided by the golden ratio, as usual for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_spans(
    texts: Ragged, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, Ragged]:
    """Split on separators and return each word's start offset in the text buffer, and its bytes."""
    data, offsets = texts
    is_word_byte = ~isin_bytes(data, separators)
    is_continuation = np.zeros(len(data) + 1, np.bool_)
    is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    stops = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return starts, Ragged(data[is_word_byte], lengths_to_offsets(stops - starts))


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, Ragged]:
    """Split on separators and return the vocabulary and each text's sequence of indices into it."""
    data = Ragged.of_bytes(texts)
    starts, word_bytes = word_spans(data, separators)
    encoded = word_bytes.to_binary().dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), np.searchsorted(starts, data.offsets)
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes, numbered from 0 in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code. The codes must come from `factorize`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    words = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Ragged:
    """Split on separators and return each text's word hashes in order."""
    vocabulary, tokens = split_words(texts, separators)
    return Ragged(hash_vocabulary(vocabulary)[tokens.values], tokens.offsets)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's `width`-word shingles. A shorter, non-empty text yields a single shingle."""
    n_words = words.lengths
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)

    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes ^= padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32

    n_shingles = np.maximum(n_words + padding - width + 1, 0)
    valid_starts = concatenated_ranges(
        lengths_to_offsets(n_words + padding)[:-1], n_shingles
    )
    return Ragged(hashes[valid_starts], lengths_to_offsets(n_shingles))


def distinct_per_row(hashes: Ragged) -> Ragged:
    """Sort and deduplicate the values in each row as signed 64-bit integers."""
    values = hashes.values.astype(np.int64)
    for row in Ragged(values, hashes.offsets).rows():
        row.sort()
    is_first = np.ones(len(values) + 1, np.bool_)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[hashes.offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Ragged(
        values[unique_indices], np.searchsorted(unique_indices, hashes.offsets)
    )
