"""Prefix stemming that pools word forms when they are more informative together than separately.

No language-specific rules are used. The stems form a cut through the prefix trie, chosen from the
longest prefixes to the shortest to maximize the groups' total evidence minus a per-group penalty.
As a result, forms stay separate when they are all frequent, and only rare forms are pooled.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Candidate stem lengths, in characters.
STEM_LENGTHS = range(3, 11)


def choose_stems(
    words: pa.Array,
    score_groups: Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]],
) -> pa.Array:
    """Choose stems for an array of distinct words, such that no stem is a prefix of another.

    `score_groups` takes each word's group id and the number of groups. It returns each group's
    score (evidence minus penalty) and whether the group is eligible to become a stem.
    """
    n_words = len(words)
    word_scores = np.maximum(score_groups(np.arange(n_words), n_words)[0], 0)
    stem_lengths = np.zeros(n_words, np.int8)
    for length in reversed(STEM_LENGTHS):
        group_ids = (
            _extract_prefixes(words, length).dictionary_encode().indices.to_numpy()
        )
        n_forms = np.bincount(group_ids)
        group_scores, is_eligible = score_groups(group_ids, len(n_forms))
        should_pool = (
            is_eligible
            & (n_forms > 1)
            & (group_scores > np.bincount(group_ids, word_scores) + 1e-6)
        )
        pooled_idx = np.flatnonzero(should_pool[group_ids])
        word_scores[pooled_idx], stem_lengths[pooled_idx] = (group_scores / n_forms)[
            group_ids[pooled_idx]
        ], length
    stems = (
        _extract_prefixes(words.filter(stem_lengths == n), n).unique()
        for n in STEM_LENGTHS
    )
    return pa.chunked_array(list(stems), pa.string()).combine_chunks().sort()


def find_stem_indices(words: pa.Array, stems: pa.Array) -> np.ndarray:
    """Return the index of the stem that each word starts with, or -1 if there is none."""
    indices = np.full(len(words), -1)
    for length in pc.utf8_length(stems).unique().to_pylist():
        matches = pc.index_in(_extract_prefixes(words, length), stems)
        indices = np.maximum(indices, matches.fill_null(-1).to_numpy())
    return indices


def _extract_prefixes(words: pa.Array, length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, length)
