import numpy as np
import pyarrow as pa

from halfstar.llm.stems import choose_stems, find_stem_indices


def compute_stems(evidence, penalty=5):
    """Choose stems by summing word evidence per group, so harmless words lower a group's score."""

    def score_groups(group_ids, n_groups):
        group_evidence = np.bincount(group_ids, list(evidence.values()), n_groups)
        return group_evidence - penalty, np.ones(n_groups, np.bool_)

    return choose_stems(pa.array(list(evidence), pa.string()), score_groups).to_pylist()


def test_groups_low_evidence_word_forms_by_longest_common_stem():
    assert compute_stems({"walked": 2, "walking": 2, "walks": 2, "other": 2}) == [
        "walk"
    ]


def test_stems_exclude_words_with_negative_evidence():
    assert compute_stems(
        {"grumble": 4, "grumbly": 4, "grunts": 4, "grunted": 4, "gruel": -20}
    ) == [
        "grumbl",
        "grunt",
    ]


def test_common_prefix_replaces_longer_stems():
    assert compute_stems({"grumble": 4, "grumbly": 4, "grunts": 4, "grunted": 4}) == [
        "gru"
    ]


def test_no_stems_for_single_word_short_words_or_empty_input():
    assert (
        compute_stems({"alone": 100, "ab": 9, "ac": 9, "": 0})
        == compute_stems({})
        == []
    )


def test_matches_words_to_stems_by_prefix():
    words = pa.array(["дурак", "дур", "ду", "walking", "sidewalk", ""])
    assert find_stem_indices(words, pa.array(["walk", "дур"])).tolist() == [
        1,
        1,
        -1,
        0,
        -1,
        -1,
    ]
    assert find_stem_indices(words, pa.array([], pa.string())).tolist() == [-1] * 6
