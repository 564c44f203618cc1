import numpy as np
import pyarrow as pa
import regex
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.batches import Ragged, slice_by_size
from halfstar.llm.chunks import SPLIT_PATTERN, find_chunk_offsets
from halfstar.llm.words import distinct_per_row, hash_shingles, hash_words

TEXTS = st.lists(st.text("abs1'. \n\té  ", max_size=20), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_do_not_cross_text_boundaries(texts):
    hashed = hash_words(pa.array(["cut off", *texts])[1:])
    expected = [
        list(map(xxhash.xxh3_64_intdigest, text.encode().split())) for text in texts
    ]
    assert [row.tolist() for row in hashed.rows()] == expected


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashing_preserves_shingle_overlap(texts, width):
    words = [text.encode().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1) if w}
        for w in words
    ]
    distinct_hashes = distinct_per_row(
        hash_shingles(hash_words(pa.array(texts)), width)
    )
    assert distinct_hashes.lengths.tolist() == list(map(len, shingle_sets))
    hash_sets = [set(row.tolist()) for row in distinct_hashes.rows()]
    assert [len(hash_sets[0] & hashes) for hashes in hash_sets] == [
        len(shingle_sets[0] & shingles) for shingles in shingle_sets
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_chunking_preserves_regex_matches(texts):
    data = Ragged.of_bytes(pa.array(texts))
    chunks = [
        chunk.tobytes().decode()
        for chunk in Ragged(data.values, find_chunk_offsets(data)).rows()
    ]

    def find_matches(parts):
        return [match for part in parts for match in regex.findall(SPLIT_PATTERN, part)]

    assert find_matches(chunks) == find_matches(texts)


def test_oversized_row_gets_its_own_slice():
    slices = list(slice_by_size(np.array([2, 3, 0, 9, 1, 1]), 5))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6)]
