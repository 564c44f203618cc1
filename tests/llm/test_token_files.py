"""Some blocks in these tests are deliberately corrupted."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from halfstar.llm import rans
from halfstar.llm.chunks import resolve_tokenizer_path
from halfstar.llm.queries import EOS_TOKEN_ID, STREAM_TOKENIZER, token_stream
from halfstar.llm.token_files import TokenFiles, write_token_files
from tests.helpers import SimulatedStop, collect_sorted_rows, inject_write_failure
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    read_texts,
)


def reference_token_ids(texts, name=STREAM_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def write(docs, output, name=STREAM_TOKENIZER):
    return write_token_files(docs, output, resolve_tokenizer_path(name), EOS_TOKEN_ID)


@pytest.fixture(scope="module")
def skewed_ids():
    return np.minimum(np.random.default_rng(0).zipf(1.2, 200_000), 70_000)


@pytest.fixture(scope="module")
def coder(skewed_ids):
    return rans.RansCoder(rans.scale_counts(np.bincount(skewed_ids)))


def test_blocks_of_any_length_round_trip(coder, skewed_ids):
    interval = rans.CHECKPOINT_IDS
    parts = np.split(
        skewed_ids, np.cumsum([1, 31, 32, 33, interval - 1, interval, interval + 1])
    )
    segments = [
        segment for block in coder.encode(parts) for segment in block.segments()
    ]
    np.testing.assert_array_equal(coder.decode(segments), skewed_ids)


def test_segment_decodes_without_preceding_segments(coder, skewed_ids):
    (block,) = coder.encode([skewed_ids])
    expected = skewed_ids[3 * rans.CHECKPOINT_IDS : 4 * rans.CHECKPOINT_IDS]
    np.testing.assert_array_equal(coder.decode([block.segments()[3]]), expected)


def test_block_size_is_close_to_entropy_bound(coder, skewed_ids):
    (block,) = coder.encode([skewed_ids])
    counts = np.unique(skewed_ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / counts.sum())).sum() / 8
    assert len(block.stream) + len(block.checkpoints) < 1.03 * entropy_bytes


def test_single_symbol_alphabet_encodes_to_empty_stream():
    coder = rans.RansCoder(rans.scale_counts(np.array([0, 0, 5])))
    (block,) = coder.encode([np.full(1000, 2)])
    assert block.stream == b""
    assert coder.decode(block.segments()).tolist() == [2] * 1000


@pytest.mark.parametrize("field", ["stream", "checkpoints"])
def test_detects_corrupt_blocks(coder, skewed_ids, field):
    (block,) = coder.encode([skewed_ids[:40_000]])
    original = getattr(block, field)
    for corrupted in (
        original[:99] + bytes([original[99] ^ 1]) + original[100:],
        original[:-400],
    ):
        with pytest.raises(rans.CorruptBlockError):
            coder.decode(block._replace(**{field: corrupted}).segments())


@pytest.mark.usefixtures("as_if_large")
def test_shards_form_single_stream_ordered_by_doc_id(spark, output):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(seed, 40 * seed)) for seed in range(100)),
    ]
    files = write(make_documents_df(spark, texts).repartition(5), output)
    expected = reference_token_ids(texts)
    offsets = accumulate(map(len, expected), initial=0)
    assert collect_sorted_rows(files.documents()) == [
        (doc_id, next(offsets), len(ids), ids) for doc_id, ids in enumerate(expected)
    ]
    assert files.blocks.select("shard").distinct().count() > 1

    stream = [token for ids in expected for token in ids]
    assert files.n_tokens == len(stream)
    for start, stop in (
        (0, 1),
        (30_000, 150_001),
        (9, 9),
        (len(stream) - 5, len(stream) + 5),
    ):
        slices = collect_sorted_rows(files.between(start, stop))
        assert [token for _, ids in slices for token in ids] == stream[start:stop]


def test_writes_all_edge_case_rows_with_null_ids_first(odd_docs, output):
    rows = write(odd_docs, output).documents().orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, 1, 2, 2, 3, 4, 5, 6, 6]
    assert sorted(row.ids for row in rows) == sorted(
        reference_token_ids(row[1] for row in EDGE_CASE_ROWS)
    )
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]


def test_empty_stream_stays_current_after_failed_write(
    spark, no_docs, output, monkeypatch
):
    write(no_docs, output)
    inject_write_failure(monkeypatch, "/blocks")
    with pytest.raises(SimulatedStop):
        write(make_documents_df(spark, ["some words"]), output)
    assert TokenFiles(output).n_tokens == TokenFiles(output).documents().count() == 0


def test_supports_tokenizer_with_custom_pre_tokenizer(spark, output):
    texts = ["Hello,  World's END", ""]
    name = "word_bpe_49k.json"
    files = write(make_documents_df(spark, texts), output, name)
    assert collect_sorted_rows(files.documents(), "doc_id", "ids") == list(
        enumerate(reference_token_ids(texts, name))
    )


def test_token_stream_checksums_match_reference_tokenizer(spark, small_dir):
    texts = read_texts(small_dir)
    encoded = reference_token_ids(texts.values())
    offsets = accumulate(map(len, encoded), initial=0)
    assert collect_sorted_rows(token_stream(spark, small_dir)) == [
        (doc_id, next(offsets), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids in zip(texts, encoded, strict=True)
    ]
