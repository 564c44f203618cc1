import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from halfstar.llm import chunks
from halfstar.llm.bpe import BytePairCodec, PrefixTable, read_ranks
from halfstar.llm.chunks import SPLIT_PATTERN, ChunkEncoder, resolve_tokenizer_path
from halfstar.llm.queries import BPE_RANKS, bpe_round_trip
from halfstar.storage.scratch import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_texts,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(BPE_RANKS))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_tokenizer_path(BPE_RANKS))


@pytest.fixture(scope="module")
def table(ranks):
    return PrefixTable(ranks)


def random_text(rng, length):
    parts = [
        "the",
        "ing",
        "'s",
        "'",
        "re",
        " ",
        " ",
        "\n",
        "12",
        ".",
        "é",
        "漢",
        " ",
        "🙂",
    ]
    return "".join(rng.choices(parts, k=length))


@settings(deadline=None, database=None)
@given(st.text("aeinrstäж語", min_size=1, max_size=40))
def test_prefix_table_encodes_every_prefix(table, expected_ids, word):
    table.change_to(b"")
    for length, letter in enumerate(word, start=1):
        table.append(letter.encode())
        assert table.ids() == expected_ids(word[:length])


def test_change_to_preserves_common_prefix_entries(table, expected_ids):
    table.change_to(b"internationalisation")
    prefix_tokens = table.last_tokens[:14]
    table.change_to(b"internationally")
    assert table.last_tokens[:14] == prefix_tokens
    assert table.ids() == expected_ids("internationally")


def test_encode_matches_tiktoken_and_round_trips(spark, codec, expected_ids):
    rng = random.Random(1)
    code_points = [cp for cp in range(1, 0x34000, 7) if not 0xD800 <= cp < 0xE000]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 30) for _ in range(300)),
        "".join(f"a{chr(cp)}'s " for cp in code_points),
    ]
    encoded_df = make_documents_df(spark, texts).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    rows = collect_sorted_rows(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert rows == [
        (i, expected_ids(text), text.encode()) for i, text in enumerate(texts)
    ]


def test_edit_and_append_match_full_reencoding(spark, codec, expected_ids):
    rng, rows, expected = random.Random(2), [], []
    for row_id in range(1500):
        text = random_text(rng, rng.randrange(15))
        new_text = random_text(rng, rng.randrange(3))
        start = rng.randrange(len(text) + 3)
        n_removed = rng.randrange(4)
        rows.append((row_id, expected_ids(text), start, n_removed, new_text))
        edited = text[:start] + new_text + text[start + n_removed :]
        expected.append((row_id, expected_ids(edited), expected_ids(text + new_text)))
    rows.append((1500, None, None, None, None))
    edits_df = create_local_df(
        spark, rows, "number long, ids array<int>, start int, n int, new string"
    )
    edited = codec.edit("ids", F.col("start"), F.col("n"), "new")
    actual = collect_sorted_rows(
        edits_df.select("number", edited, codec.append("ids", "new"))
    )
    assert actual == [*expected, (1500, [], [])]


def test_round_trip_handles_edge_cases_and_empty_input(
    codec, expected_ids, odd_docs, no_docs
):
    def collect_round_trip(df):
        return collect_sorted_rows(
            df.select(codec.round_trip("text").alias("both")).select("both.*")
        )

    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS]
    assert collect_round_trip(odd_docs) == sorted(
        (expected_ids(text), text.encode()) for text in texts
    )
    assert collect_round_trip(no_docs) == []


def test_decode_rejects_unknown_token_id(spark, codec):
    with pytest.raises(PythonException):
        spark.range(1).select(codec.decode(F.array(F.lit(999_999)))).collect()


def test_full_chunk_cache_does_not_change_results(monkeypatch):
    monkeypatch.setattr(chunks, "MEMORY_BYTES", 0)
    encode = ChunkEncoder(lambda parts: [list(part.encode()) for part in parts])
    for text in ("to be or not", "not to be"):
        assert encode(pa.array([text])).values.tolist() == list(text.encode())


def test_round_trip_query_digests_match_tiktoken(spark, small_dir, expected_ids):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text in read_texts(small_dir).items()
        for ids in [expected_ids(text)]
    ]
    assert collect_sorted_rows(bpe_round_trip(spark, small_dir)) == expected
