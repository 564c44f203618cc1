"""Storage for a corpus as a single token id stream, compressed in blocks that decode in parallel.

A published version contains `format.json`, with the frequency table shared by all blocks, and the
Parquet partitions `blocks/shard=N`, numbered in stream order. Each row is one block of complete
documents: its `start` offset in the stream, their `doc_ids` and `lengths`, and the fields of
`rans.Block`. Parquet is only the container format, which lets Spark split the files, skip blocks by
offset and commit each task's output exactly once.
"""

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from halfstar.functions.vectors import to_matrix
from halfstar.llm import rans
from halfstar.llm.batches import (
    WorkerResource,
    Ragged,
    lengths_to_offsets,
    slice_by_size,
    text_or_empty,
    slice_texts,
)
from halfstar.llm.chunks import ChunkEncoder
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import (
    create_literal_df,
    cleanup_shuffle_files,
    scratch_scope,
    to_scratch,
)
from halfstar.storage.versions import Versions

# Maximum token ids per block. A longer document gets a block of its own.
BLOCK_IDS = 1 << 16
# Number of token ids the coder processes per batch.
BATCH_IDS = 1 << 22
_COUNTING_TASKS = 8
# The tokenizer's own tables are compact, leaving memory for larger slices and more cached chunks.
_SLICE_BYTES = 2 << 20
_MEMORY_BYTES = 56 << 20

_LAYOUT = {
    "precision_bits": rans.PRECISION_BITS,
    "lanes": rans.LANES,
    "checkpoint_ids": rans.CHECKPOINT_IDS,
}
_HEADER_FIELDS = {
    "shard": pa.int32(),
    "start": pa.int64(),
    "doc_ids": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int64()),
    "n_ids": pa.int64(),
}
# Each shard's uncompressed blocks are followed by a summary row with its length and per-id `counts`.
_RAW_BLOCK_SCHEMA = pa.schema(
    {**_HEADER_FIELDS, "ids": pa.binary(), "counts": pa.list_(pa.int64())}
)
_ENCODED_BLOCK_SCHEMA = pa.schema(
    {**_HEADER_FIELDS, "checkpoints": pa.binary(), "stream": pa.binary()}
)

# Latin or Cyrillic letters with an optional leading space: always a single pre-tokenizer match.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")

# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100 up.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame, output: Folder, tokenizer_path: str, end_id: int
) -> "TokenFiles":
    """Tokenize each full text with a `tokenizers` file, append `end_id` and publish the stream.

    Documents are sorted by ascending `doc_id`, with nulls first and ties broken by a hash of the
    text. Duplicate rows are all written. A null or empty text produces only the end id, and special
    token strings are treated as ordinary text. An empty table produces an empty stream.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    n_symbols = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    encoder = WorkerResource(spark, partial(_make_library_encoder, definition))

    with scratch_scope(), Versions(output).publish() as version:
        pack = partial(_pack_blocks, encoder, end_id, n_symbols)
        raw_blocks = to_scratch(
            _partition_into_shards(docs).mapInArrow(
                pack, from_arrow_schema(_RAW_BLOCK_SCHEMA)
            )
        )
        shard_totals = raw_blocks.where(F.isnotnull("counts"))
        counts = _count_token_ids(shard_totals, n_symbols)
        cleanup_shuffle_files(spark)

        frequencies = rans.scale_counts(counts).tolist()
        blocks = (
            raw_blocks.where(F.isnotnull("ids"))
            .join(F.broadcast(_compute_shard_offsets(shard_totals)), "shard")
            .withColumn("start", F.col("shard_start") + F.col("start"))
            .select(*_HEADER_FIELDS, "ids")
            .mapInArrow(
                partial(_encode_blocks, frequencies),
                from_arrow_schema(_ENCODED_BLOCK_SCHEMA),
            )
        )
        (version / "blocks").write(
            blocks.sortWithinPartitions("shard", "start"), ["shard"]
        )
        metadata = {
            "end_id": end_id,
            "n_tokens": int(counts.sum()),
            "frequencies": frequencies,
        }
        version.write_json("format.json", {"layout": _LAYOUT, **metadata})
    return TokenFiles(output)


class TokenFiles:
    """Reader for the latest token stream published in a folder. Corrupt blocks raise on read."""

    def __init__(self, output: Folder):
        version = Versions(output).current()
        header = version.read_json("format.json")
        if header["layout"] != _LAYOUT:
            raise ValueError(
                f"{version.path} has the unknown layout {header['layout']}"
            )
        self.n_tokens = header["n_tokens"]
        self.blocks = (version / "blocks").read(
            from_arrow_schema(_ENCODED_BLOCK_SCHEMA)
        )
        self._frequencies = header["frequencies"]

    def documents(self, packed: bool = False) -> DataFrame:
        """Return one row per document with `doc_id`, stream offset `start`, `n_tokens` and `ids`.

        `ids` is an array or, if `packed`, a binary of little-endian unsigned 32-bit integers.
        """
        ids_type = "binary" if packed else "array<int>"
        decode = partial(_decode_documents, self._frequencies, packed)
        return self.blocks.mapInArrow(
            decode, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Read `[start, stop)` as rows of `start` and `ids`, decoding only overlapping segments."""
        overlaps_range = (F.col("start") < stop) & (
            F.col("start") + F.col("n_ids") > start
        )
        decode = partial(_decode_range, self._frequencies, start, stop)
        return self.blocks.where(overlaps_range).mapInArrow(
            decode, "start long, ids array<int>"
        )


def _partition_into_shards(docs: DataFrame) -> DataFrame:
    """Range-partition by `doc_id`. The extra sort keys let large runs of duplicates be split."""
    sort_keys = ["doc_id", "text_hash", "origin"]
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
        "text",
    )
    partitioned = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shard = F.spark_partition_id().alias("shard")
    return partitioned.select(shard, "doc_id", text_or_empty().alias("text"))


def _count_token_ids(shard_totals: DataFrame, n_symbols: int) -> np.ndarray:
    """Sum the per-shard count vectors, pre-aggregating in a fixed number of partitions."""

    def sum_counts(batches: Batches) -> Batches:
        total = np.zeros(n_symbols, np.int64)
        for batch in batches:
            total += to_matrix(batch["counts"]).sum(axis=0)
        yield pa.record_batch({"counts": [total]})

    shard_counts = shard_totals.select("counts").repartition(_COUNTING_TASKS)
    partial_sums = shard_counts.mapInArrow(sum_counts, shard_counts.schema).toArrow()[
        "counts"
    ]
    return sum(
        (row.values.to_numpy() for row in partial_sums), np.zeros(n_symbols, np.int64)
    )


def _compute_shard_offsets(shard_totals: DataFrame) -> DataFrame:
    """Return each shard's start offset in the stream: at most one row per shuffle partition."""
    rows, start = [], 0
    for shard, n_ids in sorted(shard_totals.select("shard", "n_ids").collect()):
        rows.append({"shard": shard, "shard_start": start})
        start += n_ids
    return create_literal_df(
        shard_totals.sparkSession, rows, "shard int, shard_start long"
    )


def _make_library_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_chunks(chunks: list[str]) -> Iterator[list[int]]:
        """Encode chunks. Plain words skip pre-tokenization, which dominates the library's runtime."""
        for chunk in chunks:
            if _PLAIN_WORD.fullmatch(chunk):
                byte_level_word, _ = charmap_decode(
                    chunk.encode(), "strict", _BYTE_ALPHABET
                )
                yield [token.id for token in tokenize_word(byte_level_word)]
            else:
                yield encode(chunk)

    def encode_full_texts(texts: pa.Array) -> Ragged:
        return Ragged.of_rows(
            [np.array(encode(text), np.int32) for text in texts.to_pylist()]
        )

    if _uses_standard_pretokenizer(json.loads(definition)):
        return ChunkEncoder(encode_chunks, _MEMORY_BYTES)
    return encode_full_texts


def _uses_standard_pretokenizer(definition: dict) -> bool:
    """Return whether the tokenizer's only preprocessing is the standard ByteLevel regex split."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _token_id_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"


def _pack_blocks(
    encoder: WorkerResource, end_id: int, n_symbols: int, batches: Batches
) -> Batches:
    """Tokenize one shard into uncompressed blocks, with `start` offsets relative to the shard."""
    counts, position, shard = np.zeros(n_symbols, np.int64), 0, None
    slices = (
        batch[rows]
        for batch in batches
        for rows in slice_texts(batch["text"], _SLICE_BYTES)
    )
    for docs in slices:
        shard = docs["shard"][0].as_py()
        encoded = encoder.get()(docs["text"])
        ids = np.insert(
            encoded.values.astype(_token_id_dtype(n_symbols)),
            encoded.offsets[1:],
            end_id,
        )
        lengths = encoded.lengths + 1
        offsets = lengths_to_offsets(lengths)
        blocks = [
            {
                "shard": shard,
                "start": position + offsets[doc_slice.start],
                "doc_ids": docs["doc_id"][doc_slice].to_pylist(),
                "lengths": lengths[doc_slice],
                "n_ids": lengths[doc_slice].sum(),
                "ids": ids[
                    offsets[doc_slice.start] : offsets[doc_slice.stop]
                ].tobytes(),
            }
            for doc_slice in slice_by_size(lengths, BLOCK_IDS)
        ]
        yield pa.RecordBatch.from_pylist(blocks, _RAW_BLOCK_SCHEMA)
        counts += np.bincount(ids, minlength=n_symbols)
        position += len(ids)
    if shard is not None:
        summary_row = {"shard": shard, "n_ids": position, "counts": counts}
        yield pa.RecordBatch.from_pylist([summary_row], _RAW_BLOCK_SCHEMA)


def _rebatch_for_coder(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch[rows] for rows in slice_by_size(batch["n_ids"].to_numpy(), BATCH_IDS)
        )


def _encode_blocks(frequencies: list[int], batches: Batches) -> Batches:
    coder = rans.RansCoder(frequencies)
    id_dtype = _token_id_dtype(len(frequencies))
    for batch in _rebatch_for_coder(batches):
        blocks = coder.encode(
            [np.frombuffer(ids.as_buffer(), id_dtype) for ids in batch["ids"]]
        )
        _, checkpoints, streams = zip(*blocks, strict=True)
        columns = [
            *(batch[name] for name in _HEADER_FIELDS),
            pa.array(checkpoints),
            pa.array(streams),
        ]
        yield pa.record_batch(columns, _ENCODED_BLOCK_SCHEMA.names)


def _batch_to_blocks(batch: pa.RecordBatch) -> list[rans.Block]:
    return [rans.Block(**row) for row in batch.select(rans.Block._fields).to_pylist()]


def _decode_documents(
    frequencies: list[int], packed: bool, batches: Batches
) -> Batches:
    coder = rans.RansCoder(frequencies)
    for batch in _rebatch_for_coder(batches):
        segments = [
            segment for block in _batch_to_blocks(batch) for segment in block.segments()
        ]
        lengths = Ragged.of_lists(batch["lengths"])
        ids = Ragged(
            coder.decode(segments).view("<i4"), lengths_to_offsets(lengths.values)
        )
        offset_deltas = batch["start"].to_numpy() - ids.offsets[lengths.offsets[:-1]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": ids.offsets[:-1] + np.repeat(offset_deltas, lengths.lengths),
                "n_tokens": lengths.values,
                "ids": ids.to_binary() if packed else ids.to_lists(),
            }
        )


def _decode_range(
    frequencies: list[int], start: int, stop: int, batches: Batches
) -> Batches:
    coder = rans.RansCoder(frequencies)
    for batch in _rebatch_for_coder(batches):
        block_starts = batch["start"].to_pylist()
        overlapping = [
            (segment_start, segment)
            for block_start, block in zip(
                block_starts, _batch_to_blocks(batch), strict=True
            )
            for i, segment in enumerate(block.segments())
            if start - segment.n_ids
            < (segment_start := block_start + i * rans.CHECKPOINT_IDS)
            < stop
        ]
        if not overlapping:
            continue
        segment_starts, segments = zip(*overlapping, strict=True)
        offsets = lengths_to_offsets([segment.n_ids for segment in segments])
        decoded = Ragged(coder.decode(segments).view("<i4"), offsets).rows()
        trimmed_ids = [
            ids[max(start - segment_start, 0) : stop - segment_start]
            for segment_start, ids in zip(segment_starts, decoded, strict=True)
        ]
        yield pa.record_batch(
            {
                "start": np.maximum(segment_starts, start),
                "ids": Ragged.of_rows(trimmed_ids).to_lists(),
            }
        )
