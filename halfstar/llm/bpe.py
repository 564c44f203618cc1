"""Byte-level BPE column functions, implemented with dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of that pair's bytes. Each prefix of a text therefore has exactly one valid last token: among the
tokens ending at that position, the one that can follow the last token of the remaining prefix. A
table of these tokens is filled left to right, and the encoding is recovered by backtracking.
Appending bytes only adds entries, and an edit leaves all earlier entries unchanged. Running time is
linear in the text length, even if the text is a single very long word.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import WorkerResource, Ragged, map_texts, text_or_empty
from halfstar.llm.chunks import SPLIT_PATTERN, ChunkEncoder, find_chunk_offsets

# Maximum number of token pair compatibility checks cached per worker.
_PAIR_CACHE_SIZE = 1 << 17


class BytePairCodec:
    """Encodes and decodes columns using the ranks in a `.tiktoken` file, without special tokens.

    The file is read on the driver and broadcast to the executors; its size depends only on the
    vocabulary. Null texts and null id lists are treated as empty. Rows are processed independently,
    so duplicates are preserved.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        factory = partial(_SliceCodec, read_ranks(ranks_path), _build_split_pattern())
        self._codec = WorkerResource(spark, factory)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids."""
        return map_texts(
            text, lambda texts: self._codec.get().encode(texts).to_lists(), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id raises an error."""

        @F.arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self._codec.get().decode(Ragged.of_lists(id_lists))

        return decode_batch(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF, returning a struct of `ids` and `decoded` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            codec = self._codec.get()
            ids = codec.encode(texts)
            fields = [ids.to_lists(), codec.decode(ids)]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return map_texts(text, encode_and_decode, "ids array<int>, decoded binary")

    def edit(
        self,
        ids: Column | str,
        start: Column,
        n_removed: Column,
        inserted: Column | str,
    ) -> Column:
        """Return the token ids after a text edit, re-encoding only the affected chunks.

        Replaces `n_removed` characters at the zero-based position `start` with `inserted`. A null
        `start` means the end of the text, and out-of-range positions are clamped to its bounds.
        """

        @F.arrow_udf("array<int>")
        def edit_batch(
            id_lists: pa.Array, starts: pa.Array, counts: pa.Array, texts: pa.Array
        ) -> pa.Array:
            edits = (column.to_pylist() for column in (starts, counts, texts))
            edited_ids = map(
                self._codec.get().edit, Ragged.of_lists(id_lists).rows(), *edits
            )
            return pa.array(list(edited_ids), pa.list_(pa.int32()))

        return edit_batch(
            ids, start, F.greatest(n_removed, F.lit(0)), text_or_empty(inserted)
        )

    def append(self, ids: Column | str, suffix: Column | str) -> Column:
        """Return the token ids after appending `suffix` to the encoded text."""
        return self.edit(ids, F.lit(None).cast("long"), F.lit(0), suffix)


class PrefixTable:
    """Dynamic programming table holding the last BPE token of every prefix of a byte string."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        # Map each token prefix to its suffixes that are tokens, longest first.
        tokens = {token: token for token in ranks}
        self._endings = {
            prefix: tuple(
                tokens[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in tokens
            )
            for prefix in {token[: i + 1] for token in ranks for i in range(len(token))}
        }
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._merges_into)
        self.data = b""
        self.last_tokens = [b""]
        # For each prefix of the data, its longest suffix that is also a token prefix.
        self._open_ends = [b""]

    def append(self, data: bytes) -> None:
        last_tokens = self.last_tokens
        endings = self._endings
        may_follow = self._may_follow
        suffix = self._open_ends[-1]
        for i in range(len(data)):
            suffix += data[i : i + 1]
            while suffix not in endings:
                suffix = suffix[1:]
            for token in endings[suffix]:
                if may_follow(last_tokens[-len(token)], token):
                    break
            last_tokens.append(token)
            self._open_ends.append(suffix)
        self.data += data

    def change_to(self, data: bytes) -> None:
        """Replace the data, reusing the table entries for the common prefix."""
        prefix_len = 0
        for old_byte, new_byte in zip(self.data, data, strict=False):
            if old_byte != new_byte:
                break
            prefix_len += 1
        del self.last_tokens[prefix_len + 1 :], self._open_ends[prefix_len + 1 :]
        self.data = data[:prefix_len]
        self.append(data[prefix_len:])

    def ids(self) -> list[int]:
        ids, end = [], len(self.data)
        while end:
            token = self.last_tokens[end]
            ids.append(self._ranks[token])
            end -= len(token)
        return ids[::-1]

    def _merges_into(self, left: bytes, right: bytes) -> bool:
        """Check whether merging `left + right`, lowest rank first, yields exactly these tokens."""
        parts = [bytes([byte]) for byte in left + right]
        while merges := [
            (self._ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


class _SliceCodec:
    """Worker-side codec that processes one slice of a column at a time."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._table = PrefixTable(ranks)
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self.encode = ChunkEncoder(self._encode_chunks)

    def decode(self, ids: Ragged) -> pa.Array:
        data, token_offsets = self._spell(ids.values)
        return Ragged(data, token_offsets[ids.offsets]).to_binary()

    def edit(
        self, ids: np.ndarray, start: int | None, n_removed: int, inserted: str
    ) -> np.ndarray:
        data, token_offsets = self._spell(ids)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        start = len(char_offsets) if start is None else max(start, 0)
        edit_start, edit_end = char_offsets.take(
            [start, start + n_removed], mode="clip"
        )

        # Find the nearest chunk boundaries that do not depend on any edited byte.
        boundaries = find_chunk_offsets(Ragged(data, np.array([0, len(data)])))
        left = boundaries[boundaries + 2 <= edit_start].max(initial=0)
        right = boundaries[boundaries > edit_end].min(initial=len(data))
        edited = (
            data[left:edit_start].tobytes()
            + inserted.encode()
            + data[edit_end:right].tobytes()
        )
        token_start, token_end = np.searchsorted(token_offsets, [left, right])
        (new_ids,) = self._encode_chunks([edited.decode()])
        return np.concatenate(
            [ids[:token_start], np.array(new_ids, np.int32), ids[token_end:]]
        )

    def _spell(self, ids: np.ndarray) -> Ragged:
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return Ragged.of_bytes(tokens)

    def _encode_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        for chunk in chunks:
            ids = []
            for piece in map(str.encode, self._split(chunk)):
                if piece in self._ranks:
                    ids.append(self._ranks[piece])
                else:
                    self._table.change_to(piece)
                    ids += self._table.ids()
            yield ids


def _build_split_pattern() -> str:
    """Build the split pattern, excluding letters and numbers newer than tiktoken's Unicode tables.

    Models are served with tiktoken, so training text must be pre-tokenized the same way.
    """
    code_points = (
        np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        chars = "".join(regex.findall(f"{category}+", code_points))
        enc = tiktoken.Encoding(
            "", pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        unsupported = set(map(ord, chars)) - set(
            map(ord, enc.decode(enc.encode_ordinary(chars)))
        )
        starts = sorted(point for point in unsupported if point - 1 not in unsupported)
        ends = sorted(point for point in unsupported if point + 1 not in unsupported)
        if ranges := "".join(
            f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True)
        ):
            span = f"{chr(starts[0])}-{chr(ends[-1])}"
            pattern = pattern.replace(category, f"[{category}--[[{span}]&&[{ranges}]]]")
    return f"(?V1){pattern}"
