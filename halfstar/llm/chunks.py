"""Encode each distinct text chunk only once, for tokenizers that split on `SPLIT_PATTERN`.

These tokenizers encode each pattern match independently. Some positions are match boundaries
regardless of context, and splitting there yields roughly word-sized chunks, mostly duplicates.
"""

import os
import string
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.batches import Ragged, isin_bytes
from halfstar.llm.words import WHITE_SPACE

# Standard byte-level BPE pre-tokenizer: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The chunk cache is cleared when it exceeds this size. This affects speed but never results.
MEMORY_BYTES = 16 << 20
_MEMORY_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.binary()})
_MEMORY_PARTS = 256

# UTF-8 leading bytes of all whitespace characters.
_MAY_START_SPACE = WHITE_SPACE + b"\xc2\xe1\xe2\xe3"
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = string.punctuation.encode()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_chunk_offsets(texts: Ragged) -> np.ndarray:
    """Return byte offsets where splitting changes no pattern match, including text boundaries.

    Whether an offset qualifies depends only on the preceding byte and the next two bytes.
    """
    data, offsets = texts
    is_space = isin_bytes(data, WHITE_SPACE)
    is_alnum = isin_bytes(data, _ALPHANUMERIC)
    is_punct = isin_bytes(data, _PUNCTUATION)
    is_non_space = np.append(~isin_bytes(data, _MAY_START_SPACE), False)
    is_non_space[offsets] = False

    is_boundary = np.append(is_space & is_non_space[1:], True)
    is_boundary[1:-1] |= (
        is_alnum[:-1] & (is_space[1:] | is_punct[1:]) | is_punct[:-1] & is_space[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Encodes texts as token ids, calling `encode_chunks` only on cache misses."""

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], Iterable[Sequence[int]]],
        max_cache_bytes: int | None = None,
    ):
        self._encode_chunks = encode_chunks
        self._memory_bytes = max_cache_bytes
        self._memory = _MEMORY_SCHEMA.empty_table()

    def __call__(self, texts: pa.Array) -> Ragged:
        texts = Ragged.of_bytes(texts)
        boundaries = find_chunk_offsets(texts)
        chunks = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        id_bytes, offsets = Ragged.of_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return Ragged(
            id_bytes.view(np.int32),
            offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each distinct chunk as packed 32-bit integers."""
        positions = pc.index_in(self._memory["chunk"], chunks)
        cached_ids = self._memory["ids"].filter(positions.is_valid())
        hits = positions.drop_null().to_numpy()

        # Sort the cache misses so the encoder can reuse work on common prefixes.
        misses = np.delete(np.arange(len(chunks)), hits)
        misses = misses[pc.sort_indices(chunks.take(misses)).to_numpy()]
        order = np.empty(len(chunks), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(chunks))
        return pa.concat_arrays(
            [*cached_ids.chunks, self._learn(chunks.take(misses))]
        ).take(order)

    def _learn(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        packed = [array("i", ids).tobytes() for ids in self._encode_chunks(texts)]
        ids = pa.array(packed, pa.binary())
        if self._memory.get_total_buffer_size() > (self._memory_bytes or MEMORY_BYTES):
            self._memory = _MEMORY_SCHEMA.empty_table()
        elif self._memory["ids"].num_chunks > _MEMORY_PARTS:
            self._memory = self._memory.combine_chunks()
        self._memory = pa.concat_tables(
            [self._memory, pa.table({"chunk": chunks, "ids": ids})]
        )
        return ids
