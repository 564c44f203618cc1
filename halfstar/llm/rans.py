"""A static range asymmetric numeral system (rANS) entropy coder (Duda, 2013; Giesen, 2014).

A block's ids are interleaved round-robin across `LANES` 64-bit coder states, which emit 32-bit
words to a single stream. Every `CHECKPOINT_IDS` ids, a checkpoint records the states, the stream
offset and a checksum, so each segment can be decoded and verified independently. The coder is
vectorized across many blocks or segments, which is what makes it fast in NumPy.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from halfstar.llm.batches import lengths_to_offsets

PRECISION_BITS = 20
LANES = 32
CHECKPOINT_STEPS = 512
CHECKPOINT_IDS = CHECKPOINT_STEPS * LANES

# Serialized checkpoint layout: the decoder states, the segment's end offset in the stream (in
# words), and the CRC-32 of the segment's ids as little-endian 32-bit integers.
CHECKPOINT_DTYPE = np.dtype(
    [("states", "<u8", LANES), ("end_word", "<u4"), ("crc32", "<u4")]
)

_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were written."""


class Segment(NamedTuple):
    """The independently decodable part of a block between two checkpoints."""

    n_ids: int
    states: np.ndarray
    words: np.ndarray
    crc32: int


class Block(NamedTuple):
    n_ids: int
    checkpoints: bytes
    stream: bytes

    def segments(self) -> list[Segment]:
        starts = range(0, self.n_ids, CHECKPOINT_IDS)
        if (
            len(self.checkpoints) != len(starts) * CHECKPOINT_DTYPE.itemsize
            or len(self.stream) % 4
        ):
            raise CorruptBlockError("a block is cut off")
        checkpoints = np.frombuffer(self.checkpoints, CHECKPOINT_DTYPE)
        segment_words = np.split(
            np.frombuffer(self.stream, "<u4"), checkpoints["end_word"]
        )[:-1]
        return [
            Segment(
                min(CHECKPOINT_IDS, self.n_ids - start),
                checkpoint["states"],
                words,
                checkpoint["crc32"],
            )
            for start, checkpoint, words in zip(
                starts, checkpoints, segment_words, strict=True
            )
        ]


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to frequencies summing to 2^PRECISION_BITS, at least 1 per observed id."""
    is_observed = counts > 0
    spare_slots = (1 << PRECISION_BITS) - is_observed.sum()
    if spare_slots < 0:
        raise ValueError(f"more than 2^{PRECISION_BITS} different ids")
    frequencies = is_observed + (counts / max(counts.sum(), 1) * spare_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes token ids using a fixed frequency table."""

    def __init__(self, frequencies: Sequence[int]):
        self._frequency = np.asarray(frequencies, np.uint64)
        self._first_slot = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(self, blocks: Sequence[np.ndarray]) -> list[Block]:
        grid = _LaneGrid([len(block) for block in blocks])
        ids = np.full(grid.shape, self._frequency.argmax(), "<u4")
        for block_view, block in zip(grid.parts(ids), blocks, strict=True):
            block_view[:] = block

        states = np.full((len(blocks), LANES), _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(grid.shape, "<u4")
        emitted = np.empty(grid.shape, np.bool_)
        states_by_row = {}
        for step in reversed(range(grid.n_steps)):
            rows = grid.rows_at(step)
            state = states[: len(rows)]
            symbols = ids[rows].astype(np.intp)
            frequency = self._frequency[symbols]
            needs_renorm = state >= frequency << (63 - PRECISION_BITS)
            words[rows], emitted[rows] = state, needs_renorm
            state >>= needs_renorm * np.uint64(_WORD_BITS)
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS) + remainder + self._first_slot[symbols]
            )
            if step % CHECKPOINT_STEPS == 0:
                states_by_row.update(zip(rows.tolist(), state.copy(), strict=True))

        encoded = []
        for block_ids, (start, stop) in zip(
            grid.parts(ids), pairwise(grid.offsets), strict=True
        ):
            end_word, checkpoints = 0, []
            for row in range(start, stop, CHECKPOINT_STEPS):
                end_word += np.count_nonzero(emitted[row:stop][:CHECKPOINT_STEPS])
                checksum = zlib.crc32(
                    block_ids[(row - start) * LANES :][:CHECKPOINT_IDS]
                )
                checkpoints.append((states_by_row[row], end_word, checksum))
            stream = words[start:stop][emitted[start:stop]].tobytes()
            encoded.append(
                Block(
                    len(block_ids),
                    np.array(checkpoints, CHECKPOINT_DTYPE).tobytes(),
                    stream,
                )
            )
        return encoded

    def decode(self, segments: Sequence[Segment]) -> np.ndarray:
        """Decode one or more segments, from any blocks, and return their concatenated ids."""
        grid = _LaneGrid([segment.n_ids for segment in segments])
        states = np.stack([segment.states for segment in segments])[grid.longest_first]
        words = np.concatenate(
            [*(segment.words for segment in segments), np.zeros(1, "<u4")]
        )
        cursors = lengths_to_offsets([len(segment.words) for segment in segments])[
            grid.longest_first
        ]

        ids = np.empty(grid.shape, "<u4")
        for step in range(grid.n_steps):
            rows = grid.rows_at(step)
            state = states[: len(rows)].reshape(-1)
            slots = state & ((1 << PRECISION_BITS) - 1)
            symbols = self._id_of_slot[slots.view(np.int64)].astype(np.intp)
            ids[rows] = symbols.reshape(-1, LANES)
            state >>= PRECISION_BITS
            state *= self._frequency[symbols]
            state += slots - self._first_slot[symbols]

            # Renormalize: lanes below the lower bound read their segment's next words, in lane order.
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            segment_indices = renorm_lanes // LANES
            n_read = np.bincount(segment_indices, minlength=len(cursors))
            word_indices = (cursors - lengths_to_offsets(n_read)[:-1])[
                segment_indices
            ] + np.arange(len(renorm_lanes))
            state[renorm_lanes] = state[renorm_lanes] << _WORD_BITS | words.take(
                word_indices, mode="clip"
            )
            cursors += n_read

        decoded = list(grid.parts(ids))
        if [zlib.crc32(part) for part in decoded] != [
            segment.crc32 for segment in segments
        ]:
            raise CorruptBlockError("a segment fails its checksum")
        return np.concatenate(decoded)


class _LaneGrid:
    """Lays out sequences in rows of `LANES` ids, each starting a new row, to iterate in lockstep."""

    def __init__(self, lengths: Sequence[int]):
        self._lengths = lengths
        n_rows = -(-np.asarray(lengths) // LANES)
        self.offsets = lengths_to_offsets(n_rows)
        self.shape = (self.offsets[-1], LANES)
        self.n_steps = int(n_rows.max())
        self.longest_first = np.argsort(-n_rows, kind="stable")
        self._first_rows = self.offsets[self.longest_first]
        self._n_rows = n_rows[self.longest_first]

    def rows_at(self, step: int) -> np.ndarray:
        """Return the row index of each sequence still active at this step, longest first."""
        return self._first_rows[self._n_rows > step] + step

    def parts(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a view of each sequence, excluding the padding in its last row."""
        for first_row, length in zip(self.offsets[:-1], self._lengths, strict=True):
            yield matrix[first_row:].reshape(-1)[:length]
