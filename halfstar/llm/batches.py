"""Run NumPy code on text columns inside Spark tasks, in batches of bounded byte size."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Target size of each slice of texts. A text that exceeds it is still processed whole.
SLICE_BYTES = 1 << 20

# Spark closes an Arrow batch once it reaches this size, so a larger text is still sent whole.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES

Helper = TypeVar("Helper")


class Ragged(NamedTuple):
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of an Arrow string or binary array."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Convert an Arrow array of numeric lists, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = np.flatnonzero(self.lengths)
        sums = np.zeros(len(self.offsets) - 1, np.result_type(self.values, np.int64))
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[non_empty], dtype=sums.dtype
        )
        return sums

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        value_indices = concatenated_ranges(self.offsets[row_indices], lengths)
        return Ragged(self.values[value_indices], lengths_to_offsets(lengths))

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(self.values)]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


class WorkerResource(Generic[Helper]):
    """A resource of bounded size, lazily built once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Helper]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Helper:
        cache = self._slot.value
        if "built" not in cache:
            release_memory()
            cache["built"] = pickle.loads(cache["recipe"])()
            del cache["recipe"]
        return cache["built"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already has a limit configured.

    Several copies of each batch are held off-heap, where Spark does not track memory usage.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so that idle workers do not hold it during later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def text_or_empty(text: Column | str = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of a text column. It must return one `return_type` value per text."""

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts):
                yield func(texts[row_slice])
                pa.default_memory_pool().release_unused()
        release_memory()

    return map_slices(text_or_empty(text))


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. A larger row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        )
        stop = max(stop_at_limit, start + 1)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def isin_bytes(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `byte_values`."""
    lookup_table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)
