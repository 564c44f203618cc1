"""Extract phrases from text shards as sorted paths, and range-partition the paths evenly by prefix.

A path is a language followed by the words of a phrase. The language-only path holds the total word
count of that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Ragged, isin_bytes, lengths_to_offsets, slice_texts
from halfstar.llm.collocations.automata import (
    NONE,
    Paths,
    sort_keys,
    build_symbol_table,
)
from halfstar.llm.words import WHITE_SPACE, hash_vocabulary, hash_shingles, word_spans
from halfstar.operators.joins import get_shuffle_partitions
from halfstar.operators.ordering import number_rows
from halfstar.storage.scratch import materialize, scratch_scope

# Delimiters that a phrase cannot span.
PHRASE_BREAKS = b".,;:!?\n\v\f\r"

# Target shard size in bytes of text. Longer texts are split into shards of SHARD_WORDS words.
SHARD_BYTES = 3 << 19
SHARD_WORDS = 300_000

# A task merges about SLOT_PATHS shard paths at a time. Capping the ranges at MAX_RANGES and
# truncating boundary words to BOUNDARY_BYTES bounds the data sent to every task.
SLOT_PATHS = 1_000_000
MAX_RANGES = 4096
BOUNDARY_BYTES = 32

# Boundaries are estimated from this sample fraction of the text. They only affect load balancing.
EXCERPT_SHARE = 0.01
EXCERPT_BYTES = 256
MARKS_PER_SLOT = 256


@dataclass(frozen=True)
class PrefixRanges:
    """Contiguous ranges of sorted paths. Every range except the first starts at a boundary.

    A boundary can fall anywhere, including among phrases that start with the same frequent word or
    bigram. Ranges too large for one task are hash-partitioned by path into several slots.
    """

    boundaries: Paths
    slots_per_range: int

    @property
    def n_slots(self) -> int:
        return (len(self.boundaries.labels) + 1) * self.slots_per_range

    def slots_of(self, paths: Paths) -> np.ndarray:
        symbol_hashes = np.append(hash_vocabulary(paths.symbols), np.uint64(0))[
            paths.labels
        ]
        hash_rows = Ragged(
            symbol_hashes.ravel(), lengths_to_offsets(np.full(*symbol_hashes.shape))
        )
        slot_offsets = (
            hash_shingles(hash_rows, symbol_hashes.shape[1]).values
            % self.slots_per_range
        )
        return self.ranges_of(paths) * self.slots_per_range + slot_offsets.astype(
            np.int64
        )

    def ranges_of(self, paths: Paths) -> np.ndarray:
        bounds = self.boundaries
        _, symbol_ids = build_symbol_table(
            pa.concat_arrays([bounds.symbols, paths.symbols])
        )
        bound_label_map, path_label_map = (
            np.append(p, NONE) for p in np.split(symbol_ids, [len(bounds.symbols)])
        )
        columns = zip(bounds.labels.T, paths.labels.T, strict=True)
        keys = sort_keys(
            [
                np.concatenate([bound_label_map[b], path_label_map[p]])
                for b, p in columns
            ]
        )
        bound_keys, path_keys = np.split(keys, [len(bounds.labels)])
        return np.searchsorted(bound_keys, path_keys, side="right")


def build_balanced_ranges(texts: DataFrame, width: int) -> PrefixRanges:
    """Build ranges for rows of `lang` and `text`: one per shuffle partition, or more if needed."""
    step = max(round(SLOT_PATHS * EXCERPT_SHARE / MARKS_PER_SLOT), 1)

    def sample_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in count_paths_per_shard(batches, width):
            samples = paths.take(slice(len(paths.weights) % step, None, step))
            yield pa.record_batch({"mark": samples.to_lists()})

    truncated = F.transform("mark", lambda word: F.substring(word, 1, BOUNDARY_BYTES))
    with scratch_scope():
        samples = _sample_excerpts(texts).mapInArrow(sample_paths, "mark array<binary>")
        samples = materialize(samples.select(truncated.alias("mark")))
        samples_per_range = min(
            samples.n_rows // get_shuffle_partitions(texts.sparkSession), MARKS_PER_SLOT
        )
        samples_per_range = max(samples_per_range, samples.n_rows // MAX_RANGES + 1)
        boundaries_df = number_rows(samples.frame, ["mark"], "place").where(
            f"place % {samples_per_range} = 0"
        )
        boundaries = boundaries_df.toArrow().sort_by("place")["mark"].combine_chunks()
    return PrefixRanges(
        Paths.of_lists(boundaries, width), math.ceil(samples_per_range / MARKS_PER_SLOT)
    )


def count_paths_per_shard(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Paths]:
    """Yield the sorted distinct paths and their counts for each shard of `lang` and `text` rows."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], SHARD_BYTES):
            symbols, longest_paths = _extract_longest_paths(
                batch["lang"][row_slice], batch["text"][row_slice], width
            )
            for start in range(0, len(longest_paths), SHARD_WORDS):
                yield _count_prefixes(
                    symbols, longest_paths[start : start + SHARD_WORDS]
                )


def _extract_longest_paths(
    langs: pa.Array, texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the symbol table and the longest path starting at each word of the texts."""
    data, offsets = Ragged.of_bytes(texts)
    lowercased = Ragged(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    starts, words = word_spans(lowercased, WHITE_SPACE + PHRASE_BREAKS)
    symbols, symbol_ids = build_symbol_table(
        pa.concat_arrays([langs.cast(pa.binary()), words.to_binary()])
    )
    lang_ids, word_ids = np.split(symbol_ids, [len(langs)])
    text_ids = Ragged(starts, np.searchsorted(starts, offsets)).row_numbers
    segment_ids = text_ids + np.searchsorted(
        np.flatnonzero(isin_bytes(data, PHRASE_BREAKS)), starts
    )

    labels = np.full((len(starts), width), NONE, np.int32)
    labels[:, 0], labels[:, 1] = lang_ids[text_ids], word_ids
    for shift in range(1, width - 1):
        same_segment = segment_ids[shift:] == segment_ids[:-shift]
        labels[:-shift, shift + 1] = np.where(same_segment, word_ids[shift:], NONE)
    return symbols, labels


def _count_prefixes(symbols: pa.Array, longest_paths: np.ndarray) -> Paths:
    """Count every prefix by sorting the paths so that those with a common prefix are adjacent."""
    longest_paths = longest_paths[np.argsort(sort_keys(longest_paths.T))]
    counts = np.zeros(longest_paths.shape, np.int32)
    is_run_start = np.zeros(len(longest_paths), np.bool_)
    is_run_start[0] = True
    for depth, column in enumerate(longest_paths.T):
        is_run_start[1:] |= column[1:] != column[:-1]
        run_starts = np.flatnonzero(is_run_start)
        counts[run_starts, depth] = np.diff(run_starts, append=len(longest_paths))
    rows, depths = np.nonzero((counts > 0) & (longest_paths != NONE))
    labels = longest_paths[rows]
    labels[np.arange(longest_paths.shape[1]) > depths[:, None]] = NONE
    return Paths(symbols, labels, counts[rows, depths].astype(np.int64))


def _sample_excerpts(texts: DataFrame) -> DataFrame:
    """Sample the same fraction of every text on average.

    Short texts are either skipped or given a full-length excerpt, to keep phrases intact.
    """
    size = F.octet_length("text")
    length_jitter, start_fraction = (
        F.xxhash64("text", F.lit(seed)) / 2.0**64 + 0.5 for seed in range(2)
    )
    length = (
        F.floor(size * EXCERPT_SHARE / EXCERPT_BYTES + length_jitter) * EXCERPT_BYTES
    )
    start = 1 + F.floor(start_fraction * F.greatest(size - length, F.lit(0)))
    excerpt = F.col("text").cast("binary").substr(start.cast("int"), length.cast("int"))
    return texts.where(length > 0).select("lang", excerpt.alias("text"))
