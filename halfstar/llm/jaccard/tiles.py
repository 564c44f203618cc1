"""Find pairs of sets that link through overlapping diffs, within tiles of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    Ragged,
    concatenated_ranges,
    release_memory,
    slice_by_size,
)
from halfstar.llm.jaccard.space import ShingleSpace
from halfstar.llm.words import factorize
from halfstar.operators.joins import repartition_by

# A set with more diff shingles than this counts as proportionally more sets when sizing tiles.
SHINGLES_PER_SET = 1024


def estimate_load(diff_col: str) -> Column:
    return F.greatest(F.size(diff_col) / SHINGLES_PER_SET, F.lit(1.0))


def join_tiles(space: ShingleSpace, tile_rows: DataFrame, block_size: int) -> DataFrame:
    """Compare each probe set (`is_seeker`) with every preceding build set (`is_host`) in its `tile`.

    Sets are ordered by `excess` and `set_id`. A pair that shares any of the first `n_before` shingles
    in the probe set's `differs` is skipped, because another tile handles it. Returns rows of
    `set_id`, `n_links` and `neighbour`. Links are counted only for primary members (`is_resident`).
    """

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _join_tile_batch(space, batch)
            for batch in _rebatch_by_tile(batches, block_size)
        )
        release_memory()

    sorted_rows = repartition_by(tile_rows, "tile").sortWithinPartitions("tile")
    return sorted_rows.mapInArrow(
        join_partition, "set_id long, n_links long, neighbour long"
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch tile-sorted rows into one large tile, or small tiles totalling about `batch_size` rows."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        tile_sizes = np.bincount(factorize(batch["tile"]))[:-1]
        start = 0
        for tile_slice in slice_by_size(tile_sizes, batch_size):
            yield batch.slice(start, tile_sizes[tile_slice].sum())
            start += tile_sizes[tile_slice].sum()
        remainder = [batch.slice(start)]
    yield from remainder


def _join_tile_batch(space: ShingleSpace, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Match probe sets against an inverted index of the build sets, keyed by tile and diff shingle."""
    ids, excess, n_copies, n_before, is_build_side, is_probe_side, is_primary = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in "set_id excess n_copies n_before is_host is_seeker is_resident".split()
    )
    diffs = Ragged.of_lists(batch["differs"])
    row_idx = diffs.row_numbers
    keys = factorize(batch["tile"])[row_idx] << 32 | factorize(diffs.values)
    postings = np.flatnonzero(is_build_side[row_idx])
    postings = postings[np.argsort(keys[postings])]
    starts, stops = (
        np.searchsorted(keys[postings], keys, side) for side in ("left", "right")
    )
    build_rows = row_idx[postings]
    n_postings = stops - starts

    n_links = np.zeros(len(ids), np.int64)
    components = np.arange(len(ids))
    for row in np.flatnonzero(is_probe_side & (excess > 0)):
        diff_slice = slice(*diffs.offsets[row : row + 2])
        hits = build_rows[
            concatenated_ranges(starts[diff_slice], n_postings[diff_slice])
        ]
        is_linked = space.overlap_links(
            np.bincount(hits, minlength=len(ids)), excess + excess[row]
        )
        is_linked &= (excess < excess[row]) | (excess == excess[row]) & (ids < ids[row])
        is_linked[hits[: n_postings[diff_slice][: n_before[row]].sum()]] = False
        n_links[row] += n_copies[is_linked].sum()
        n_links[is_linked] += n_copies[row]
        should_merge = np.zeros(len(ids), np.bool_)
        should_merge[components[is_linked]] = True
        components[should_merge[components]] = components[row]

    n_links *= is_primary
    links = pa.record_batch(
        {"set_id": ids, "n_links": n_links, "neighbour": ids[components]}
    )
    return links.filter((n_links > 0) | (ids != ids[components]))
