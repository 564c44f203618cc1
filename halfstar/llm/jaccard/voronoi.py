"""Partition regions into Voronoi cells, with replication windows from the triangle inequality.

Each primary member is assigned to the cell of its nearest pivot. If it is within radius r of a set
y, its pivot is at most 2r further from y than y's own nearest pivot. Replicating each set to every
cell whose pivot is within that bound therefore preserves all links (Jacox and Samet, 2008). Sets far
from every pivot go to an outlier cell. Large cells are split recursively around new pivots.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Ragged, lengths_to_offsets
from halfstar.llm.jaccard.space import ShingleSpace, jaccard_distance
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import top_k
from halfstar.storage.scratch import (
    SizedTable,
    materialize,
    cleanup_shuffle_files,
    to_scratch,
)

# Number of primary members sampled per region to compute its pivots.
PIVOT_SAMPLE_SIZE = 16
# Maximum distance between a pivot and the primary members of its cell.
CELL_RADIUS = 0.5
# Stop splitting a cell that retains more than this fraction of its region; more pivots won't help.
SPLIT_PROGRESS_THRESHOLD = 0.9

# Widens replication windows to absorb floating-point rounding error.
_EPSILON = 1e-9


def assign_voronoi_cells(
    space: ShingleSpace, members: DataFrame, sets: SizedTable, leaf_size: int
) -> DataFrame:
    """Return the leaf cell members as `cell`, `set_id`, `is_resident`, `size` and `n_copies`.

    Each row also has `differs`, the symmetric difference between the set and the cell's pivot, and
    `excess`, derived from its size by `ShingleSpace.excess`.
    """
    leaf_members = []
    regions = materialize(_filter_joinable(members, "region"), "region")
    while True:
        region_sizes = regions.select("n_members", "n_residents")
        members = lookup(members, region_sizes, how="inner", read_again=True)
        assignments = to_scratch(_place(space, members, sets))
        cleanup_shuffle_files(assignments.sparkSession)

        n_members = F.col("n_members")
        should_split = (n_members > leaf_size) & (
            n_members <= SPLIT_PROGRESS_THRESHOLD * F.col("region_size")
        )
        cells = _filter_joinable(assignments, "cell", "region_size").withColumn(
            "is_open", should_split
        )
        cells = materialize(cells, "cell", n_open=F.count_if("is_open"))
        leaf_members.append(
            lookup(assignments, cells.where(~F.col("is_open")).select(), how="inner")
        )
        if not cells.stats["n_open"]:
            return reduce(DataFrame.unionByName, leaf_members).drop("region_size")
        regions = cells.where(F.col("is_open"), cells.stats["n_open"]).rename_key(
            "region"
        )
        members = assignments.select(
            F.col("cell").alias("region"), "set_id", "is_resident"
        )


def _filter_joinable(members: DataFrame, *key_cols: str) -> DataFrame:
    """Return counts for the regions or cells with a primary member and at least one other member."""
    counts = members.groupBy(*key_cols).agg(
        F.count("*").alias("n_members"), F.count_if("is_resident").alias("n_residents")
    )
    return counts.where("n_residents > 0 AND n_members > 1")


def _place(space: ShingleSpace, members: DataFrame, sets: SizedTable) -> DataFrame:
    """Run one partitioning level, emitting a row for each member's own cell and for each replica."""
    radius = float(space.radius) + _EPSILON
    shingles = F.col("shingles")
    min_distance = F.array_min("distances")
    pivots = materialize(_choose_pivots(space, members, sets), "region")
    with_distances = lookup(
        members, sets, pivots, how="inner", may_broadcast=False
    ).withColumn(
        "distances",
        F.transform("pivots", lambda pivot: jaccard_distance(shingles, pivot)),
    )

    # Pivot cells are 1-indexed. Cell 0 is the outlier cell, and its pivot is the empty set.
    primary_cell = F.when(
        min_distance <= CELL_RADIUS, F.array_position("distances", min_distance)
    ).otherwise(0)
    max_distance = F.least(min_distance + 2 * radius, F.lit(CELL_RADIUS + radius))
    nearby_cells = F.transform(
        "distances", lambda distance, i: F.when(distance <= max_distance, i + 1)
    )
    outlier_cell = F.when(min_distance > CELL_RADIUS - radius, 0)
    cell_indices = F.array_compact(F.array_append(nearby_cells, outlier_cell))

    def build_assignment(cell_index: Column) -> Column:
        pivot = F.coalesce(
            F.get("pivots", cell_index - 1), F.array().cast("array<long>")
        )
        added = F.array_except(shingles, pivot)
        removed = F.array_except(pivot, shingles)
        return F.struct(
            F.concat_ws("/", "region", cell_index.cast("string")).alias("cell"),
            (F.col("is_resident") & (cell_index == primary_cell)).alias("is_resident"),
            F.concat(added, removed).alias("differs"),
        )

    assignments = with_distances.select(
        "set_id",
        "n_copies",
        F.size(shingles).cast("long").alias("size"),
        F.col("n_members").alias("region_size"),
        F.inline(F.transform(cell_indices, build_assignment)),
    )
    return assignments.withColumn(
        "excess", space.excess(F.size("differs").cast("long"), F.col("size"))
    )


def _choose_pivots(
    space: ShingleSpace, members: DataFrame, sets: SizedTable
) -> DataFrame:
    """Return each region's `pivots` as an array of shingle sets."""
    # Pivots closer together than this would have replication windows that cover both cells.
    min_spacing = min(3 * float(space.radius), CELL_RADIUS)

    @F.arrow_udf("array<array<long>>")
    def compute_pivots(samples: pa.Array) -> pa.Array:
        centroids = [
            _compute_centroids(list(Ragged.of_lists(row.values).rows()), min_spacing)
            for row in samples
        ]
        pivots = Ragged.of_rows(
            [pivot for pivots in centroids for pivot in pivots]
        ).to_lists()
        offsets = lengths_to_offsets([len(pivots) for pivots in centroids])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pivots)

    # Downsample first to avoid skew: a large region then sends only about a sample's worth to one task.
    sample_key = F.xxhash64("region", "set_id") / 2.0**64 + 0.5
    is_candidate = F.col("is_resident") & (
        sample_key * F.col("n_residents") <= 4 * PIVOT_SAMPLE_SIZE
    )
    candidates = members.where(is_candidate).select("region", "set_id")
    sampled_ids = top_k(candidates, ["region"], [sample_key], PIVOT_SAMPLE_SIZE)
    ordered_sets = F.sort_array(F.collect_list(F.struct("position", "shingles")))[
        "shingles"
    ]
    sampled_sets = lookup(sampled_ids, sets, how="inner", may_broadcast=False)
    samples = sampled_sets.groupBy("region").agg(ordered_sets.alias("sample"))
    return samples.select("region", compute_pivots("sample").alias("pivots"))


def _compute_centroids(
    sample: list[np.ndarray], min_spacing: float
) -> list[np.ndarray]:
    """Cluster the sample and return one pivot per cluster: the shingles in at least half its sets.

    For edited copies, this recovers the original, which is closer to them than they are to each other.
    """
    pivots = []
    while sample:
        seed = sample[0]
        cluster = sample[:1]
        remaining = []
        for candidate in sample[1:]:
            n_shared = len(np.intersect1d(seed, candidate, assume_unique=True))
            is_near = (
                1 - n_shared / (len(seed) + len(candidate) - n_shared) <= min_spacing
            )
            (cluster if is_near else remaining).append(candidate)
        shingles, counts = np.unique(np.concatenate(cluster), return_counts=True)
        pivots.append(shingles[2 * counts >= len(cluster)])
        sample = remaining
    return pivots
