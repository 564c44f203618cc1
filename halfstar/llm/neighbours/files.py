"""Storage of the pivots' inverted files (posting lists), and routing of queries to them.

A posting is a point id and its pivot permutation; vectors are not copied into the files. Files are
packed into shards of bounded size, and large files are split across several shards. The shards are
stored bucketed, so a search shuffles the queries but never the index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Ragged, concatenated_ranges
from halfstar.llm.neighbours.pivots import (
    MAX_PIVOTS,
    POSTINGS_PER_POINT,
    PIVOT_DTYPE,
    footrule_distances,
)
from halfstar.operators.joins import lookup, get_shuffle_partitions
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import SizedTable, materialize, measure_table, to_scratch

SHARD_POSTINGS = 16_384
PARTS_PER_SHARD = 4
# Each shard processes its queries in blocks of about this size.
BLOCK_QUERIES = 1024

_LAYOUT_FILE = "files.json"
_SHARD_SCHEMA = (
    "shard long, files array<long>, points array<long>, orders array<binary>"
)
_CANDIDATE_SCHEMA = "query long, point long, footrule long"


@dataclass(frozen=True)
class InvertedFiles:
    """The stored `shards`, and a `directory` table with each file's `size` and `n_parts`."""

    shards: DataFrame
    directory: SizedTable
    n_shards: int
    n_buckets: int

    @classmethod
    def write(cls, encoded_points: DataFrame, folder: Folder) -> "InvertedFiles":
        """Write a (`point`, `order`) posting to each of the point's `files`."""
        postings = encoded_points.select(
            "point", "order", F.explode("files").alias("file")
        )
        n_parts = F.ceil(F.count("*") * PARTS_PER_SHARD / SHARD_POSTINGS).alias(
            "n_parts"
        )
        directory = postings.groupBy("file").agg(F.count("*").alias("size"), n_parts)
        directory = measure_table(
            (folder / "directory").write(directory), "file", total=F.sum("size")
        )
        n_buckets = get_shuffle_partitions(folder.spark)
        n_shards = max(
            math.ceil((directory.stats["total"] or 0) / SHARD_POSTINGS), n_buckets
        )

        shard = _assign_shard(F.pmod(F.xxhash64("point"), "n_parts"), n_shards)
        sharded_postings = lookup(postings, directory).withColumn("shard", shard)
        sorted_postings = F.sort_array(
            F.collect_list(F.struct("file", "point", "order"))
        ).alias("all")
        packed_shards = (
            sharded_postings.repartition(n_buckets, "shard")
            .groupBy("shard")
            .agg(sorted_postings)
            .selectExpr(
                "shard",
                "all.file AS files",
                "all.point AS points",
                "all.order AS orders",
            )
        )
        shards = (folder / "shards").write_buckets(packed_shards, n_buckets, "shard")
        folder.write_json(_LAYOUT_FILE, {"n_shards": n_shards, "n_buckets": n_buckets})
        return cls(shards, directory, n_shards, n_buckets)

    @classmethod
    def read(cls, folder: Folder) -> "InvertedFiles":
        layout = folder.read_json(_LAYOUT_FILE)
        shards = (folder / "shards").read_buckets(
            _SHARD_SCHEMA, layout["n_buckets"], "shard"
        )
        return cls(
            shards, measure_table((folder / "directory").read(), "file"), **layout
        )

    def shortlist(
        self, queries: DataFrame, max_footrule: int, at_least: int
    ) -> DataFrame:
        """Return every `point` in a `query`'s `files` that is within `max_footrule` of its `order`.

        If fewer than `at_least` qualify, the next best candidates are added, including ties.
        """
        part = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        part_reads = self._reads(queries).withColumn("part", part)
        requests = part_reads.groupBy(
            "query", _assign_shard(F.col("part"), self.n_shards).alias("shard")
        )
        requests = to_scratch(requests.agg(F.collect_set("file").alias("wanted")))

        n_blocks = F.ceil(F.count("*") / BLOCK_QUERIES).alias("n_blocks")
        blocks = (
            lookup(
                requests, materialize(requests.groupBy("shard").agg(n_blocks), "shard")
            )
            .join(queries.select("query", "order"), "query")
            .repartition(self.n_buckets, "shard")
            .groupBy("shard", F.pmod(F.xxhash64("query"), "n_blocks").alias("block"))
            .agg(F.collect_list(F.struct("query", "order", "wanted")).alias("visits"))
        )
        joined = blocks.join(self.shards.hint("merge"), "shard")
        candidates = joined.mapInArrow(
            partial(_search_shards, max_footrule, at_least), _CANDIDATE_SCHEMA
        )
        candidates = candidates.selectExpr(
            "*", "rank() OVER (PARTITION BY query ORDER BY footrule) place"
        )
        is_shortlisted = (F.col("footrule") <= max_footrule) | (
            F.col("place") <= at_least
        )
        return candidates.where(is_shortlisted).select("query", "point")

    def n_postings_read(self, queries: DataFrame) -> int:
        return self._reads(queries).agg(F.zeroifnull(F.sum("size"))).first()[0]

    def _reads(self, queries: DataFrame) -> DataFrame:
        query_files = queries.select("query", F.explode("files").alias("file"))
        return lookup(query_files, self.directory, how="inner")


def _assign_shard(part: Column, n_shards: int) -> Column:
    return (F.pmod(F.xxhash64("file"), F.lit(n_shards)) + part) % n_shards


def _search_shards(
    max_footrule: int, at_least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(
            *batch.select(["files", "points", "orders", "visits"]).columns, strict=True
        ):
            candidates = [np.empty((3, 0), np.int64)]
            for query, points, distances in _scan_postings(
                *(cell.values for cell in row)
            ):
                kth_distance = np.sort(distances)[:at_least].max(initial=0)
                selected = np.flatnonzero(distances <= max(max_footrule, kth_distance))
                candidates.append(
                    [
                        np.full(len(selected), query),
                        points[selected],
                        distances[selected],
                    ]
                )
            yield pa.record_batch(
                list(np.hstack(candidates)), ["query", "point", "footrule"]
            )


def _scan_postings(
    files: pa.Array, points: pa.Array, permutations: pa.Array, requests: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each request to a shard, yield the query, the points in its files, and their footrules.

    To avoid duplicates, a point is emitted only from the first of the query's files that has it.
    """
    files, points = files.to_numpy(), points.to_numpy()
    permutation_bytes, offsets = Ragged.of_bytes(permutations)
    permutations = Ragged(
        permutation_bytes.view(PIVOT_DTYPE), offsets // PIVOT_DTYPE.itemsize
    )
    rank_by_pivot = np.full(MAX_PIVOTS, MAX_PIVOTS, np.int32)
    for request in requests.to_pylist():
        starts, stops = (
            np.searchsorted(files, request["wanted"], side)
            for side in ("left", "right")
        )
        matches = concatenated_ranges(starts, stops - starts)
        query_permutation = np.frombuffer(request["order"], PIVOT_DTYPE)
        if not len(matches):
            continue
        rank_by_pivot[query_permutation] = np.arange(len(query_permutation))
        ranks = rank_by_pivot[permutations.take(matches).values].reshape(
            len(matches), -1
        )
        is_first = (
            ranks[:, :POSTINGS_PER_POINT].min(axis=1)
            == rank_by_pivot[files[matches] % MAX_PIVOTS]
        )
        rank_by_pivot[query_permutation] = MAX_PIVOTS
        yield request["query"], points[matches[is_first]], footrule_distances(
            ranks[is_first]
        )
