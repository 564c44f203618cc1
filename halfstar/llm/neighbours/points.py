"""Validate and deduplicate vectors into points, and compute exact distances between them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import WorkerResource, Ragged
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import top_k
from halfstar.storage.scratch import SizedTable, materialize, to_scratch


@dataclass(frozen=True)
class Points:
    """Deduplicated vectors: one row per distinct `embedding`, with its smallest id as `point`.

    `members` maps every `vec_id` to its point, so duplicate vectors are processed only once.
    """

    vectors: SizedTable
    members: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Points":
        """Build points, dropping rows with a null id or a null, all-zero or non-finite vector.

        Rows with the same id are deduplicated, keeping the smallest vector.
        """
        vectors_df = df.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
        is_zero = F.forall("embedding", lambda x: x == 0)
        vectors_df = vectors_df.where(F.isnotnull("vec_id") & is_finite & ~is_zero)
        vectors_df = vectors_df.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        hash_cols = {
            f"half_{seed}": F.xxhash64(F.lit(seed), "embedding") for seed in range(2)
        }
        vectors_df = to_scratch(vectors_df.withColumns(hash_cols))

        hash_groups = vectors_df.groupBy(*hash_cols).agg(
            F.min("vec_id").alias("point"), F.count("*").alias("n")
        )
        with_point_ids = lookup(
            vectors_df, materialize(hash_groups.where("n > 1").drop("n"), *hash_cols)
        )
        with_point_ids = with_point_ids.withColumn(
            "point", F.coalesce("point", "vec_id")
        )
        distinct_vectors = materialize(
            with_point_ids.where("point = vec_id").select("point", "embedding"), "point"
        )
        return cls(distinct_vectors, with_point_ids.select("point", "vec_id"))


def by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and its vectors as a matrix."""
    ragged = Ragged.of_lists(vectors)
    for dim in np.unique(ragged.lengths):
        rows = np.flatnonzero(ragged.lengths == dim)
        yield rows, ragged.take(rows).values.reshape(-1, dim)


def euclidean_distance(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between two vector columns of equal dimension."""

    @F.arrow_udf("double")
    def distance_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        distances = np.empty(len(left))
        for (rows, a), (_, b) in zip(by_length(left), by_length(right), strict=True):
            distances[rows] = _euclidean_distances(a, b)
        return pa.array(distances)

    return distance_udf(left_col, right_col)


def brute_force_knn(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the `k` nearest other points for each `query` in one full scan. `queries` must be small."""
    query_ids = queries["point"].to_numpy()
    embeddings = queries["embedding"].combine_chunks()
    queries_by_dim = {
        matrix.shape[1]: (query_ids[rows], matrix)
        for rows, matrix in by_length(embeddings)
    }
    shared_queries = WorkerResource(vectors.sparkSession, lambda: queries_by_dim)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for rows, matrix in by_length(batch["embedding"]):
                point_ids = batch["point"].to_numpy()[rows]
                for query_id, query_vector in zip(
                    *shared_queries.get().get(matrix.shape[1], ()), strict=True
                ):
                    scores = _euclidean_distances(matrix, query_vector)
                    top_indices = np.argpartition(scores, min(k, len(scores) - 1))[
                        : k + 1
                    ]
                    results.append(
                        (
                            np.full(len(top_indices), query_id),
                            point_ids[top_indices],
                            scores[top_indices],
                        )
                    )
            if results:
                columns = map(np.concatenate, zip(*results, strict=True))
                yield pa.record_batch(list(columns), ["query", "point", "score"])

    candidates = vectors.mapInArrow(
        search_partition, "query long, point long, score double"
    )
    return top_k(
        candidates.where("query != point"), ["query"], ["score", "point"], k
    ).drop("position")


def _euclidean_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=1))
