"""Build a permutation index, calibrate its search parameters, and query it."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import WorkerResource
from halfstar.llm.neighbours.files import InvertedFiles
from halfstar.llm.neighbours.pivots import (
    MAX_PIVOTS,
    POSTINGS_PER_POINT,
    PIVOT_DTYPE,
    Pivots,
    footrule_distances,
    compute_pivot_radii,
)
from halfstar.llm.neighbours.points import Points, euclidean_distance, brute_force_knn
from halfstar.llm.training import hash_sample
from halfstar.operators.joins import lookup, repartition_by
from halfstar.operators.ordering import top_k
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import (
    SizedTable,
    materialize_and_cleanup,
    materialize,
    scratch_scope,
    create_local_df,
    to_scratch,
)
from halfstar.storage.versions import Versions

# For n points, PIVOT_SCALE * n ** PIVOT_POWER pivots are sampled, so inverted files grow far more
# slowly than the table. Pivots are sent to every task, so their size is capped at MAX_PIVOT_BYTES.
PIVOT_SCALE, PIVOT_POWER = 5, 0.6
MAX_PIVOT_BYTES = 64 << 20

# Search parameters are calibrated to achieve TARGET_RECALL on this many sampled points.
CALIBRATION_QUERIES = 128
TARGET_RECALL = 0.98
MAX_MEASURED_QUERIES = 1024

_DESCRIBE_BATCH_SIZE = 1024
_SEARCH_PARAMS_FILE = "reach.json"
_VECTOR_SCHEMA = "point long, embedding array<double>"
_COST_SCHEMA = """
    n_files long, max_footrule long, n_queries long, recall double, n_scored long, n_reranked long
"""


class SearchParams(NamedTuple):
    """The number of inverted files a query probes, and the footrule threshold for reranking."""

    n_files: int
    max_footrule: int


EXHAUSTIVE_SEARCH = SearchParams(MAX_PIVOTS, 2**31 - 1)


class PermutationIndex:
    """The latest published version of the index in a folder."""

    def __init__(self, output: Folder):
        version = Versions(output).current()
        self.reach = SearchParams(**version.read_json(_SEARCH_PARAMS_FILE))
        self.files = InvertedFiles.read(version)
        self._pivots = _read_pivots(version)
        self._vectors = (version / "vectors").read_buckets(
            _VECTOR_SCHEMA, self.files.n_buckets, "point"
        )
        self._members = (version / "members").read("point long, vec_id long")

    def search(
        self, queries: DataFrame, k: int = 10, reach: SearchParams | None = None
    ) -> DataFrame:
        """Return each valid query's approximate top `k`: `query_id`, `rank`, `vec_id` and `score`.

        Candidates are the rows with the query's dimension, excluding the one with the query's id.
        The score is the exact distance, and ties are broken by the smaller id. Pass
        `EXHAUSTIVE_SEARCH` as `reach` for an exact search.
        """

        def compute() -> DataFrame:
            query_points = Points.of(queries)
            nearest_points = self._nearest_points(
                query_points.vectors, k + 1, reach or self.reach
            )
            nearest_agg = F.collect_list(F.struct("score", "vec_id")).alias("nearest")
            neighbour_lists = (
                self._nearest_rows(nearest_points, k + 1)
                .groupBy("query")
                .agg(nearest_agg)
            )
            query_ids = query_points.members.toDF("query", "query_id")
            excluding_self = F.expr(
                "filter(sort_array(nearest), near -> near.vec_id != query_id)"
            )
            return (
                lookup(query_ids, materialize(neighbour_lists, "query"), how="inner")
                .select("query_id", F.posexplode(F.slice(excluding_self, 1, k)))
                .selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
            )

        return materialize_and_cleanup(queries.sparkSession, compute)

    @scratch_scope()
    def costs(
        self,
        queries: DataFrame,
        param_grid: Sequence[SearchParams] = (),
        k: int = 10,
        max_queries: int = MAX_MEASURED_QUERIES,
    ) -> DataFrame:
        """Measure `recall` and cost for each entry of `param_grid`, by default the calibrated one.

        Both are measured on `n_queries` distinct vectors, a sample of at most `max_queries`. Recall
        is relative to brute force, and is 1 if there are no true neighbours. `n_scored` counts the
        postings those queries read, and `n_reranked` the exact distances they require.
        """
        sample_queries = _sample_points(Points.of(queries).vectors, max_queries)
        ground_truth = materialize(
            brute_force_knn(self._vectors, sample_queries.frame.toArrow(), k)
        )
        rows = []
        for reach in param_grid or [self.reach]:
            encoded_queries = _prepare_queries(sample_queries, self._pivots, reach)
            candidates = materialize(
                self.files.shortlist(encoded_queries, reach.max_footrule, k + 1)
            )
            n_missed = ground_truth.frame.join(
                candidates.frame, ["query", "point"], "left_anti"
            ).count()
            recall = 1 - n_missed / max(ground_truth.n_rows, 1)
            cost_metrics = (
                self.files.n_postings_read(encoded_queries),
                candidates.n_rows,
            )
            rows.append((*reach, sample_queries.n_rows, recall, *cost_metrics))
        return create_local_df(queries.sparkSession, rows, _COST_SCHEMA)

    def _nearest_points(
        self, queries: SizedTable, k: int, reach: SearchParams
    ) -> DataFrame:
        """Rerank only the shortlisted points by exact distance, without shuffling stored vectors."""
        candidates = self._shortlists(queries, k, reach)
        query_vectors = queries.rename_key("query").select(
            F.col("embedding").alias("own")
        )
        partitioned = lookup(candidates, query_vectors).repartition(
            self.files.n_buckets, "point"
        )
        scored = partitioned.join(self._vectors.hint("merge"), "point").select(
            "query", "point", euclidean_distance("own", "embedding").alias("score")
        )
        return to_scratch(top_k(scored, ["query"], ["score", "point"], k))

    def _shortlists(
        self, queries: SizedTable, k: int, reach: SearchParams
    ) -> DataFrame:
        """Shortlist candidates. Queries with fewer than `k` fall back to probing all files."""
        encoded_queries = _prepare_queries(queries, self._pivots, reach)
        candidates = to_scratch(
            self.files.shortlist(encoded_queries, reach.max_footrule, k)
        )
        if reach.n_files >= MAX_PIVOTS:
            return candidates
        complete_ids = (
            candidates.groupBy("query")
            .count()
            .where(F.col("count") >= k)
            .select("query")
        )
        retry_queries = materialize(
            queries.frame.join(complete_ids.toDF("point"), "point", "left_anti"),
            "point",
        )
        if retry_queries.n_rows == 0:
            return candidates
        retry_candidates = self._shortlists(
            retry_queries, k, reach._replace(n_files=MAX_PIVOTS)
        )
        return candidates.join(complete_ids, "query").union(retry_candidates)

    def _nearest_rows(self, nearest_points: DataFrame, k: int) -> DataFrame:
        """Expand points to their rows. Only a point's `k` smallest ids can be in the top `k`."""
        duplicates = top_k(
            self._members.where("vec_id != point"), ["point"], ["vec_id"], k
        )
        duplicates = duplicates.groupBy("point").agg(
            F.collect_list("vec_id").alias("copies")
        )
        vec_ids = F.explode(
            F.coalesce(F.array_append("copies", F.col("point")), F.array("point"))
        )
        expanded = lookup(nearest_points, materialize(duplicates, "point")).withColumn(
            "vec_id", vec_ids
        )
        return top_k(expanded, ["query"], ["score", "vec_id"], k)


def build_permutation_index(
    vectors: DataFrame,
    output: Folder,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
) -> PermutationIndex:
    """Index every (`vec_id`, `embedding`) row that `Points` accepts, regardless of dimension.

    Only pivot selection and calibration use samples. Search parameters have no fixed cap: they are
    calibrated to achieve `target_recall` at `k`, up to an exhaustive search if the data requires it.
    """
    with scratch_scope(), Versions(output).publish() as version:
        points = Points.of(vectors)
        (version / "members").write(points.members)
        (version / "pivots").write(_sample_pivots(points.vectors))
        pivots = _read_pivots(version)
        partitioned = repartition_by(points.vectors.frame, "point")
        encoded_points = _describe(
            partitioned, lambda vectors: pivots.get().describe_points(vectors)
        )
        files = InvertedFiles.write(encoded_points, version)
        stored_vectors = (version / "vectors").write_buckets(
            partitioned, files.n_buckets, "point"
        )

        sample_queries = _sample_points(
            points.vectors, CALIBRATION_QUERIES
        ).frame.toArrow()
        ground_truth = materialize(
            brute_force_knn(stored_vectors, sample_queries, k), "point"
        )
        neighbours = lookup(stored_vectors, ground_truth, how="inner").toArrow()
        search_params = _calibrate_search_params(
            pivots.get(), sample_queries, neighbours, target_recall
        )
        version.write_json(_SEARCH_PARAMS_FILE, search_params._asdict())
    return PermutationIndex(output)


def _sample_points(points: SizedTable, limit: int) -> SizedTable:
    return materialize(
        hash_sample(points.frame, "point", points.n_rows, limit), "point"
    )


def _sample_pivots(points: SizedTable) -> DataFrame:
    """Sample pivots, hashing a different column so they are independent of the calibration sample."""
    n_within_budget = MAX_PIVOT_BYTES * points.n_rows // max(points.n_bytes, 1)
    n_pivots = min(
        math.ceil(PIVOT_SCALE * points.n_rows**PIVOT_POWER), n_within_budget, MAX_PIVOTS
    )
    sample = (
        hash_sample(points.frame, "embedding", points.n_rows, n_pivots)
        .toArrow()
        .sort_by("draw")
    )
    n_bytes = 8 * pc.list_value_length(sample["embedding"]).to_numpy().astype(np.int64)
    sample = sample.filter(np.cumsum(n_bytes) <= MAX_PIVOT_BYTES)
    radii = pa.array(compute_pivot_radii(sample["embedding"].combine_chunks()))
    return points.frame.sparkSession.createDataFrame(
        sample.append_column("horizon", radii)
    )


def _read_pivots(version: Folder) -> WorkerResource[Pivots]:
    pivots = Pivots.of((version / "pivots").read().toArrow().sort_by("point"))
    return WorkerResource(version.spark, lambda: pivots)


def _describe(
    points: DataFrame, encode_fn: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Replace `embedding` with `order` and `files`, and write the result to scratch storage."""

    @F.arrow_udf("order binary, files array<long>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _DESCRIBE_BATCH_SIZE):
                yield encode_fn(vectors.slice(start, _DESCRIBE_BATCH_SIZE))

    encoded = points.withColumn("embedding", encode_udf("embedding"))
    return to_scratch(encoded.select("*", "embedding.*").drop("embedding"))


def _prepare_queries(
    points: SizedTable, pivots: WorkerResource[Pivots], reach: SearchParams
) -> DataFrame:
    queries = points.rename_key("query").select("embedding").frame
    return _describe(
        queries, lambda vectors: pivots.get().describe_queries(vectors, reach.n_files)
    )


def _calibrate_search_params(
    pivots: Pivots, queries: pa.Table, neighbours: pa.Table, recall: float
) -> SearchParams:
    """Return the search parameters at which `queries` shortlist `recall` of their true `neighbours`.

    The allowed recall loss is split evenly between `n_files` and `max_footrule`.
    """

    def decode_permutations(encoded: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(buffer, PIVOT_DTYPE)
            for buffer in encoded.field("order").to_pylist()
        ]

    if not neighbours.num_rows:
        return EXHAUSTIVE_SEARCH
    encoded_queries = pivots.describe_queries(
        queries["embedding"].combine_chunks(), MAX_PIVOTS
    )
    ranks_by_query = dict(
        zip(
            queries["point"],
            map(np.argsort, decode_permutations(encoded_queries)),
            strict=True,
        )
    )
    encoded_neighbours = pivots.describe_points(
        neighbours["embedding"].combine_chunks()
    )
    pairs = zip(
        neighbours["query"], decode_permutations(encoded_neighbours), strict=True
    )
    pair_ranks = [ranks_by_query[query][permutation] for query, permutation in pairs]
    min_params = [
        (ranks[:POSTINGS_PER_POINT].min() + 1, footrule_distances(ranks[None])[0])
        for ranks in pair_ranks
    ]
    return SearchParams(
        *np.quantile(min_params, (1 + recall) / 2, axis=0, method="higher").tolist()
    )
