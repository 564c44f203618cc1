import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.functions.vectors import from_matrix
from halfstar.llm.neighbours import files
from halfstar.llm.neighbours.index import (
    EXHAUSTIVE_SEARCH,
    PermutationIndex,
    SearchParams,
    build_permutation_index,
)
from halfstar.llm.queries import nearest_neighbours
from halfstar.storage.scratch import create_local_df, to_scratch
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors, query_ids, k=10):
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        nearest = [
            i for i in np.argsort(distances, kind="stable").tolist() if i != query_id
        ][:k]
        rows += [
            (query_id, rank, i, distances[i]) for rank, i in enumerate(nearest, start=1)
        ]
    return rows


def make_vectors_df(spark, vectors):
    columns = {"vec_id": np.arange(len(vectors)), "embedding": from_matrix(vectors)}
    return to_scratch(spark.createDataFrame(pa.table(columns)))


def compute_recall(results, ground_truth):
    pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    return np.mean(
        [(query_id, vec_id) in pairs for query_id, _, vec_id, _ in ground_truth]
    )


@pytest.mark.usefixtures("as_if_large")
def test_search_handles_duplicate_vectors_across_many_shards_and_blocks(
    spark, output, monkeypatch
):
    monkeypatch.setattr(files, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(files, "SHARD_POSTINGS", 300)
    vectors = np.random.default_rng(0).normal(size=(3000, 16))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, vectors)
    build_permutation_index(vectors_df, output)

    index = PermutationIndex(output)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    ground_truth = exact_neighbours(vectors, range(0, 3000, 20))
    assert index.files.directory.frame.where("n_parts > 1").count() > 0
    assert index.files.shards.selectExpr("max(size(points))").first()[0] < 3 * 300
    costs = index.costs(queries_df).first()
    assert costs.n_scored < 150 * 3000 / 4 and costs.n_reranked < 200 * costs.n_queries
    assert (
        collect_sorted_rows(index.search(queries_df, reach=EXHAUSTIVE_SEARCH))
        == ground_truth
    )
    assert (
        compute_recall(collect_sorted_rows(index.search(queries_df)), ground_truth)
        > 0.95
    )


def test_scored_pairs_scale_subquadratically(spark, output):
    """The test vectors have low intrinsic dimensionality, like real embeddings."""
    rng, pair_counts = np.random.default_rng(0), []
    vectors = rng.normal(size=(32_000, 8)) @ rng.normal(size=(8, 64))
    vectors += 0.1 * rng.normal(size=vectors.shape)
    for n_rows in (8_000, 32_000):
        vectors_df = make_vectors_df(spark, vectors[:n_rows])
        index = build_permutation_index(vectors_df, output / str(n_rows))
        costs = index.costs(vectors_df.where("vec_id % 100 = 0")).first()
        assert costs.recall > 0.95
        pair_counts.append(costs.n_scored)
    results = collect_sorted_rows(index.search(vectors_df.where("vec_id % 100 = 0")))
    ground_truth = exact_neighbours(vectors, range(0, n_rows, 100))
    assert costs.recall == pytest.approx(compute_recall(results, ground_truth))
    assert pair_counts[1] <= 8 * pair_counts[0] and pair_counts[1] < 320 * 32_000 / 20


def test_dense_cluster_recall_is_high_for_queries_inside_and_outside(spark, output):
    vectors = np.random.default_rng(0).normal(size=(3000, 16))
    vectors[::3] = vectors[0] / 2 + 1e-3 * vectors[::3]
    vectors_df = make_vectors_df(spark, vectors)
    results = collect_sorted_rows(
        build_permutation_index(vectors_df, output).search(
            vectors_df.where("vec_id < 300")
        )
    )
    cluster_neighbours = [
        row for row in exact_neighbours(vectors, range(300)) if row[2] % 3 == 0
    ]
    assert (
        compute_recall(results, [row for row in cluster_neighbours if row[0] % 3 == 0])
        > 0.95
    )
    assert (
        compute_recall(results, [row for row in cluster_neighbours if row[0] % 3 != 0])
        > 0.9
    )


def test_search_matches_vectors_of_same_dimension(spark, output):
    rng = np.random.default_rng(0)
    rows = []
    ground_truth = []
    for dim, n_rows in ((2, 900), (3, 15), (5, 2), (7, 1)):
        vectors, offset = rng.normal(size=(n_rows, dim)), len(rows)
        neighbours = exact_neighbours(vectors, range(n_rows))
        ground_truth += [
            (offset + query_id, rank, offset + vec_id, score)
            for query_id, rank, vec_id, score in neighbours
        ]
        rows += enumerate(vectors.tolist(), start=offset)
    vectors_df = create_local_df(spark, rows, SCHEMA)
    index = build_permutation_index(vectors_df, output)
    results = collect_sorted_rows(index.search(vectors_df))
    assert (
        len(results) == len(ground_truth)
        and compute_recall(results, ground_truth) > 0.95
    )
    assert results[9000:] == ground_truth[9000:]
    assert (
        index.search(vectors_df.where("vec_id < 50"), 60, SearchParams(1, 0)).count()
        == 50 * 60
    )


def test_search_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark, output):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=4)]
    rows = with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    assert collect_sorted_rows(build_permutation_index(rows, output).search(rows)) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 2.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, 2.0),
    ]


@pytest.mark.parametrize("n_rows", [0, 1])
def test_search_returns_no_rows_without_other_vectors(spark, output, n_rows):
    single_row_df = create_local_df(spark, [(1, [1.0, 2.0])], SCHEMA)
    index = build_permutation_index(single_row_df.limit(n_rows), output)
    assert (
        index.search(single_row_df).count()
        == index.search(single_row_df.limit(0)).count()
        == 0
    )


def test_query_has_high_recall_and_exact_distances(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = collect_sorted_rows(nearest_neighbours(spark, large_dir))
    assert (
        compute_recall(results, exact_neighbours(vectors, range(0, len(vectors), 100)))
        > 0.95
    )
    for query_id, _, vec_id, score in results:
        assert abs(score - np.linalg.norm(vectors[query_id] - vectors[vec_id])) < 1e-12
