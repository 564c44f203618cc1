"""Run every corpus query and the pipeline against empty tables and tables containing nulls."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from halfstar.llm import queries
from halfstar.llm.tables import CORPUS_SCHEMAS
from halfstar.storage.scratch import create_local_df

REPEATED_TEXT = "over and out. " * 6
TABLES_WITH_NULLS = {
    "documents": [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, REPEATED_TEXT, None, None, None),
        (3, REPEATED_TEXT, None, None, None),
        (None, "no id", "en", "a", 5),
    ],
    "labels": [(1, 0, 1), (2, None, None), (3, 1, 0), (None, 1, 1), (99, 0, 0)],
    "pages": [(1, None, None), (None, "http://example.org/a/b", "<nav>x</nav>")],
    "embeddings": [(0, [1.0]), (1, [3.0]), (100, None), (200, [None]), (None, [2.0])],
}

# Expected row count per query for the tables above. The pipeline's count depends on its filters.
EXPECTED_ROW_COUNTS = {
    queries.token_stream: 5,
    queries.document_quality: 5,
    queries.page_quality: 2,
    queries.licence_report: 5,
    queries.bpe_round_trip: 5,
    queries.toxicity_scores: 5,
    queries.personal_data_report: 5,
    queries.exact_duplicates: 5,
    queries.near_duplicates: 5,
    queries.nearest_neighbours: 1,
    queries.source_mix: 5,
    queries.content_report: 5,
    queries.phrase_collocations: 1,
    corpus_pipeline.run: None,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since on tiny inputs each spends most of its time waiting."""
    empty_dir = tmp_path_factory.mktemp("empty")
    nulls_dir = tmp_path_factory.mktemp("nulls")
    for name, schema in CORPUS_SCHEMAS.items():
        for data_dir, rows in ((empty_dir, []), (nulls_dir, TABLES_WITH_NULLS[name])):
            create_local_df(spark, rows, schema).coalesce(1).write.parquet(
                f"{data_dir}/{name}.parquet"
            )

    def run_query(query, data_dir):
        return query(spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            query: [
                pool.submit(run_query, query, data_dir)
                for data_dir in (empty_dir, nulls_dir)
            ]
            for query in reversed(EXPECTED_ROW_COUNTS)
        }


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_handles_empty_tables_and_nulls(results, query):
    empty_result, nulls_result = (future.result() for future in results[query])
    assert (
        empty_result.num_rows == 0
        and empty_result.column_names == nulls_result.column_names
    )
    assert EXPECTED_ROW_COUNTS[query] in (None, nulls_result.num_rows)
