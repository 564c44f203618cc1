import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.llm.digest_index import DigestIndex
from halfstar.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import create_local_df
from tests.helpers import (
    SimulatedStop,
    assert_same_table,
    counting_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def make_batch_df(spark, texts_by_id):
    return create_local_df(spark, list(texts_by_id.items()), "doc_id long, text string")


def test_earlier_batches_take_precedence_across_failures_and_compaction(
    spark, output, monkeypatch
):
    first_batch = make_batch_df(spark, {1: "a", 2: "a", 3: "b", 4: "A"})
    expected = [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)]
    assert (
        collect_sorted_rows(
            DigestIndex(output, n_buckets=3).add(first_batch, "monday"),
            *DECISION_COLUMNS,
        )
        == expected
    )

    def fail_write(*_):
        raise SimulatedStop

    second_batch = make_batch_df(spark, {5: "a", 6: "c", 7: "a "})
    with monkeypatch.context() as patched, pytest.raises(SimulatedStop):
        patched.setattr(Folder, "write_json", fail_write)
        DigestIndex(output).add(second_batch, "tuesday")
    decisions_df = DigestIndex(output).add(second_batch, "tuesday")
    assert collect_sorted_rows(decisions_df, *DECISION_COLUMNS) == [
        (5, 2, 1, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
    ]

    index = DigestIndex(output)
    index.compact()
    assert (
        collect_sorted_rows(index.add(first_batch, "monday"), *DECISION_COLUMNS)
        == expected
    )
    assert collect_sorted_rows(
        index.drop_copies(make_batch_df(spark, {3: "b", 8: "c", 9: "d"}))
    ) == [(9, "d")]
    with index.table() as table:
        assert collect_sorted_rows(table, "keep_id") == [
            (2,),
            (3,),
            (4,),
            (6,),
            (7,),
            (9,),
        ]
    assert not [
        table for table in spark.catalog.listTables() if "digest_index" in table.name
    ]


def test_random_batches_match_in_memory_reference(spark, output):
    """The last batch reuses the first batch's tag to simulate a rerun with different rows."""
    rng = random.Random(0)
    index = DigestIndex(output, n_buckets=3)
    reference_index = {}
    for batch_number, tag in enumerate("abca"):
        ids = rng.sample(range(1000 * batch_number, 1000 * batch_number + 1000), 150)
        texts = {
            doc_id: rng.choice([None, "", *map(str, range(200))]) for doc_id in ids
        }
        expected = []
        for doc_id in sorted(ids):
            text = texts[doc_id] or ""
            group = [other_id for other_id in ids if (texts[other_id] or "") == text]
            first_seen_tag, keep_id = reference_index.setdefault(
                text, (tag, max(group))
            )
            keep_id = max(group) if first_seen_tag == tag else keep_id
            digest = hashlib.sha256(text.encode()).hexdigest()
            expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
        assert (
            collect_sorted_rows(index.add(make_batch_df(spark, texts), tag)) == expected
        )
    with index.table() as table:
        assert table.count() == len(reference_index)


def test_adding_batch_scans_index_once(spark, output):
    index = DigestIndex(output)
    index.add(spark.range(50_000).selectExpr("id AS doc_id", "string(id) AS text"))
    with counting_rows(spark) as row_counts:
        decisions_df = index.add(
            make_batch_df(spark, {n: str(n) for n in range(49_900, 50_100)})
        )
        assert decisions_df.where("kept").count() == 100
    assert 50_000 <= row_counts.read < 52_000 and row_counts.shuffled < 1_000


def test_index_is_bucketed_sorted_and_not_shuffled(spark, output, capsys):
    index = DigestIndex(output, n_buckets=4)
    docs_df = spark.range(500).selectExpr("id AS doc_id", "string(id) AS text")
    index.add(docs_df)
    files = list(Path(output.path).glob("*/digests/*.parquet"))
    assert len(files) == 4
    for file in files:
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)

    with index.table() as table:
        incoming_df = docs_df.select(F.unhex(F.sha2("text", 256)).alias("digest"))
        plan = get_physical_plan(
            index.merge_join(incoming_df, table, "left_anti"), capsys
        )
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_lookup_sorts_only_incoming_batch_and_appended_versions(spark, output, capsys):
    def count_sorts_and_shuffles():
        with index.with_entries(probe_df) as joined_df:
            plan = get_physical_plan(joined_df, capsys)
            assert (
                joined_df.where("keep_id = id").count()
                == joined_df.dropna().count()
                == n_indexed
            )
        return plan.count("Sort ["), plan.count("Exchange")

    index = DigestIndex(output, n_buckets=4)
    operator_counts = []
    probe_df = spark.range(2000).selectExpr(
        "id", "unhex(sha2(string(id), 256)) AS digest"
    )
    for n_indexed in (500, 1000, 1500):
        index.add(
            spark.range(n_indexed).selectExpr("id AS doc_id", "string(id) AS text")
        )
        operator_counts.append(count_sorts_and_shuffles())
    index.compact()
    assert len(list(Path(output.path).glob("v000004/digests/*.parquet"))) == 4
    assert [*operator_counts, count_sorts_and_shuffles()] == [
        (1, 1),
        (1, 1),
        (2, 1),
        (1, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows(odd_docs, output):
    index = DigestIndex(output)
    assert collect_sorted_rows(index.add(odd_docs), *DECISION_COLUMNS) == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (2, 2, 3, True),
        (3, 4, 3, False),
        (4, 4, 3, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (6, 6, 1, True),
    ]
    deduplicated_df = index.drop_copies(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
        (5,),
        (6,),
        (6,),
    ]


def test_handles_empty_batch(no_docs, output):
    assert DigestIndex(output).drop_copies(no_docs).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(EXACT_DUPLICATES_SQL, medium_dir)
    assert_same_table(exact_duplicates(spark, medium_dir).toArrow(), expected)
