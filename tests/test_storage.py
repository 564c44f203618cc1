from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from halfstar.storage.incremental import AppendTable, KeyedTable
from halfstar.storage.scratch import (
    RELEASE_SHUFFLES_SETTING,
    materialize,
    measure_table,
    cleanup_shuffle_files,
    scratch_scope,
    get_shared_folder,
    create_local_df,
)
from halfstar.storage.versions import (
    NoPublishedVersionError,
    Versions,
    publish_table,
    read_published,
)
from tests.helpers import (
    SimulatedStop,
    counting_rows,
    collect_sorted_rows,
    inject_write_failure,
)

SCHEMA = "key long, value string"


def test_failed_publish_keeps_previous_version_current(spark, output, monkeypatch):
    with pytest.raises(NoPublishedVersionError):
        Versions(output).current()
    publish_table(output, "numbers", spark.range(2))
    inject_write_failure(monkeypatch, "/numbers")
    with pytest.raises(SimulatedStop):
        publish_table(output, "numbers", spark.range(3))
    assert read_published(spark, output.path, "numbers").count() == 2
    publish_table(output, "numbers", spark.range(4))
    assert read_published(spark, output.path, "numbers").count() == 4


def test_publish_preserves_unrelated_files(spark, output):
    notes_path = Path(output.path) / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("mine")
    publish_table(output, "numbers", spark.range(1))
    assert notes_path.read_text() == "mine"


def test_publish_once_writes_only_when_tag_is_changed_or_empty(output):
    written = []
    for tag in ("a", "a", "b", "a", "", ""):
        Versions(output).publish_once(
            tag, lambda folder: written.append(Path(folder.path).name)
        )
    assert written == ["v000001-a", "v000002-b", "v000003-a", "v000004", "v000005"]


def test_append_is_idempotent_per_batch_tag(spark, output):
    table = AppendTable(output, SCHEMA)
    assert table.read().count() == 0
    for tag in ("batch-0", "batch-0", "batch-1", "batch-0"):
        table.append(create_local_df(spark, [(1, tag)], SCHEMA), tag)
    assert collect_sorted_rows(table.read()) == [(1, "batch-0"), (1, "batch-1")]
    assert len(table.compact()) == 2 and table.compact() == []
    table.append(create_local_df(spark, [(1, "again")], SCHEMA), "batch-1")
    assert collect_sorted_rows(table.read()) == [(1, "batch-0"), (1, "batch-1")]


def test_upserts_replace_all_rows_per_key_across_compactions(spark, output, set_conf):
    table = KeyedTable(output, SCHEMA, ["key"])
    batches = [
        [(1, "a"), (2, "a"), (2, "b")],
        [(2, "c"), (3, "c"), (3, "d")],
        [(3, "e")],
        [(1, "f"), (4, "f")],
        [],
        [(4, "g")],
    ]
    expected = []
    for batch_number, batch in enumerate(batches, start=1):
        set_conf("spark.sql.shuffle.partitions", batch_number)
        table.upsert(create_local_df(spark, batch, SCHEMA))
        if batch_number == 4:
            superseded = table.compact()
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert collect_sorted_rows(table.read()) == sorted(expected)
    assert [Path(path).parent.name for path in superseded] == [
        f"v00000{n}" for n in range(1, 5)
    ]
    assert not any(
        path in file for path in superseded for file in table.read().inputFiles()
    )


def test_upsert_does_not_read_or_rewrite_large_table(spark, output):
    table = KeyedTable(output, SCHEMA, ["key"])
    table.replace(spark.range(300_000).selectExpr("id AS key", "'old' AS value"))
    with counting_rows(spark) as metrics:
        for key in range(4):
            table.upsert(create_local_df(spark, [(key, "new")], SCHEMA))
    assert (metrics.read, metrics.written) == (0, 4)
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 4),
        ("old", 299_996),
    ]


def test_size_estimate_includes_strings_and_arrays(spark):
    df = spark.range(100).select(
        "id",
        F.repeat(F.lit("x"), 1000).alias("text"),
        F.array_repeat("id", 500).alias("numbers"),
    )
    table = materialize(df, "id", largest=F.max("id"))
    assert (table.n_rows, table.stats["largest"]) == (100, 99)
    assert 500_000 < table.n_bytes == measure_table(df, "id").n_bytes < 510_000
    assert table.select().n_bytes < 10_000


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_table = materialize(spark.range(2))
    with scratch_scope():
        scratch_path = Path(materialize(spark.range(3)).scratch.path)
        assert scratch_path.exists() and scratch_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_path.exists()
    assert outer_table.frame.count() == 2


def test_discarding_measured_table_preserves_source_data(spark, output):
    measure_table(output.write(spark.range(3))).discard()
    assert output.read().count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "conf, n_collections", [({}, 1), ({RELEASE_SHUFFLES_SETTING: "false"}, 0)]
)
def test_forced_garbage_collection_can_be_disabled(conf, n_collections):
    session = Mock(conf=conf)
    cleanup_shuffle_files(session)
    assert session._jvm.System.gc.call_count == n_collections
