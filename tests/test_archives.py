"""Tests for archive ingestion using synthetic archives, some intentionally corrupted."""

import zipfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from halfstar.plans import archive_ingest
from halfstar.plans.archive_ingest import IngestedArchives, ingest_archives
from halfstar.queries import loading
from halfstar.sources.archive_folders import (
    ArchiveFolder,
    ArchiveOptions,
    archive_id_per_series,
    export_archives,
)
from halfstar.sources.archives import UnpackedArchives, describe_archives
from halfstar.sources.tables import TABLE_SCHEMAS
from halfstar.storage.scratch import create_local_df
from halfstar.storage.versions import read_published
from tests import brute_force
from tests.helpers import (
    DAY,
    SimulatedStop,
    counting_rows,
    collect_sorted_rows,
    inject_write_failure,
    make_zip,
)


def make_archives_df(spark, *contents):
    rows = [
        (archive_id, "upload.zip", content)
        for archive_id, content in enumerate(contents, start=1)
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["rating_archives"])


def test_member_lines_match_reference(spark, data_dir, output):
    lines_df = loading.archive_member_lines(spark, data_dir, output.path)
    assert collect_sorted_rows(lines_df) == brute_force.read_archive_lines(data_dir)
    archives = brute_force.read_archive_members(data_dir)
    unreadable = [
        (key,) for key, (_, members) in sorted(archives.items()) if members is None
    ]
    assert (
        collect_sorted_rows(
            read_published(spark, output.path, "unreadable"), "archive_id"
        )
        == unreadable
    )


def test_manifest_matches_reference(spark, data_dir):
    expected, first_id_by_content = [], {}
    for archive_id, (content, members) in sorted(
        brute_force.read_archive_members(data_dir).items()
    ):
        counts = []
        for name in ("ratings.dat", "movies.dat"):
            line_counts = [
                len(lines)
                for path, lines in (members or {}).items()
                if path.endswith(name)
            ]
            counts.append(sum(line_counts) if line_counts else None)
        status = (
            "unreadable"
            if members is None
            else "incomplete" if None in counts else "ok"
        )
        expected.append(
            (
                archive_id,
                len(content),
                status,
                *counts,
                first_id_by_content.get(content),
            )
        )
        first_id_by_content.setdefault(content, archive_id)
    assert collect_sorted_rows(loading.archive_manifest(spark, data_dir)) == expected


def test_ingest_matches_reference_and_quarantines_rejected_records(
    spark, data_dir, output
):
    expected = [
        (*row[:5], date(1970, 1, 1) + timedelta((row[4] + DAY // 2) // DAY), *row[5:])
        for row in brute_force.parse_archive_ratings(data_dir)
    ]
    assert collect_sorted_rows(
        loading.archive_ingest(spark, data_dir, output.path)
    ) == sorted(expected)

    quarantine_df = loading.archive_quarantine(spark, data_dir, output.path).drop(
        "reason"
    )
    archives = brute_force.read_archive_members(data_dir)
    unreadable = [
        (key,) for key, (_, members) in sorted(archives.items()) if members is None
    ]
    assert (
        collect_sorted_rows(quarantine_df.where("member IS NULL"), "archive_id")
        == unreadable
    )
    assert collect_sorted_rows(
        quarantine_df.dropna()
    ) == brute_force.get_rejected_archive_lines(data_dir)


@pytest.mark.usefixtures("as_if_large")
def test_large_archive_is_parsed_by_multiple_tasks(spark):
    lines = [f"{i}::é" for i in range(100_000)] + ["x" * 100_000, "", "last"]
    actual = UnpackedArchives(
        make_archives_df(spark, make_zip({"movies.dat": "\r\n".join(lines)}))
    ).lines()
    actual = (
        actual.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("line_no")
    )
    assert actual.line.tolist() == lines
    assert actual.line_no.tolist() == list(range(1, len(lines) + 1))
    assert actual.task.nunique() > 1


def test_entries_with_duplicate_paths_keep_all_lines(spark):
    archives_df = make_archives_df(
        spark, make_zip([("ratings.dat", "a\nb\nc"), ("ratings.dat", "d\n")])
    )
    lines_df = UnpackedArchives(archives_df).lines()
    assert collect_sorted_rows(lines_df, "line_no", "line") == list(
        enumerate("abcd", start=1)
    )
    assert describe_archives(archives_df).first().n_rating_lines == 4


def test_archive_ids_are_derived_from_file_names(spark, tmp_path):
    expected_ids = {
        "export-00042.zip": 42,
        "-5.zip": -5,
        "a b+%41 7.ZIP": 7,
        "a-2021-01.zip": 202101,
    }
    (tmp_path / "year=2020").mkdir()
    for name in (
        *expected_ids,
        "latest.zip",
        "notes.txt",
        ".8.zip",
        "year=2020/export-00042.zip",
    ):
        (tmp_path / name).write_bytes(b"" if name == "-5.zip" else b"x")
    folder = ArchiveFolder(spark, str(tmp_path))
    outcomes_df = folder.unpack(folder.files()).outcomes()
    assert outcomes_df.count() == len(expected_ids) + 1
    actual_ids = dict(collect_sorted_rows(outcomes_df, "file_name", "archive_id"))
    assert actual_ids.pop("latest.zip") < 0
    assert actual_ids == expected_ids


def test_distinct_exports_load_regardless_of_name_and_size(tmp_path, output, set_conf):
    set_conf("spark.sql.sources.binaryFile.maxLength", "1000")
    sizes = {
        "export-2020-01.zip": 5,
        "export-2021-01.zip": 7,
        "eu-1.zip": 3,
        "us-1.zip": 20_000,
    }
    for name, size in sizes.items():
        members = {"ratings.dat": f"{size}::1::4::0\n" * size}
        (tmp_path / name).write_bytes(make_zip(members, zipfile.ZIP_STORED))
    options = ArchiveOptions(archive_id_per_series, stream_large=True)
    loaded = ingest_archives(str(tmp_path), output, options)
    assert loaded.ratings().select("archive_id").distinct().count() == len(sizes)
    counts_df = loaded.ratings().groupBy("user_id").count()
    assert collect_sorted_rows(counts_df) == sorted(
        (size, size) for size in sizes.values()
    )
    assert loaded.quarantine().count() == 0


def write_export(path, n_ratings):
    lines = "".join(f"{user}::{user}::4::0\n" for user in range(n_ratings))
    path.write_bytes(make_zip({"ratings.dat": lines}, zipfile.ZIP_STORED))


def test_ingests_from_hadoop_only_filesystem(spark, tmp_path, output):
    write_export(tmp_path / "export +%41 1.zip", 3)
    (tmp_path / "export-2.zip").write_bytes(b"")
    mount_key = "fs.viewfs.mounttable.uploads.link./inbox"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    loaded = ingest_archives("viewfs://uploads/inbox/", output)
    assert collect_sorted_rows(loaded.ratings(), "archive_id", "user_id") == [
        (1, 0),
        (1, 1),
        (1, 2),
    ]
    assert collect_sorted_rows(loaded.quarantine(), "file_name") == [("export-2.zip",)]


def test_archive_ids_are_deduplicated_within_and_across_loads(
    tmp_path, output, monkeypatch
):
    monkeypatch.setattr(archive_ingest, "FILES_PER_LOAD", 3)
    (tmp_path / "a-broken-7.zip").write_bytes(b"x")
    for name, size in {
        "export-7": 5,
        "export-fixed-7": 6,
        "later-7": 7,
        "same-7": 5,
    }.items():
        write_export(tmp_path / f"{name}.zip", size)
    loaded = ingest_archives(str(tmp_path), output)
    assert len(loaded.loads) == 2
    assert collect_sorted_rows(loaded.ratings().groupBy("archive_id").count()) == [
        (7, 5)
    ]
    assert collect_sorted_rows(loaded.quarantine(), "file_name", "reason")[1:] == [
        ("export-fixed-7.zip", "archive_id_taken"),
        ("later-7.zip", "archive_id_taken"),
        ("same-7.zip", "repeated_archive_id"),
    ]


def test_large_file_is_quarantined_until_streaming_is_enabled(tmp_path, output):
    write_export(tmp_path / "1.zip", 2)
    write_export(tmp_path / "2.zip", 500)
    loaded = ingest_archives(
        str(tmp_path), output, ArchiveOptions(max_whole_bytes=1000)
    )
    assert loaded.ratings().count() == 2
    assert collect_sorted_rows(loaded.quarantine(), "file_name", "reason") == [
        ("2.zip", "too_large")
    ]
    assert (
        ingest_archives(str(tmp_path), output, ArchiveOptions(max_whole_bytes=1000))
        == loaded
    )

    streaming_options = ArchiveOptions(max_whole_bytes=1000, stream_large=True)
    loaded = ingest_archives(str(tmp_path), output, streaming_options)
    assert (loaded.ratings().count(), loaded.quarantine().count()) == (502, 0)


def test_unpack_reads_only_selected_files(spark, tmp_path):
    for archive_id in range(40):
        write_export(tmp_path / f"{archive_id}.zip", 1)
    folder = ArchiveFolder(spark, str(tmp_path))
    selected_df = folder.files().where("archive_id < 3")
    selected_df = create_local_df(
        spark, selected_df.collect(), selected_df.schema.toDDL()
    )
    with counting_rows(spark) as metrics:
        folder.unpack(selected_df)
    assert metrics.read == 3


def test_movie_update_rewrites_only_affected_bucket(tmp_path, output):
    write_export(tmp_path / "1.zip", 4000)
    before = ingest_archives(str(tmp_path), output)
    (tmp_path / "2.zip").write_bytes(make_zip({"movies.dat": "7::Seven::A"}))
    after = ingest_archives(str(tmp_path), output)
    assert len(after.parts) == archive_ingest.N_FILM_BUCKETS
    assert len(after.parts - before.parts) == 1
    assert collect_sorted_rows(after.ratings().groupBy("title").count()) == [
        (None, 3999),
        ("Seven", 1),
    ]


def test_existing_ratings_are_rewritten_only_when_their_movies_change(tmp_path, output):
    def ingest_new_archive(archive_id, movie_lines):
        members = {"ratings.dat": f"1::{archive_id}::4::0", "movies.dat": movie_lines}
        (tmp_path / f"{archive_id}.zip").write_bytes(make_zip(members))
        return set(ingest_archives(str(tmp_path), output).ratings().inputFiles())

    first_files = ingest_new_archive(1, "1::One::A")
    second_files = ingest_new_archive(2, "2::Two::A\n1::One::A")
    assert first_files < second_files
    assert second_files & ingest_new_archive(3, "2::Renamed::A") == first_files
    ratings_df = IngestedArchives.current(output).ratings()
    assert collect_sorted_rows(ratings_df, "item_id", "title") == [
        (1, "One"),
        (2, "Renamed"),
        (3, None),
    ]


def test_export_archives_is_idempotent(spark, output):
    first_export = export_archives(make_archives_df(spark, b"a", b""), output)
    assert export_archives(make_archives_df(spark, b"a", b""), output) == first_export
    assert {"1.zip", "2.zip"} < set(first_export.children())
    assert export_archives(make_archives_df(spark, b"b", b""), output) != first_export


def test_file_arriving_during_load_is_deferred(spark, tmp_path):
    (tmp_path / "1.zip").write_bytes(b"x")
    folder = ArchiveFolder(spark, str(tmp_path))
    (tmp_path / "2.zip").write_bytes(b"x")
    for df in (folder.files(), folder.unpack(folder.files()).outcomes()):
        assert collect_sorted_rows(df, "archive_id") == [(1,)]


def test_archives_are_loaded_exactly_once_across_reruns_and_failures(
    spark, tmp_path, output, monkeypatch
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    first_zip = make_zip(
        {"ratings.dat": "1::10::4::0\nbroken\n", "movies.dat": "10::Old::A\nx::?::?"}
    )
    (inbox / "export-1.zip").write_bytes(first_zip)
    (inbox / "export-2.zip").write_bytes(b"")
    loaded = ingest_archives(str(inbox), output)
    assert collect_sorted_rows(loaded.ratings(), "archive_id", "user_id", "title") == [
        (1, 1, "Old")
    ]
    assert ingest_archives(str(inbox), output) == loaded

    (inbox / "again-1.zip").write_bytes(first_zip)
    (inbox / "again-2.zip").write_bytes(make_zip({"ratings.dat": "5::10::1::0"}))
    (inbox / "export-3.zip").write_bytes(
        make_zip({"ratings.dat": "2::11::3::0", "movies.dat": "10::New::B"})
    )
    for table in ("/movie_lines", "/catalogue"):
        inject_write_failure(monkeypatch, table)
        with pytest.raises(SimulatedStop):
            ingest_archives(str(inbox), output)
        assert IngestedArchives.current(output).ratings().count() == 1

    loaded = ingest_archives(str(inbox), output)
    ratings = collect_sorted_rows(loaded.ratings(), "archive_id", "user_id", "title")
    assert ratings == [(1, 1, "New"), (2, 5, "New"), (3, 2, None)]
    assert collect_sorted_rows(loaded.catalogue()) == [(10, "New", "B")]
    assert collect_sorted_rows(
        loaded.quarantine(), "archive_id", "file_name", "line", "reason"
    ) == [
        (1, None, "broken", "field_count"),
        (1, None, "x::?::?", "bad_id"),
        (1, "again-1.zip", None, "repeated_archive_id"),
        (2, "export-2.zip", None, "unreadable: BadZipFile: File is not a zip file"),
    ]
