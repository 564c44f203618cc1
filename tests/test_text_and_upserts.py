"""Tests for text ingestion and upserts. The malformed lines are synthetic."""

from datetime import datetime

import pytest

from halfstar.plans.text_load import load_movie_lines, load_rating_lines
from halfstar.plans.upserts import Catalogue, CurrentRatings
from halfstar.queries.loading import RATING_UPSERT_SQL
from halfstar.sources.tables import (
    FEED_SCHEMA,
    LINE_SCHEMA,
    MOVIE_SCHEMA,
    RATING_SCHEMA,
    read_table,
)
from halfstar.sources.text import read_lines, read_numbered_lines
from halfstar.storage.scratch import create_local_df
from halfstar.storage.versions import read_published
from tests.helpers import (
    SimulatedStop,
    assert_same_table,
    counting_rows,
    collect_sorted_rows,
    run_sql,
    inject_write_failure,
)


def test_rating_load_is_idempotent_and_quarantines_malformed_lines(
    spark, tmp_path, output
):
    input_path = tmp_path / "ratings.dat"
    input_path.write_bytes(
        b"1::10::4.5::100\r\n2::20::x::5\n\n3::30::1::7\r4::40::1::7\n1::10::4.5::100"
    )
    for _ in range(2):
        load_rating_lines(read_lines(spark, str(input_path)), output)
    loaded_df = read_published(spark, output.path, "ratings")
    assert (
        collect_sorted_rows(loaded_df, "user_id", "item_id", "rating", "ts")
        == [(1, 10, 4.5, 100)] * 2
    )
    assert collect_sorted_rows(
        read_published(spark, output.path, "quarantine"), "line", "status"
    ) == [
        ("", "field_count"),
        ("2::20::x::5", "bad_value"),
        ("3::30::1::7\r4::40::1::7", "field_count"),
    ]


def test_text_round_trip_preserves_titles(spark, tmp_path, output):
    movies = [
        (1, '"Q" story: two (1999)', "Drama"),
        (2, " Später, 後 ", ""),
        (3, "T", "A::B"),
    ]
    input_path = tmp_path / "movies.dat"
    input_path.write_text(
        "\n".join("::".join(map(str, movie)) for movie in movies), "utf-8"
    )
    load_movie_lines(read_lines(spark, str(input_path)), output)
    loaded_df = read_published(spark, output.path, "movies")
    assert collect_sorted_rows(loaded_df, "item_id", "title", "genres") == movies


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "a.dat").write_text("".join(f"{number}\n" for number in range(1, 1001)))
    (tmp_path / "b.dat").write_text(
        "".join(f"{number}\n" for number in range(1001, 3001))
    )
    lines_df = read_numbered_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_id", "line") == [
        (number, str(number)) for number in range(1, 3001)
    ]


def test_upsert_keeps_latest_valid_rating_per_user_and_item(spark, output):
    initial_ratings = [
        (1, 1, 2.0, 10),
        (1, 1, 3.0, 10),
        (2, 1, 5.0, 10),
        (3, 1, 5.0, 10),
    ]
    events = [
        (7, 2, 1, 1.0, 10),
        (6, 2, 1, 4.0, 10),
        (8, 3, 1, 1.0, 9),
        (9, 4, 1, 1.0, 0),
    ]
    events = [
        (*event, datetime(2021, 1, 1)) for event in [*events, (10, 1, 1, None, 99)]
    ]
    current_ratings = CurrentRatings(output)
    current_ratings.load(create_local_df(spark, initial_ratings, RATING_SCHEMA))
    current_ratings.merge(create_local_df(spark, events * 2, FEED_SCHEMA))
    assert collect_sorted_rows(
        current_ratings.table.read(), "user_id", "rating", "event_id", "outcome"
    ) == [
        (1, 3.0, None, "kept"),
        (2, 1.0, 7, "updated"),
        (3, 5.0, None, "kept"),
        (4, 1.0, 9, "inserted"),
    ]
    assert collect_sorted_rows(
        current_ratings.quarantine.read(), "event_id", "reason"
    ) == [(10, "null_rating")]


def test_merge_result_is_independent_of_batching_and_retries(
    spark, odd_dir, output, monkeypatch
):
    feed_df = read_table(spark, odd_dir, "rating_feed")
    current_ratings = CurrentRatings(output)
    current_ratings.load(read_table(spark, odd_dir, "ratings"))
    current_ratings.merge(feed_df.where("event_id >= 150"))
    rows_before_failure = collect_sorted_rows(current_ratings.table.read())
    inject_write_failure(monkeypatch, "output/ratings/")
    with pytest.raises(SimulatedStop):
        current_ratings.merge(feed_df)
    assert collect_sorted_rows(current_ratings.table.read()) == rows_before_failure
    current_ratings.merge(feed_df.where("event_id < 200"))
    current_ratings.merge(feed_df)
    assert_same_table(
        current_ratings.table.read().toArrow(), run_sql(RATING_UPSERT_SQL, odd_dir)
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_merges_and_reads_do_not_shuffle_existing_rows(spark, output):
    def make_ratings(step, ts):
        columns = (
            "id AS user_id",
            "if(id % 3 = 0, 0, id % 999) AS item_id",
            "3D AS rating",
        )
        feed_columns = "id AS event_id", "timestamp_ntz'2021-01-01' AS received_at"
        return spark.range(0, 400_000, step).selectExpr(
            *columns, f"{ts}L AS ts", *feed_columns
        )

    current_ratings = CurrentRatings(output)
    current_ratings.load(make_ratings(1, ts=0))
    for ts in (1, 2):
        with counting_rows(spark) as row_counts:
            current_ratings.merge(make_ratings(20, ts))
        assert row_counts.written == 2 * 20_000 and row_counts.shuffled == 2 * 20_000
    with counting_rows(spark) as row_counts:
        assert collect_sorted_rows(
            current_ratings.table.read().groupBy("ts").count()
        ) == [(0, 380_000), (2, 20_000)]
    assert row_counts.shuffled < 100


def test_catalogue_merge_is_safe_to_retry_and_replay(spark, output, monkeypatch):
    movies = [(1, "A", None), (2, "B", "X"), (3, None, None)]
    lines = ["1::Z::Z", "1::A", "2::B::X", "4::D::Y", "four::D::Y"]
    updates_df = create_local_df(spark, list(enumerate(lines)), LINE_SCHEMA)
    catalogue = Catalogue(output)
    catalogue.load(create_local_df(spark, movies, MOVIE_SCHEMA))
    inject_write_failure(monkeypatch, "output/movies/")
    with pytest.raises(SimulatedStop):
        catalogue.merge(updates_df)
    assert collect_sorted_rows(catalogue.table.read()) == movies

    expected = [(1, "A", "", "updated"), (2, "B", "X", "kept"), (3, None, None, "kept")]
    expected.append((4, "D", "Y", "inserted"))
    assert collect_sorted_rows(catalogue.merge(updates_df)) == expected
    assert collect_sorted_rows(catalogue.merge(updates_df)) == [
        (*row[:3], "kept") for row in expected
    ]
    assert collect_sorted_rows(catalogue.quarantine.read()) == [
        (4, "four::D::Y", "bad_id")
    ]
