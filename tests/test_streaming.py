from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from halfstar.queries import streams
from halfstar.queries.inputs import catalogue
from halfstar.sources.tables import FEED_SCHEMA, read_table
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import create_local_df
from halfstar.streaming.effects import ItemEffects
from halfstar.streaming.ingest import RatingIngest
from halfstar.streaming.profile import DailyProfile
from halfstar.streaming.sessions import RatingSessions
from tests.helpers import (
    SimulatedStop,
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    inject_write_failure,
    write_table,
)


@pytest.fixture
def run_with_a_stop(odd_dir, tmp_path, monkeypatch):
    """Stream the feed in two overlapping batches, newest first, and fail the second batch once.

    The job fails while writing its last table, after the batch has been written to its other tables.
    """

    def run(make_job, last_table, expected_sql):
        feed = pq.read_table(f"{odd_dir}/rating_feed.parquet")
        inbox = tmp_path / "inbox"
        inbox.mkdir()
        pq.write_table(feed.slice(150), inbox / "first.parquet")
        assert make_job().catch_up(str(inbox)).count() > 0

        pq.write_table(feed.slice(0, 200), inbox / "second.parquet")
        inject_write_failure(monkeypatch, f"output/{last_table}/")
        with pytest.raises(StreamingQueryException, match="SimulatedStop"):
            make_job().catch_up(str(inbox))
        job = make_job()
        assert_same_table(
            job.catch_up(str(inbox)).toArrow(), run_sql(expected_sql, odd_dir)
        )
        return job

    return run


def test_ingest_recovers_after_failure(spark, odd_dir, output, run_with_a_stop):
    movies = catalogue(spark, odd_dir)
    job = run_with_a_stop(
        lambda: RatingIngest(output, movies), "events", streams.STREAM_RATING_INGEST_SQL
    )
    written_ids = collect_sorted_rows(job.read(), "event_id") + collect_sorted_rows(
        job.quarantine.read(), "event_id"
    )
    source_ids_df = (
        read_table(spark, odd_dir, "rating_feed").select("event_id").distinct()
    )
    assert sorted(written_ids) == collect_sorted_rows(source_ids_df)


def test_daily_profile_recovers_after_failure(output, run_with_a_stop):
    run_with_a_stop(
        lambda: DailyProfile(output), "days", streams.STREAM_DAILY_PROFILE_SQL
    )


def test_item_effects_recover_after_failure(output, run_with_a_stop):
    run_with_a_stop(
        lambda: ItemEffects(output), "sums", streams.STREAM_ITEM_EFFECTS_SQL
    )


def test_sessions_recover_after_failure(output, run_with_a_stop):
    run_with_a_stop(
        lambda: RatingSessions(output), "sessions", streams.STREAM_RATING_SESSIONS_SQL
    )


def test_batch_updates_few_state_store_rows(spark, output, tmp_path):
    def process_batch(job, rating, ts_expr):
        columns = (
            "id AS user_id",
            "id % 2 AS item_id",
            f"{rating}D AS rating",
            f"{ts_expr} AS ts",
        )
        events_df = spark.range(3_000).selectExpr(
            f"id + {rating} * 3000 AS event_id", *columns
        )
        events_df.write.parquet(inbox, mode="append")
        query = job.start(inbox)
        query.awaitTermination()
        return sum(state.numRowsUpdated for state in query.lastProgress.stateOperators)

    inbox = str(tmp_path / "inbox")
    assert process_batch(ItemEffects(output, n_shards=16), 2, "1L") == 16 + 2
    assert process_batch(ItemEffects(output, n_shards=64), 4, "id % 2") == 16 + 1
    actual = collect_sorted_rows(
        ItemEffects(output).read(), "item_id", "n", "avg_rating"
    )
    assert actual == [(0, 1_500, 2.0), (1, 1_500, 4.0)]


def test_sessionization_uses_state_store_without_pandas_udf(
    spark, output, tmp_path, capsys
):
    stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(str(tmp_path))
    plan = get_physical_plan(RatingSessions(output).prepare(stream_df), capsys)
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_sessions_are_merged_across_period_boundaries(spark, output):
    """A 3-second gap gives 1,024-second periods, so user 1's single session spans several."""
    ts_by_user = {
        1: range(-1500, 2500, 3),
        2: [1020, 1024],
        3: [1021, 1024],
        4: [500, 503, 507],
    }
    ratings = [
        (user, ts % 7, ts % 5 + 0.5, ts)
        for user in ts_by_user
        for ts in ts_by_user[user]
    ]
    events = [(event_id, *rating, None) for event_id, rating in enumerate(ratings)]
    expected_sessions = [
        (1, ts_by_user[1]),
        (2, [1020]),
        (2, [1024]),
        (3, ts_by_user[3]),
        (4, [500, 503]),
        (4, [507]),
    ]
    sessions_df = RatingSessions(output, gap=3).replay(
        create_local_df(spark, events, FEED_SCHEMA)
    )
    assert collect_sorted_rows(sessions_df) == [
        (
            user,
            timestamps[0],
            timestamps[-1],
            len(timestamps),
            len({ts % 7 for ts in timestamps}),
            pytest.approx(mean),
        )
        for user, timestamps in expected_sessions
        for mean in [sum(ts % 5 + 0.5 for ts in timestamps) / len(timestamps)]
    ]


def test_repeated_replay_writes_feed_to_inbox_once(spark, odd_dir, output):
    feed_df = read_table(spark, odd_dir, "rating_feed")
    for _ in range(2):
        DailyProfile(output).replay(feed_df, n_batches=1)
    assert (output / "inbox").read().count() == feed_df.count()


def test_late_event_merges_two_sessions_in_running_job(output, tmp_path):
    def process_batch(name, *timestamps):
        events = [(ts, 1, ts % 2, 3.0, ts, datetime(2021, 1, 1)) for ts in timestamps]
        write_table(tmp_path, "rating_feed", events, name)
        (tmp_path / f"{name}.parquet").rename(inbox / f"{name}.parquet")
        query.processAllAvailable()
        return collect_sorted_rows(job.read(), "start_ts", "end_ts", "n", "n_items")

    inbox = tmp_path / "inbox"
    job = RatingSessions(output)
    inbox.mkdir()
    query = job.start(str(inbox), interval="100 milliseconds")
    try:
        assert process_batch("a", 0, 3600, 5401) == [
            (0, 0, 1, 1),
            (3600, 3600, 1, 1),
            (5401, 5401, 1, 1),
        ]
        assert process_batch("b", 1800) == [(0, 3600, 3, 1), (5401, 5401, 1, 1)]
    finally:
        query.stop()


def test_starting_job_preserves_session_config(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    DailyProfile(Folder(session, str(tmp_path))).catch_up(f"{odd_dir}/rating_feed.*")
    assert session.conf.getAll == original_conf
    state_store_dirs = list(tmp_path.glob("checkpoint/state/0/[0-9]*"))
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
