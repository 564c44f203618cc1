"""Streaming jobs, each backfilled by replaying the stored `rating_feed` in several batches."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import ITEM_USER, fit_bias_model
from halfstar.models.store import save_model
from halfstar.plans.scoring import fit_and_save
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, read_usable_ratings
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import resolve_output_folder
from halfstar.streaming.effects import ItemEffects, UserEffects
from halfstar.streaming.ingest import RatingIngest
from halfstar.streaming.monitor import ErrorMonitor
from halfstar.streaming.profile import DailyProfile
from halfstar.streaming.sessions import RatingSessions


def stream_rating_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming ratings into a table exactly once, enriched with title, genres and day."""
    output = resolve_output_folder(spark, output_dir, "stream_rating_ingest")
    job = RatingIngest(output, catalogue(spark, data_dir))
    return job.replay(read_table(spark, data_dir, "rating_feed"))


STREAM_RATING_INGEST_SQL = f"""
WITH {sql.EVENTS}
SELECT event_id, user_id, item_id, rating, ts, day, title, genres,
       epoch_us(received_at) > (ts + 86400) * 1000000 AS late
FROM events LEFT JOIN movies USING (item_id)
"""


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the daily rating count, mean and log frequency, including late-arriving ratings."""
    job = DailyProfile(resolve_output_folder(spark, output_dir, "stream_daily_profile"))
    return job.replay(read_table(spark, data_dir, "rating_feed"))


STREAM_DAILY_PROFILE_SQL = f"""
WITH {sql.EVENTS}
SELECT day, count(*) AS n, avg(rating) AS avg_rating, log(10000, count(*)) AS log_freq
FROM events GROUP BY day
"""


def stream_item_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update regularized item effects as users add and change ratings."""
    job = ItemEffects(resolve_output_folder(spark, output_dir, "stream_item_effects"))
    return job.replay(read_table(spark, data_dir, "rating_feed"))


STREAM_ITEM_EFFECTS_SQL = f"""
WITH {sql.EVENTS},
newest AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) = 1)
SELECT item_id, count(*) AS n, avg(rating) AS avg_rating,
       sum(rating - (SELECT avg(rating) FROM newest)) / (count(*) + 5) AS b_i
FROM newest GROUP BY item_id
"""


def stream_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update effects for new and existing users without refitting the item effects."""
    output = resolve_output_folder(spark, output_dir, "stream_user_effects")
    save_model(
        fit_bias_model(read_usable_ratings(spark, data_dir), effects=ITEM_USER),
        output / "model",
    )
    return UserEffects(output, output / "model").replay(
        read_table(spark, data_dir, "rating_feed")
    )


STREAM_USER_EFFECTS_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.EVENTS}, {sql.effects_ctes(5)},
together AS (SELECT * FROM used UNION ALL BY NAME SELECT * FROM events)
SELECT user_id, count(*) - count(event_id) AS n_old, count(event_id) AS n_new,
       sum(rating - mu - coalesce(b_i, 0)) / (count(*) + 5) AS b_u
FROM together LEFT JOIN items USING (item_id), mean GROUP BY user_id HAVING n_new > 0
"""


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming ratings with a saved model, and track its daily error and cold starts."""
    output = resolve_output_folder(spark, output_dir, "stream_error_monitor")
    fit_and_save(read_table(spark, data_dir, "ratings"), output / "model")
    return ErrorMonitor(output, output / "model").replay(
        read_table(spark, data_dir, "rating_feed")
    )


STREAM_ERROR_MONITOR_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.EVENTS}, {sql.effects_ctes(5)}, {sql.predictions("events")}
SELECT CAST(received_at AS DATE) AS received_date, count(pred) AS n_scored,
       count(*) - count(pred) AS n_cold, avg(pred - rating) AS bias,
       sqrt(avg((pred - rating) ^ 2)) AS rmse
FROM predicted GROUP BY received_date
"""


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each user's incoming ratings into sessions with gaps of at most 30 minutes."""
    job = RatingSessions(
        resolve_output_folder(spark, output_dir, "stream_rating_sessions")
    )
    return job.replay(read_table(spark, data_dir, "rating_feed"))


STREAM_RATING_SESSIONS_SQL = f"""
WITH {sql.EVENTS},
paused AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM events),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM paused)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n,
       count(DISTINCT item_id) AS n_items, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, sitting
"""
