"""Profile the ratings: counts and means by movie, user, day and genre."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import DEFAULT_LAM
from halfstar.operators import profiles
from halfstar.operators.catalogue import with_movie_attributes
from halfstar.operators.distributions import activity_by_period, monthly_sketches
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, read_usable_ratings
from halfstar.storage.scratch import resolve_output_folder
from halfstar.storage.versions import publish_table

FILMS_PER_GENRE = 10


def rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, users, items and days, and the global mean rating."""
    return profiles.summarize_ratings(read_usable_ratings(spark, data_dir))


RATING_OVERVIEW_SQL = f"""
WITH {sql.USABLE_RATINGS}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, count(DISTINCT day) AS n_days, avg(rating) AS mu
FROM used
"""


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active users and rated movies per month, per year and overall.

    The ratings are scanned once to publish `monthly_sketches`, which are rolled up for each period.
    """
    output = resolve_output_folder(spark, output_dir, "approx_distinct_counts")
    sketches = monthly_sketches(read_usable_ratings(spark, data_dir))
    return activity_by_period(publish_table(output, "monthly_sketches", sketches))


def item_mean_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by raw mean rating and by mean rating shrunk towards the global mean."""
    item_means = profiles.shrunk_item_means(
        read_usable_ratings(spark, data_dir), DEFAULT_LAM
    )
    ranked = profiles.rank_by(item_means, "avg_rating", "item_id")
    ranked = profiles.rank_by(ranked, "shrunk_rating", "item_id", "shrunk_position")
    return with_movie_attributes(ranked, catalogue(spark, data_dir), "title").select(
        "item_id",
        "title",
        "n",
        "avg_rating",
        "position",
        "shrunk_rating",
        "shrunk_position",
    )


_ITEM_MEANS = """means AS (
    SELECT item_id, count(*) AS n, avg(rating) AS avg_rating,
           (sum(rating) + 5 * (SELECT avg(rating) FROM used)) / (count(*) + 5) AS shrunk_rating
    FROM used GROUP BY item_id)"""

ITEM_MEAN_RANKING_SQL = f"""
WITH {sql.USABLE_RATINGS}, {_ITEM_MEANS}
SELECT item_id, title, n, avg_rating,
       row_number() OVER (ORDER BY round(avg_rating, 9) DESC, item_id) AS position, shrunk_rating,
       row_number() OVER (ORDER BY round(shrunk_rating, 9) DESC, item_id) AS shrunk_position
FROM means LEFT JOIN movies USING (item_id)
"""


def user_mean_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by mean rating, descending."""
    user_means = profiles.mean_ratings(
        read_usable_ratings(spark, data_dir), ["user_id"]
    )
    return profiles.rank_by(user_means, "avg_rating", "user_id")


USER_MEAN_RANKING_SQL = f"""
WITH {sql.USABLE_RATINGS}
SELECT user_id, count(*) AS n, avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY round(avg(rating), 9) DESC, user_id) AS position
FROM used GROUP BY user_id
"""


def day_mean_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all days by mean rating, descending."""
    daily_means = profiles.mean_ratings(read_usable_ratings(spark, data_dir), ["day"])
    return profiles.rank_by(daily_means, "avg_rating", "day")


DAY_MEAN_RANKING_SQL = f"""
WITH {sql.USABLE_RATINGS}
SELECT day, count(*) AS n, avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY round(avg(rating), 9) DESC, day) AS position
FROM used GROUP BY day
"""


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct user count, mean rating and log frequency per day."""
    return profiles.profile_days(read_usable_ratings(spark, data_dir))


DAILY_PROFILE_SQL = f"""
WITH {sql.USABLE_RATINGS}
SELECT day, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       log(10000, count(*)) AS log_freq
FROM used GROUP BY day
"""


def user_day_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user and day, as an indicator of bulk rating."""
    return profiles.profile_user_days(read_usable_ratings(spark, data_dir))


USER_DAY_FREQUENCY_SQL = f"""
WITH {sql.USABLE_RATINGS}
SELECT user_id, day, count(*) AS n, avg(rating) AS avg_rating, log10(count(*)) / 4 AS log_freq,
       CAST(floor(log_freq + 0.5) AS INTEGER) AS freq_level
FROM used GROUP BY user_id, day
"""


def genre_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating, user and item counts and the mean rating per genre and year."""
    return profiles.profile_genre_years(
        read_usable_ratings(spark, data_dir), catalogue(spark, data_dir)
    )


GENRE_YEAR_PROFILE_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.GENRES}
SELECT coalesce(labels.genre, '(no genres listed)') AS genre,
       CAST(year(day) AS INTEGER) AS rating_year, count(*) AS n,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS avg_rating
FROM used LEFT JOIN labels USING (item_id) GROUP BY 1, 2
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre, using shrunk means so small samples do not dominate."""
    ratings = read_usable_ratings(spark, data_dir)
    movies = catalogue(spark, data_dir)
    return profiles.best_per_genre(ratings, movies, FILMS_PER_GENRE, DEFAULT_LAM)


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.GENRES}, {_ITEM_MEANS}
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY round(shrunk_rating, 9) DESC, item_id)
            AS INTEGER) AS position,
       item_id, title, n, shrunk_rating
FROM means JOIN names USING (item_id) JOIN movies USING (item_id) QUALIFY position <= 10
"""


def item_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression slope of each movie's ratings over time, in stars per 365 days."""
    drift = profiles.rating_drift(read_usable_ratings(spark, data_dir))
    return drift.join(catalogue(spark, data_dir), "item_id", "left").select(
        "item_id", "title", "n", "first_day", "last_day", "avg_rating", "slope"
    )


ITEM_RATING_DRIFT_SQL = f"""
WITH {sql.USABLE_RATINGS}
SELECT item_id, title, count(*) AS n, min(day) AS first_day, max(day) AS last_day,
       avg(rating) AS avg_rating, regr_slope(rating, day_number) * 365 AS slope
FROM used LEFT JOIN movies USING (item_id) GROUP BY item_id, title HAVING first_day < last_day
"""
