"""Counts and mean ratings by item, user, day and genre. All operators expect valid ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import NO_GENRE, genre_labels, genre_names
from halfstar.functions.numeric import (
    FREQUENCY_LOG_BASE,
    round_for_ranking,
    count_digits,
    log_frequency,
    shrunk_mean,
)
from halfstar.operators.entities import ENTITY_KEYS, entity_number
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import number_rows, top_k
from halfstar.storage.scratch import SizedTable, materialize

DAYS_PER_YEAR = 365


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with exact rating, user, item and day counts, and the mean rating `mu`."""
    return ratings.agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct("day").alias("n_days"),
        F.avg("rating").alias("mu"),
    )


def row_counts(df: DataFrame, key: Sequence[str], output_col: str) -> SizedTable:
    """Materialize the row count per key as a lookup table."""
    return materialize(df.groupBy(*key).agg(F.count("*").alias(output_col)), *key)


def mean_ratings(
    ratings: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `n`, `avg_rating` and any extra aggregates per key."""
    return ratings.groupBy(*key).agg(
        F.count("*").alias("n"), F.avg("rating").alias("avg_rating"), *extra_aggs
    )


def entity_means(
    ratings: DataFrame, kinds: Sequence[str] = tuple(ENTITY_KEYS)
) -> DataFrame:
    """Compute `kind`, `entity`, `n` and `avg_rating` for every item, user and day in one scan."""
    entities = F.posexplode(F.array(*map(entity_number, kinds))).alias("kind", "entity")
    means = mean_ratings(ratings.select("rating", entities), ["kind", "entity"])
    return means.withColumn("kind", F.get(F.lit(list(kinds)), "kind"))


def rating_sums(
    ratings: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> SizedTable:
    """Materialize `n`, the rating sum `total` and any extra aggregates per key.

    The table statistics `mu` (the global mean) and `n_ratings` are computed without an extra scan.
    """
    aggs = F.count("*").alias("n"), F.sum("rating").alias("total"), *extra_aggs
    global_stats = {
        "mu": F.expr("sum(total) / sum(n)"),
        "n_ratings": F.zeroifnull(F.sum("n")),
    }
    return materialize(ratings.groupBy(*key).agg(*aggs), *key, **global_stats)


def rank_by(
    df: DataFrame,
    score_col: str,
    key: str,
    output_col: str = "position",
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank rows from 1 by descending score, breaking ties by ascending key."""
    rounded = df.withColumn("_score", round_for_ranking(score_col))
    return number_rows(rounded, [F.desc("_score"), key], output_col, by).drop("_score")


def profile_entities(ratings: DataFrame) -> DataFrame:
    """Compute the count, mean and rank of every item, user and day, plus `log_freq` for days."""
    ranked = rank_by(entity_means(ratings), "avg_rating", "entity", by=["kind"])
    return ranked.withColumn(
        "log_freq", F.when(F.col("kind") == "day", log_frequency("n"))
    )


def profile_days(ratings: DataFrame) -> DataFrame:
    """Compute `n`, `n_users`, `avg_rating` and `log_freq` per day."""
    days = mean_ratings(ratings, ["day"], F.count_distinct("user_id").alias("n_users"))
    return days.select(
        "day", "n", "n_users", "avg_rating", log_frequency("n").alias("log_freq")
    )


def profile_user_days(ratings: DataFrame) -> DataFrame:
    """Compute `n`, `avg_rating`, `log_freq` and its rounded value `freq_level` per user and day."""
    # Counting digits rounds the logarithm exactly, even when its fractional part is 0.5.
    digits_per_level = len(str(FREQUENCY_LOG_BASE)) - 1
    level = F.floor((count_digits(F.col("n")) - 1) / digits_per_level + 0.5).cast("int")
    user_days = mean_ratings(ratings, ["user_id", "day"])
    return user_days.withColumns({"log_freq": log_frequency("n"), "freq_level": level})


def shrunk_item_means(ratings: DataFrame, lam: float) -> DataFrame:
    """Compute `n`, `avg_rating` and `shrunk_rating` per item.

    `shrunk_rating` adds `lam` pseudo-ratings at the global mean.
    """
    items = rating_sums(ratings, ["item_id"])
    n = F.col("n")
    total = F.col("total")
    shrunk_rating = shrunk_mean(total, n, lam, prior=items.stats["mu"]).alias(
        "shrunk_rating"
    )
    return items.frame.select(
        "item_id", n, (total / n).alias("avg_rating"), shrunk_rating
    )


def best_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int, lam: float
) -> DataFrame:
    """Return the top `k` movies in each genre by shrunk mean rating."""
    movie_means = shrunk_item_means(ratings, lam).join(movies, "item_id")
    by_genre = movie_means.withColumn("genre", F.explode(genre_names(F.col("genres"))))
    top_movies = top_k(
        by_genre, ["genre"], [round_for_ranking("shrunk_rating").desc(), "item_id"], k
    )
    return top_movies.select(
        "genre", "position", "item_id", "title", "n", "shrunk_rating"
    )


def profile_genre_years(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `n`, exact `n_users` and `n_items`, and `avg_rating` per genre and year."""
    labels = materialize(
        movies.select("item_id", genre_labels(F.col("genres")).alias("labels")),
        "item_id",
    )

    def explode_genres(df: DataFrame) -> DataFrame:
        exploded = lookup(df, labels).withColumn("genre", F.explode_outer("labels"))
        return exploded.fillna({"genre": NO_GENRE})

    key = ["genre", "rating_year"]
    with_year = ratings.withColumn("rating_year", F.year("day"))
    # Only `n_users` needs individual ratings; pre-aggregate the rest per movie before the explode.
    movie_years = mean_ratings(
        with_year, ["item_id", "rating_year"], F.sum("rating").alias("total")
    )
    rating_stats = (
        explode_genres(movie_years)
        .groupBy(*key)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_items"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
    )
    user_counts = (
        explode_genres(with_year)
        .groupBy(*key)
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    return rating_stats.join(user_counts, key).select(
        *key, "n", "n_users", "n_items", "avg_rating"
    )


def rating_drift(ratings: DataFrame) -> DataFrame:
    """Compute the least-squares rating `slope`, in stars per year, of items rated on several days."""
    items = mean_ratings(
        ratings,
        ["item_id"],
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        (F.regr_slope("rating", F.unix_date("day")) * DAYS_PER_YEAR).alias("slope"),
    )
    return items.where(F.col("first_day") < F.col("last_day"))
