"""Data quality checks for the raw ratings and the movie catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import genre_labels, genre_names, genre_pieces
from halfstar.functions.numeric import is_finite
from halfstar.functions.text import ascii_lower
from halfstar.operators.cleaning import RATING_FIELDS, RATING_SCALE
from halfstar.operators.joins import lookup
from halfstar.operators.merging import sum_by
from halfstar.storage.scratch import materialize, measure_table


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the number of failing rows and their `share` of all rows for each `check_name`.

    The ratings are scanned once and rolled up from distinct rows to user-item pairs to items, so
    the catalogue is joined to only one row per item.
    """
    rating = F.col("rating")
    row_checks = {
        "null_user": F.isnull("user_id"),
        "null_item": F.isnull("item_id"),
        "null_rating": F.isnull(rating),
        "null_ts": F.isnull("ts"),
        "not_finite": ~is_finite(rating),
        "off_scale": is_finite(rating) & ~rating.isin(*RATING_SCALE),
    }
    n_rows = F.col("n_rows")
    distinct_rows = (
        ratings.groupBy(*RATING_FIELDS)
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {name: F.when(failed, n_rows) for name, failed in row_checks.items()}
        )
        .withColumn("repeated_row", n_rows - 1)
    )
    pairs = sum_by(distinct_rows.drop("rating", "ts"), "user_id", "item_id").withColumn(
        "repeated_pair",
        F.when(F.isnotnull("user_id") & F.isnotnull("item_id"), n_rows - 1),
    )
    items = (
        sum_by(pairs.drop("user_id"), "item_id")
        .join(movies.select("item_id", F.lit(True).alias("listed")), "item_id", "left")
        .withColumn(
            "unlisted_item", F.when(F.isnotnull("item_id") & F.isnull("listed"), n_rows)
        )
    )
    checks = sum_by(items.drop("item_id", "listed")).unpivot(
        "n_rows", None, "check_name", "n"
    )
    n_failed = F.zeroifnull("n")
    return checks.select(
        "check_name", n_failed.alias("n"), (n_failed / n_rows).alias("share")
    )


def audit_catalogue(
    movies: DataFrame, allowed_genres: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row per `item_id` and `issue`, with the number of raw ratings affected."""
    counts = ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings")).dropna()
    items = (
        _flag_duplicate_titles(movies)
        .withColumn("listed", F.lit(True))
        .join(_movies_with_unknown_genre(movies, allowed_genres), "item_id", "left")
        .join(counts, "item_id", "full")
    )
    is_listed = F.isnotnull("listed")
    genres = F.col("genres")
    checks = {
        "no_title": is_listed & F.isnull("plain_title"),
        "repeated_title": F.isnotnull("n_with_title"),
        "no_genre": is_listed & (F.size(genre_names(genres)) == 0),
        "unknown_genre": F.isnotnull("n_unknown_genres"),
        "repeated_genre": F.size(genre_pieces(genres)) > F.size(genre_labels(genres)),
        "unrated": F.isnull("n_ratings"),
        "unlisted": ~is_listed,
    }
    issues = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return items.select(
        "item_id",
        F.explode(issues).alias("issue"),
        F.zeroifnull("n_ratings").alias("n_ratings"),
    )


def _flag_duplicate_titles(movies: DataFrame) -> DataFrame:
    normalized = movies.withColumn(
        "plain_title", F.nullif(ascii_lower(F.trim("title")), F.lit(""))
    )
    counts = normalized.groupBy("plain_title").agg(
        F.count("plain_title").alias("n_with_title")
    )
    return lookup(
        normalized, materialize(counts.where("n_with_title > 1"), "plain_title")
    )


def _movies_with_unknown_genre(
    movies: DataFrame, allowed_genres: DataFrame
) -> DataFrame:
    labels = movies.select(
        "item_id", F.explode(genre_labels(F.col("genres"))).alias("genre")
    )
    unknown = lookup(labels, measure_table(allowed_genres, "genre"), how="left_anti")
    return unknown.groupBy("item_id").agg(F.count("*").alias("n_unknown_genres"))
