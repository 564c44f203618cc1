"""Enrich rows with movie attributes from the catalogue, joined on `item_id`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_datetime
from halfstar.operators.cleaning import with_day
from halfstar.operators.joins import lookup
from halfstar.operators.merging import greatest_by
from halfstar.storage.scratch import measure_table


def with_movie_attributes(
    df: DataFrame, movies: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Left join catalogue columns or expressions over them, which are null for unlisted items."""
    return lookup(df, measure_table(movies.select("item_id", *attributes), "item_id"))


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `listed`, `title`, `genres`, `rated_at` and `day`, preserving every input row."""
    enriched = with_movie_attributes(
        ratings, movies, "title", "genres", F.lit(True).alias("listed")
    ).select(
        *ratings.columns,
        F.isnotnull("listed").alias("listed"),
        "title",
        "genres",
        utc_datetime(F.col("ts")).alias("rated_at"),
    )
    return with_day(enriched)


def get_latest_entries(entries: DataFrame, *order_by: str) -> DataFrame:
    """Deduplicate by item, keeping the title and genres of the last entry by `order_by`."""
    return greatest_by(entries, ["item_id"], *order_by, "title", "genres").drop(
        *order_by
    )
