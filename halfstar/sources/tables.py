"""Schemas and reader for the Parquet tables stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.folders import Folder

RATING_SCHEMA = "user_id long, item_id long, rating double, ts long"
EVENT_SCHEMA = f"event_id long, {RATING_SCHEMA}"
FEED_SCHEMA = f"{EVENT_SCHEMA}, received_at timestamp_ntz"
MOVIE_SCHEMA = "item_id long, title string, genres string"
LINE_SCHEMA = "line_id long, line string"

TABLE_SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "probe_ratings": f"probe_id long, {RATING_SCHEMA}",
    "rating_feed": FEED_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "genre_names": "genre string",
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_archives": "archive_id long, file_name string, content binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return (Folder(spark, data_dir) / f"{name}.parquet").read(TABLE_SCHEMAS[name])
