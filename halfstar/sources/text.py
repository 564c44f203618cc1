"""Read and parse headerless, `::`-delimited exports of ratings and the movie catalogue.

The format has no quoting, so a CSV reader would mangle titles that start with a quote. The parsers
preserve every input row and its other columns, and record the parse result in `status`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.text import (
    drop_carriage_return,
    parse_decimal,
    parse_integer,
    split_fields,
    split_fixed,
)
from halfstar.operators.cleaning import RATING_FIELDS, is_usable
from halfstar.operators.ordering import number_rows

SEPARATOR = "::"

# Longer timestamps are in milliseconds or otherwise invalid.
MAX_TS_DIGITS = 10


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `file` and `line` columns, splitting on LF only."""
    return _scan_text(spark, path).select(
        F.col("_metadata.file_path").alias("file"), "line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but add a sequential `line_id` across all files, ordered by path."""
    lines = _scan_text(spark, path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        "line",
    )
    numbered_lines = number_rows(lines, ["file", "block", "serial"], "line_id")
    return numbered_lines.select("file", "line_id", "line")


def parse_rating_lines(lines: DataFrame, *, crlf: bool = True) -> DataFrame:
    """Parse `line` as `user::item::rating::seconds`.

    `status` is 'ok', 'field_count' (all four values null) or 'bad_value' (the bad values null).
    With `crlf`, one trailing carriage return is taken for part of the line end.
    """
    text = drop_carriage_return(F.col("line")) if crlf else F.col("line")
    well_formed = F.size("fields") == len(RATING_FIELDS)
    user, item, rating, ts = (
        F.when(well_formed, F.get("fields", index)) for index in range(4)
    )
    parsed_df = lines.withColumn("fields", split_fields(text, SEPARATOR)).withColumns(
        {
            "user_id": parse_integer(user),
            "item_id": parse_integer(item),
            "rating": parse_decimal(rating),
            "ts": parse_integer(ts, MAX_TS_DIGITS),
        }
    )
    status = (
        F.when(is_usable(), "ok")
        .when(well_formed, "bad_value")
        .otherwise("field_count")
    )
    return parsed_df.withColumn("status", status).drop("fields")


def parse_movie_lines(lines: DataFrame, *, crlf: bool = True) -> DataFrame:
    """Parse `line` as `item::title::genres`, leaving title and genres exactly as written.

    `status` is 'ok' or 'bad_id'. With `crlf`, one trailing carriage return is treated as part of
    the line ending.
    """
    text = drop_carriage_return(F.col("line")) if crlf else F.col("line")
    item, title, genres = split_fixed(text, SEPARATOR, 3)
    parsed_df = lines.withColumns(
        {"item_id": parse_integer(item), "title": title, "genres": genres}
    )
    return parsed_df.withColumn(
        "status", F.when(F.isnull("item_id"), "bad_id").otherwise("ok")
    )


def clear_accepted_text(parsed_df: DataFrame) -> DataFrame:
    """Set the raw `line` to null for rows that parsed successfully."""
    return parsed_df.withColumn("line", F.when(F.col("status") != "ok", F.col("line")))


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("status") == "ok")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("status") != "ok")


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("line string").text(path, lineSep="\n")
