"""Readers for the input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.cleaning import filter_usable, with_day
from halfstar.sources.tables import read_table


def read_usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable(read_table(spark, data_dir, "ratings"))


def read_usable_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable probe ratings, a separately collected test set for models fit on the log."""
    return filter_usable(read_table(spark, data_dir, "probe_ratings"))


def read_full_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all probe rows, including those with nulls, and add the `day` column."""
    return with_day(read_table(spark, data_dir, "probe_ratings"))


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")
