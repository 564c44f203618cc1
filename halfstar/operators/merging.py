"""Aggregations that reduce a DataFrame to one row per key before a merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, *key: str) -> DataFrame:
    """Sum every non-key column per key, preserving the column names."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in key]
    return df.groupBy(*key).agg(*sums)


def greatest_by(df: DataFrame, key: list[str], *value_cols: str) -> DataFrame:
    """Return the greatest `value_cols` tuple per key, partially aggregating before the shuffle."""
    greatest = F.max(F.struct(*value_cols)).alias("greatest")
    return df.groupBy(*key).agg(greatest).select(*key, "greatest.*")
