"""Validate rating rows for modelling and record why invalid rows are rejected."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfstar.functions.dates import nearest_day
from halfstar.functions.numeric import is_finite, numeric_grid

RATING_FIELDS = ("user_id", "item_id", "rating", "ts")
USER_ITEM_KEY = ["user_id", "item_id"]

# Allowed star ratings. Other finite values are reported by the audit but still modelled.
RATING_SCALE = numeric_grid(0.5, 5, 0.5)


class RatingColumns(NamedTuple):
    """The names of the four rating columns in the caller's table."""

    user_id: str = "user_id"
    item_id: str = "item_id"
    rating: str = "rating"
    ts: str = "ts"

    def select(self, df: DataFrame) -> DataFrame:
        """Select the four rating columns, renamed and cast to the library's schema."""
        if missing := [name for name in self if name not in df.columns]:
            raise ValueError(
                f"the ratings lack the columns {missing}; they have {df.columns}"
            )
        typed_columns = [
            F.col(f"`{name.replace('`', '``')}`").cast(
                "double" if field == "rating" else "long"
            )
            for field, name in self._asdict().items()
        ]
        return df.select(typed_columns).toDF(*RATING_FIELDS)


def is_usable() -> Column:
    """Return a non-null predicate that is true for rows with no null field and a finite rating."""
    is_complete = F.expr(
        " AND ".join(f"{field} IS NOT NULL" for field in RATING_FIELDS)
    )
    return is_complete & is_finite(F.col("rating"))


def with_day(df: DataFrame) -> DataFrame:
    """Add `day`, which is `ts` rounded to the nearest UTC midnight."""
    return df.withColumn("day", nearest_day(F.col("ts")))


def filter_usable(ratings: DataFrame) -> DataFrame:
    """Return the rows that are valid for modelling, with `day` added. Duplicates are kept."""
    return with_day(ratings.where(is_usable()))


def filter_unusable(ratings: DataFrame) -> DataFrame:
    """Return the rows rejected by `filter_usable`, with the first failed check as `reason`."""
    null_reasons = [F.when(F.isnull(field), f"null_{field}") for field in RATING_FIELDS]
    reason = F.coalesce(*null_reasons, F.lit("rating_not_finite"))
    return ratings.where(~is_usable()).withColumn("reason", reason)


def fingerprint(df: DataFrame) -> str:
    """Compute a checksum of the rows that counts duplicates and ignores order and partitioning."""
    return fingerprint_from_sums(df.agg(fingerprint_sums(df.columns)).first()[0])


def fingerprint_sums(columns: Sequence[str]) -> Column:
    """Build the row count and hash sum aggregate, for computing a fingerprint during a write."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.struct(F.count("*"), F.zeroifnull(F.sum(row_hash.cast("decimal(28, 0)"))))


def fingerprint_from_sums(*sums: Row) -> str:
    """Combine the `fingerprint_sums` of one or more tables into a single fingerprint."""
    n_rows, hash_sum = (sum(map(int, column)) for column in zip(*sums, strict=True))
    return f"{n_rows}-{hash_sum % 2**64:016x}"
