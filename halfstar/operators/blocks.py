"""Process each user's rows together without materializing or shuffling per-user aggregates.

Users are hash-partitioned into blocks of bounded row count, and a task processes one block at a
time, using its per-user sums locally. Only hot users are salted across several blocks; the sums for
those few users are computed in a separate pass and sent to every task.
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.vectors import from_matrix
from halfstar.operators.joins import HotKeys

PARTIAL_SUMS_SCHEMA = "user_id long, sums array<double>"

SplitSums = Mapping[int, np.ndarray]


def choose_num_blocks(spark: SparkSession, n_rows: int, rows_per_block: int) -> int:
    """Return a block count high enough to bound block size and use every core."""
    return max(
        math.ceil(n_rows / rows_per_block), spark.sparkContext.defaultParallelism
    )


def one_key_per_bucket(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return integer keys that Spark hashes to distinct buckets, so no task gets two groups."""
    keys = spark.range(0, 32 * n_buckets, numPartitions=1)
    key_by_bucket = dict(
        keys.selectExpr(f"pmod(hash(int(id)), {n_buckets})", "id").collect()
    )
    return sorted(key_by_bucket.values())


def with_user_block(
    df: DataFrame, hot_keys: HotKeys, n_blocks: int, salt: Column | None = None
) -> DataFrame:
    """Add `block` and `is_split`, which flags salted users. `salt` overrides the default salt."""
    salt = hot_keys.salt(df) if salt is None else salt
    block = F.pmod(F.xxhash64("user_id", salt), F.lit(n_blocks)).cast("int")
    return df.withColumns({"block": block, "is_split": hot_keys.n_salts() > 1})


def replicate_to_user_blocks(
    users: DataFrame, hot_keys: HotKeys, n_blocks: int
) -> DataFrame:
    """Like `with_user_block`, but copy each split user to each of their blocks at least once."""
    replicated = users.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot_keys.n_salts() - 1))
    )
    return with_user_block(replicated, hot_keys, n_blocks, F.col("_salt")).drop("_salt")


class BlockUsers:
    """A block's distinct user `ids`, with `of_row` mapping each row to its index in `ids`."""

    def __init__(self, block: pa.Table):
        self.of_row, self.ids = pd.factorize(
            block["user_id"].to_numpy().astype(np.int64)
        )
        self._split = np.unique(self.of_row[block["is_split"].to_numpy()])

    def partial_sums(self, sums: np.ndarray) -> pa.Table:
        """Extract this block's partial sums for split users from a matrix with a column per user."""
        split_sums = from_matrix(sums[:, self._split].T)
        return pa.table({"user_id": self.ids[self._split], "sums": split_sums})

    def complete(
        self, sums: np.ndarray, totals: SplitSums, subset: slice = slice(None)
    ) -> np.ndarray:
        """Overwrite split users' sums in place with their cross-block totals, sliced by `subset`."""
        for index in self._split:
            sums[:, index] = totals[self.ids[index]][subset]
        return sums


def collect_split_sums(partial_sums: DataFrame) -> SplitSums:
    """Total `BlockUsers.partial_sums` by user and collect; partitions outnumber split users."""
    terms = partial_sums.select("user_id", F.posexplode("sums").alias("place", "term"))
    totals = (
        terms.groupBy("user_id", "place").agg(F.sum("term").alias("total")).toArrow()
    )
    by_user = totals.sort_by("place").to_pandas().groupby("user_id")
    return {user_id: group.total.to_numpy() for user_id, group in by_user}
