"""Ranks, running totals and order statistics without a single-partition sort.

Rows are range-partitioned, and each partition is processed independently and offset by the totals
of the preceding partitions. Only those totals, one per partition and group, go to the driver.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.storage.scratch import create_literal_df, to_scratch

# Up to this many distinct values, order statistics are computed on the driver from value counts.
MAX_LOCAL_VALUES = 10_000

ROWS_PER_SORT_CHUNK = 500_000

SortKeys = Sequence[Column | str]


def number_rows(
    rows: DataFrame, sort_keys: SortKeys, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, ordered by `sort_keys`, within each low-cardinality `by` group.

    End `sort_keys` with a unique tiebreaker column. That makes the result deterministic, and lets a
    long run of tied scores be split across partitions.
    """
    partitioned = rows.repartitionByRange(*by, *sort_keys).sortWithinPartitions(
        *by, *sort_keys
    )
    partitioned = to_scratch(
        partitioned.withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    with_offsets = _with_partition_offset(
        partitioned, by, size=F.count("*"), origin=F.min("_serial") - 1
    )
    return with_offsets.select(
        *rows.columns, (F.col("_serial") + F.col("_offset")).alias(output_col)
    )


def running_total(
    rows: DataFrame,
    sort_keys: SortKeys,
    weight: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of an integer weight within each low-cardinality group."""
    partitioned = rows.repartitionByRange(*by, *sort_keys).withColumn(
        "_part", F.spark_partition_id()
    )
    with_offsets = _with_partition_offset(
        to_scratch(partitioned), by, size=F.sum(weight), origin=F.lit(0)
    )
    window = Window.partitionBy("_part", *by).orderBy(*sort_keys)
    partial_sum = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_offsets.select(
        *rows.columns, (partial_sum + F.col("_offset")).alias(output_col)
    )


def top_k(rows: DataFrame, by: Sequence[str], sort_keys: SortKeys, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with their row number in `position`.

    Spark limits each group to `k` rows per task before the shuffle, so large groups are safe.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
    return rows.withColumn("position", position).where(F.col("position") <= k)


def sort_in_chunks(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Sort each chunk of about `ROWS_PER_SORT_CHUNK` rows independently to bound task memory."""

    def sort_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            n_rows = first_batch.num_rows
            while (
                n_rows < ROWS_PER_SORT_CHUNK
                and (batch := next(batches, None)) is not None
            ):
                chunk.append(batch)
                n_rows += batch.num_rows
            yield from pa.Table.from_batches(chunk).sort_by("_order").to_batches(
                first_batch.num_rows
            )

    keyed = rows.withColumn("_order", sort_key)
    return keyed.mapInArrow(sort_chunks, keyed.schema).drop("_order")


class OrderStatistics:
    """Exact lookup by rank in the sorted values of non-null columns, counting duplicates.

    If `weight` is given, that column holds the number of times each row is counted.
    """

    def __init__(self, rows: DataFrame, *columns: str, weight: str | None = None):
        counts = rows.groupBy(*columns).agg(
            (F.sum(weight) if weight else F.count("*")).alias("n")
        )
        self._local = sorted(counts.take(MAX_LOCAL_VALUES + 1))
        if len(self._local) <= MAX_LOCAL_VALUES:
            self._cumulated = None
            self.n_rows = sum(row.n for row in self._local)
        else:
            self._cumulated = running_total(counts, columns, "n", "last_rank")
            self.n_rows = self._cumulated.agg(F.sum("n")).first()[0]

    def at(self, ranks: Sequence[int]) -> list[Row]:
        """Return the values at the given 1-based ranks."""
        if self._cumulated is None:
            values = self._local
            last_ranks = list(accumulate(row.n for row in values))
        else:
            last_rank = F.col("last_rank")
            rank_filters = [
                F.lit(rank).between(last_rank - F.col("n") + 1, last_rank)
                for rank in ranks
            ]
            matching_rows = self._cumulated.where(reduce(or_, rank_filters)).collect()
            values = sorted(matching_rows, key=lambda row: row.last_rank)
            last_ranks = [row.last_rank for row in values]
        return [values[bisect_left(last_ranks, rank)] for rank in ranks]


def _with_partition_offset(
    partitioned: DataFrame, by: Sequence[str], size: Column, origin: Column
) -> DataFrame:
    """Add `_offset`: the group's total `size` in earlier partitions minus its `origin` in this one."""
    partition_stats = partitioned.groupBy("_part", *by).agg(size, origin).collect()
    preceding_totals = Counter()
    offsets = []
    for partition_id, *group, partition_size, partition_origin in sorted(
        partition_stats
    ):
        offset = preceding_totals[tuple(group)] - partition_origin
        offsets.append(
            dict(zip(by, group, strict=True), _part=partition_id, _offset=offset)
        )
        preceding_totals[tuple(group)] += partition_size
    schema = partitioned.select("_part", *by).schema.toDDL() + ", _offset long"
    offsets_df = create_literal_df(partitioned.sparkSession, offsets, schema)
    return partitioned.join(F.broadcast(offsets_df), ["_part", *by])
