"""Co-partition rows with user-keyed and item-keyed tables to run all their lookups in one pass.

Chained joins would shuffle the rows once per table, along with every column joined so far. Instead,
the rows and user tables are packed and written once, partitioned into blocks by user. Blocks are
assigned to groups, and item entries are replicated to each group that references the item rather
than to each row. A task holds its group's items in memory and unpacks one block at a time, so
reading the result requires no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.operators.blocks import (
    choose_num_blocks,
    one_key_per_bucket,
    replicate_to_user_blocks,
    with_user_block,
)
from halfstar.operators.cleaning import USER_ITEM_KEY
from halfstar.operators.joins import HotKeys
from halfstar.operators.packing import pack_rows, unpack_rows
from halfstar.storage.folders import PACKED_INTEGER_OPTIONS
from halfstar.storage.scratch import ScratchBuckets, SizedTable, to_scratch

# Both limits include user table rows. A group's rows stay packed, at about ten bytes each.
ROWS_PER_BLOCK = 1_000_000
ROWS_PER_GROUP = 32_000_000

ITEM_BYTES_PER_GROUP = 512 << 20

_ROWS_PER_BATCH = 50_000

# A group's items are stored under a sentinel block id that sorts before all other blocks.
_ITEM_BLOCK = -1


class ItemIndex:
    """An in-memory index over one group's subset of a table with at most one row per item."""

    def __init__(self, table: pa.Table):
        self._ids = pd.Index(table["item_id"].to_numpy())
        self._entries = table.drop_columns("item_id").combine_chunks()

    def of(self, rows: pa.Table) -> pa.Table:
        """Look up the item entry for each row, returning nulls where there is no match."""
        indices = self._ids.get_indexer(rows["item_id"].fill_null(0).to_numpy())
        is_missing = (indices < 0) | rows["item_id"].is_null().to_numpy()
        return self._entries.take(pa.array(indices, mask=is_missing))


class Block(NamedTuple):
    """A partition of rows sorted by user, with the subset of each lookup table that they need."""

    rows: pa.Table
    by_user: Sequence[pa.Table]
    by_item: Sequence[ItemIndex]


class PairLookup(NamedTuple):
    """A lookup that derives columns from a user-keyed table and an item-keyed table.

    `compute` receives the rows' user ids, a superset of those users' entries, and the item entry
    for each row. It returns the columns defined in `schema`.
    """

    by_user: SizedTable
    by_item: SizedTable
    compute: Callable[[pa.ChunkedArray, pa.Table, pa.Table], Sequence]
    schema: str


class UserGroups:
    """Rows with a 64-bit `user_id` and `item_id`, co-partitioned with their lookup tables.

    If `splits_users` is true, the rows of some hot users span multiple blocks. Each of those blocks
    contains all of the user's entries, possibly with duplicates.
    """

    def __init__(
        self,
        rows: DataFrame,
        user_tables: Sequence[SizedTable],
        item_tables: Sequence[SizedTable],
    ):
        spark = rows.sparkSession
        hot_keys = HotKeys.find(rows, "user_id").in_parts_of(spark, ROWS_PER_BLOCK)
        n_rows = hot_keys.n_rows + sum(table.n_rows for table in user_tables)
        n_groups = _choose_num_groups(rows, n_rows, item_tables)
        n_blocks = choose_num_blocks(spark, n_rows, ROWS_PER_BLOCK)
        n_blocks += -n_blocks % n_groups
        user_dfs = [_with_long_key(table, "user_id") for table in user_tables]
        item_dfs = [_with_long_key(table, "item_id") for table in item_tables]
        self.splits_users = bool(hot_keys.hashes)
        self._fields = [
            to_arrow_schema(df.schema.toNullable()) for df in (rows, *user_dfs)
        ]
        self._item_fields = [to_arrow_schema(df.schema.toNullable()) for df in item_dfs]

        buckets = ScratchBuckets(spark, n_groups, "group")
        group_key = F.lit(one_key_per_bucket(spark, n_groups))[
            F.col("block") % n_groups
        ]
        block_dfs = [with_user_block(rows, hot_keys, n_blocks)]
        block_dfs += [
            replicate_to_user_blocks(df, hot_keys, n_blocks) for df in user_dfs
        ]
        packed = _pack_tables(df.drop("is_split") for df in block_dfs).withColumn(
            "group", group_key
        )
        item_blocks = buckets.add(packed).where("kind = 0").groupBy("group")
        item_blocks = item_blocks.applyInArrow(
            _make_item_extractor(self._fields[0]), "item_id long, block int"
        )
        item_blocks = to_scratch(item_blocks, **PACKED_INTEGER_OPTIONS)
        packed_items = _pack_tables(item_blocks.join(df, "item_id") for df in item_dfs)
        packed_items = packed_items.withColumn("group", group_key).withColumn(
            "block", F.lit(_ITEM_BLOCK)
        )
        self._groups = (
            buckets.add(packed_items)
            .sortWithinPartitions("group", "block")
            .groupBy("group")
        )

    def apply(
        self, func: Callable[[Block], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply `func` to each non-empty block and return the combined results."""
        schemas = self._fields
        item_schemas = self._item_fields

        def process_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_indexes = [
                ItemIndex(item_schema.empty_table()) for item_schema in item_schemas
            ]
            for block_id, chunks in groupby(
                _iter_packed_rows(batches), key=lambda chunk: chunk["block"]
            ):
                if block_id == _ITEM_BLOCK:
                    item_indexes = [
                        ItemIndex(table)
                        for table in _unpack_tables(chunks, item_schemas)
                    ]
                    continue
                rows, *user_tables = _unpack_tables(chunks, schemas)
                if rows.num_rows:
                    block = Block(rows.sort_by("user_id"), user_tables, item_indexes)
                    yield from func(block).to_batches(_ROWS_PER_BATCH)

        return self._groups.applyInArrow(process_group, schema)


def lookup_pairs(rows: DataFrame, *lookups: PairLookup) -> DataFrame:
    """Append the output columns of all lookups to every row. The result is cheap to re-read."""
    # Alias the input columns by position to avoid name collisions.
    input_cols = [
        name if name in USER_ITEM_KEY and dtype == "bigint" else f"column_{i}"
        for i, (name, dtype) in enumerate(rows.dtypes)
    ]
    cast_cols = [name for name in USER_ITEM_KEY if name not in input_cols]
    keyed = rows.select(
        "*", *(F.col(name).try_cast("long") for name in cast_cols)
    ).toDF(*input_cols, *cast_cols)
    lookup_schema = StructType.fromDDL(", ".join(lookup.schema for lookup in lookups))
    schema = StructType([*keyed.select(input_cols).schema, *lookup_schema]).toNullable()
    user_tables, item_tables, compute_funcs, _ = zip(*lookups, strict=True)

    def enrich_block(block: Block) -> pa.Table:
        results = []
        for offset in range(0, block.rows.num_rows, ROWS_PER_BLOCK):
            batch = block.rows.slice(offset, ROWS_PER_BLOCK)
            columns = batch.select(input_cols).columns
            for compute, user_table, item_index in zip(
                compute_funcs, block.by_user, block.by_item, strict=True
            ):
                columns += compute(batch["user_id"], user_table, item_index.of(batch))
            results.append(pa.table(columns, schema.names))
        return pa.concat_tables(results)

    enriched = UserGroups(keyed, user_tables, item_tables).apply(enrich_block, schema)
    return enriched.toDF(*rows.columns, *lookup_schema.names)


def lookup_values(
    table: pa.Table, column: str, **key: pa.Array | pa.ChunkedArray
) -> pa.ChunkedArray:
    """Look up `column` by a one- or two-column key, returning null where there is no match."""
    probe_codes = table_codes = pa.scalar(0, pa.int64())
    for name, probe_values in key.items():
        distinct_values = pc.unique(table[name]).drop_null()
        probe_codes = pc.add(
            pc.multiply(probe_codes, len(distinct_values)),
            pc.index_in(probe_values, distinct_values),
        )
        table_codes = pc.add(
            pc.multiply(table_codes, len(distinct_values)),
            pc.index_in(table[name], distinct_values),
        )
    return table[column].take(
        pc.index_in(probe_codes, table_codes.combine_chunks(), skip_nulls=True)
    )


def explode_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning the parent row indices and the elements."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def _choose_num_groups(
    rows: DataFrame, n_rows: int, item_tables: Sequence[SizedTable]
) -> int:
    """Choose enough groups to use every core and to bound the rows and item bytes per group."""
    n_groups = choose_num_blocks(rows.sparkSession, n_rows, ROWS_PER_GROUP)
    n_bytes = sum(table.n_bytes for table in item_tables)
    if n_bytes > ITEM_BYTES_PER_GROUP:
        max_items_per_group = math.ceil(
            ITEM_BYTES_PER_GROUP / n_bytes * max(table.n_rows for table in item_tables)
        )
        histogram = (
            rows.groupBy("item_id").agg(F.count("*").alias("n")).groupBy("n").count()
        )
        rows_per_item, n_items = (
            np.array(histogram.collect(), np.int64).reshape(-1, 2).T
        )
        while np.minimum(rows_per_item / n_groups, 1) @ n_items > max_items_per_group:
            n_groups += 1
    return n_groups


def _with_long_key(table: SizedTable, key: str) -> DataFrame:
    return table.frame.withColumn(key, F.col(key).try_cast("long")).dropna(subset=key)


def _make_item_extractor(schema: pa.Schema) -> Callable:
    """Build a function that emits a group's distinct item ids, each with one of its block ids."""

    def extract_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = pa.array([], pa.int64())
        for batch in filter(len, batches):
            batch_ids = unpack_rows(batch.to_pylist(), schema)["item_id"]
            item_ids = pc.unique(pa.chunked_array([item_ids, *batch_ids.chunks]))
            block_id = batch["block"][0]
        item_blocks = pa.table(
            {"item_id": item_ids.sort(), "block": pa.repeat(block_id, len(item_ids))}
        )
        yield from item_blocks.to_batches(_ROWS_PER_BATCH)

    return extract_items


def _iter_packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (chunk for batch in batches for chunk in batch.to_pylist())


def _pack_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Pack and union the tables, tagging each chunk with its table's index as `kind`."""
    packed_dfs = (
        pack_rows(df).withColumn("kind", F.lit(kind)) for kind, df in enumerate(tables)
    )
    return reduce(lambda acc, df: acc.union(df), packed_dfs)


def _unpack_tables(
    chunks: Iterable[dict], schemas: Sequence[pa.Schema]
) -> Iterator[pa.Table]:
    chunks_by_kind = defaultdict(list)
    for chunk in chunks:
        chunks_by_kind[chunk["kind"]].append(chunk)
    return (
        unpack_rows(chunks_by_kind.pop(kind, []), schema)
        for kind, schema in enumerate(schemas)
    )
