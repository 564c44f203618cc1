"""Skew-aware joins and shuffles that stay balanced when one key holds much of the data."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from halfstar.storage.scratch import SizedTable, to_scratch, to_scratch_buckets

BROADCAST_BYTES_SETTING = "spark.halfstar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Maximum build-side size per task in a shuffled hash join.
HASH_TABLE_BYTES = 32 << 20

# Fraction of rows sampled to detect hot keys. It only affects load balance, never the results.
HOT_KEY_SAMPLE = 0.01

# A shuffle join uses more partitions than the session default if tasks would exceed this row count.
ROWS_PER_TASK = 500_000

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8

Key = tuple[str, ...]

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, "HotKeys"]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class HotKeys:
    """Key values, including null, that account for more than one partition's share of the rows.

    There are always fewer hot keys than partitions. `hashes` groups their hashes by salt count, a
    power of two that scales with the key's frequency. `n_rows` is the estimated total row count.
    """

    key: Key
    hashes: Mapping[int, list[int]]
    n_rows: int

    @classmethod
    def find(cls, rows: DataFrame, *key: str) -> "HotKeys":
        return cls.find_each(rows, [key])[key]

    @classmethod
    def find_each(cls, rows: DataFrame, keys: Sequence[Key]) -> dict[Key, "HotKeys"]:
        """Detect the hot values of all keys in one scan, caching the results per DataFrame."""
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        cache = _hot_key_cache.setdefault(rows, {})
        if missing := [key for key in keys if (key, n_partitions) not in cache]:
            hashes_by_key, n_rows = _find_hot_hashes(rows, missing, n_partitions)
            for key, hashes in zip(missing, hashes_by_key, strict=True):
                cache[key, n_partitions] = cls(key, hashes, n_rows)
        return {key: cache[key, n_partitions] for key in keys}

    def in_parts_of(self, spark: SparkSession, n_rows: int) -> "HotKeys":
        """Resize the salt counts to about `n_rows` rows per salt, for when replication is costly."""
        rows_per_salt = (
            self.n_rows / get_shuffle_partitions(spark) / SALTS_PER_PARTITION
        )
        hashes_by_split_count: dict[int, list[int]] = {}
        for n_salts, hashes in self.hashes.items():
            if (n_splits := math.ceil(n_salts * rows_per_salt / n_rows)) > 1:
                hashes_by_split_count.setdefault(n_splits, []).extend(hashes)
        return HotKeys(self.key, hashes_by_split_count, self.n_rows)

    def n_salts(self) -> Column:
        """Return the number of salts for each row's key, which is 1 unless the key is hot."""
        key_hash = F.xxhash64(*self.key)
        cases = [F.when(key_hash.isin(hashes), n) for n, hashes in self.hashes.items()]
        return F.coalesce(*cases, F.lit(1)).cast("long")

    def salt(self, rows: DataFrame) -> Column:
        """Return a deterministic salt that, unlike a random one, is stable across task retries.

        Hashes the row's long columns, plus its partition ID so exact duplicates are spread out too.
        """
        long_cols = [
            field.name for field in rows.schema if isinstance(field.dataType, LongType)
        ]
        return F.pmod(F.xxhash64(F.spark_partition_id(), *long_cols), self.n_salts())


def lookup(
    rows: DataFrame,
    *tables: SizedTable,
    how: str = "left",
    read_again: bool = False,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join each lookup table to `rows` on the table's key.

    Tables whose measured size is within the threshold are broadcast, which avoids shuffling `rows`.
    Otherwise both sides are shuffled and hot keys are salted. Disable `may_broadcast` for tables
    that are about as large as `rows`, where broadcasting has no benefit.

    Set `read_again` if the result will be read more than once, for example by another lookup. The
    result is then materialized if it required a shuffle.
    """

    def should_broadcast(table: SizedTable) -> bool:
        return may_broadcast and fits_broadcast(table)

    hot_keys = HotKeys.find_each(
        rows, [table.key for table in tables if not should_broadcast(table)]
    )
    joined = rows
    for table in tables:
        if should_broadcast(table):
            joined = joined.join(F.broadcast(table.frame), list(table.key), how)
        else:
            joined = _skew_aware_join(joined, table.frame, hot_keys[table.key], how)
    return to_scratch(joined) if hot_keys and read_again else joined


def lookup_skewed(
    rows: DataFrame,
    uses: SizedTable,
    *tables: SizedTable,
    cluster_key: Key | None = None,
) -> DataFrame:
    """Run a left `lookup` on rows that are heavily skewed on one key.

    Column `n` of `uses` holds the approximate frequency of each key value. If a table with that key
    is too large to broadcast, its most frequent keys are broadcast up to the size limit, and only
    rows with the remaining keys are shuffled. Broadcast joins run last to keep their columns out of
    the shuffles. `rows` is scanned twice, and each table's rows should be roughly uniform in size.

    Tables keyed by `cluster_key` are never broadcast, so the narrow rows are co-located ahead of a
    wide aggregation on that key.
    """

    def should_broadcast(table: SizedTable) -> bool:
        return table.key != cluster_key and fits_broadcast(table)

    plain_lookup = lookup(rows, *tables)
    key = list(uses.key)
    large_tables = [table for table in tables if not should_broadcast(table)]
    if not large_tables:
        return plain_lookup
    hot_keys = HotKeys.find_each(rows, [table.key for table in large_tables])
    skewed_tables = [table for table in large_tables if table.key == uses.key]
    frequent_keys = _find_frequent_keys(uses, skewed_tables)
    joined = rows
    if frequent_keys is None:
        skewed_tables = []
    else:
        large_tables = [table for table in large_tables if table.key != uses.key]
        joined = rows.join(frequent_keys, key, "left_anti")
        for table in skewed_tables:
            infrequent_df = table.frame.join(frequent_keys, key, "left_anti")
            joined = _skew_aware_join(
                joined, infrequent_df, hot_keys[table.key], "left"
            )
        joined = joined.unionByName(
            rows.join(frequent_keys, key, "left_semi"), allowMissingColumns=True
        )
    for table in sorted(large_tables, key=lambda table: table.key):
        joined = _skew_aware_join(joined, table.frame, hot_keys[table.key], "left")
    for table in skewed_tables:
        aliases = {
            name: f"_common_{name}" for name in table.frame.columns if name not in key
        }
        frequent_df = table.frame.join(
            frequent_keys, key, "left_semi"
        ).withColumnsRenamed(aliases)
        coalesced_cols = {
            name: F.coalesce(name, alias) for name, alias in aliases.items()
        }
        joined = joined.join(F.broadcast(frequent_df), key, "left").withColumns(
            coalesced_cols
        )
    joined = lookup(joined, *filter(should_broadcast, tables))
    return joined.select(
        [f"`{name.replace('`', '``')}`" for name in plain_lookup.columns]
    )


def semi_join_bucketed(
    bucketed_df: DataFrame, keys: SizedTable, n_buckets: int
) -> DataFrame:
    """Semi-join a bucketed table with `keys`, shuffling only the keys.

    If each bucket's keys fit in memory by measured size, a shuffled hash join also avoids the sort.
    """
    keys = keys.select()
    join_hint = (
        "shuffle_hash" if keys.n_bytes <= n_buckets * HASH_TABLE_BYTES else "merge"
    )
    partitioned_keys = keys.frame.repartition(n_buckets, *keys.key).hint(join_hint)
    return bucketed_df.join(partitioned_keys, list(keys.key), "left_semi")


class ClusteredRows:
    """Rows bucketed by a key, with hot keys salted, so that one shuffle can be reused."""

    def __init__(self, rows: DataFrame, keys: HotKeys):
        salted = rows.withColumn("_salt", keys.salt(rows))
        n_buckets = get_shuffle_partitions(rows.sparkSession)
        self._keys = keys
        self._salted = to_scratch_buckets(salted, n_buckets, *keys.key, "_salt")
        self.frame = self._salted.drop("_salt")

    def join(self, table: SizedTable, *other_tables: SizedTable) -> DataFrame:
        """Inner-join `table` on the clustering key without shuffling the bucketed rows.

        `other_tables` are then joined on their own keys; any too large to broadcast need a shuffle.
        """
        if fits_broadcast(table):
            joined = self.frame.join(F.broadcast(table.frame), list(self._keys.key))
        else:
            joined = _salted_join(self._salted, table.frame, self._keys, "inner")
        for other in other_tables:
            if fits_broadcast(other):
                joined = joined.join(F.broadcast(other.frame), list(other.key))
            else:
                keys = HotKeys.find(self.frame, *other.key)
                salted = joined.withColumn("_salt", keys.salt(joined))
                joined = _salted_join(salted, other.frame, keys, "inner", keys.n_rows)
        return joined


def fits_broadcast(table: SizedTable) -> bool:
    """Return whether broadcasts are enabled and the table is within the size threshold."""
    return table.n_bytes <= get_broadcast_threshold(table.frame.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the per-table broadcast limit in bytes, or -1 if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def rows_per_broadcast(table: SizedTable) -> int:
    """Return how many average-sized rows of the table fit within the broadcast threshold."""
    return (
        max(get_broadcast_threshold(table.frame.sparkSession), 0)
        * table.n_rows
        // max(table.n_bytes, 1)
    )


def cluster_by(rows: DataFrame, keys: HotKeys) -> DataFrame:
    """Repartition by key, salting hot keys to spread them across partitions.

    Useful before an aggregation whose state is much wider than its input: only narrow rows are
    shuffled, and the wide state is built about once per key.
    """
    hashed = rows.withColumn("_cluster", F.xxhash64(*keys.key, keys.salt(rows)))
    return repartition_by(hashed, "_cluster").drop("_cluster")


def repartition_by(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all shuffle partitions, for rows that are compute-heavy for their size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, raised if tasks would exceed `ROWS_PER_TASK`."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_hashes(
    rows: DataFrame, keys: list[Key], n_partitions: int
) -> tuple[list[dict[int, list[int]]], int]:
    """Return each key's hot hashes grouped by salt count, and the estimated total row count."""
    hashes = F.array(*(F.xxhash64(*key) for key in keys)).alias("hashes")
    sample = rows.select(hashes).sample(HOT_KEY_SAMPLE, seed=0)
    exploded = sample.select(F.posexplode("hashes").alias("key_no", "hash"))
    counts = exploded.groupBy("key_no", "hash").agg(F.count("*").alias("n"))
    n_sampled = counts.agg(F.sum("n")).scalar() / len(keys)
    hot_counts = counts.where(F.col("n") * n_partitions > n_sampled)
    totals = counts.agg(F.lit(-1), F.lit(0), F.zeroifnull(F.sum("n")))
    (*_, total), *hot_rows = sorted(hot_counts.union(totals).collect())
    hashes_by_key: list[dict[int, list[int]]] = [{} for _ in keys]
    for key_index, key_hash, n in hot_rows:
        n_salts = SALTS_PER_PARTITION << round(
            math.log2(n * n_partitions * len(keys) / total)
        )
        hashes_by_key[key_index].setdefault(n_salts, []).append(key_hash)
    return hashes_by_key, round(total / len(keys) / HOT_KEY_SAMPLE)


def _find_frequent_keys(
    uses: SizedTable, tables: Sequence[SizedTable]
) -> DataFrame | None:
    """Return the most frequent keys whose rows in each table fit in a broadcast.

    Returns None unless those keys account for more than half of all occurrences.
    """
    max_keys = min(map(rows_per_broadcast, tables), default=0)
    if max_keys == 0:
        return None
    # Safe to collect: distinct frequencies sum quickly, so there are few even with many keys.
    histogram = sorted(
        uses.frame.where("n > 0").groupBy("n").count().collect(), reverse=True
    )
    top_bins = histogram[
        : bisect_right(list(accumulate(n_keys for _, n_keys in histogram)), max_keys)
    ]
    if 2 * sum(map(math.prod, top_bins)) <= sum(map(math.prod, histogram)):
        return None
    return F.broadcast(uses.frame.where(F.col("n") >= top_bins[-1].n).select(*uses.key))


def _skew_aware_join(
    rows: DataFrame, table: DataFrame, hot_keys: HotKeys, how: str
) -> DataFrame:
    if hot_keys.hashes:
        return _salted_join(
            rows.withColumn("_salt", hot_keys.salt(rows)),
            table,
            hot_keys,
            how,
            hot_keys.n_rows,
        )
    return _shuffled_join(rows, table, hot_keys.key, how, hot_keys.n_rows)


def _shuffled_join(
    rows: DataFrame, table: DataFrame, key: Key, how: str, n_rows: int
) -> DataFrame:
    n_partitions = choose_num_partitions(rows.sparkSession, n_rows)
    if n_partitions > get_shuffle_partitions(rows.sparkSession):
        rows = rows.repartition(n_partitions, *key)
        table = table.repartition(n_partitions, *key)
    return rows.join(table, list(key), how)


def _salted_join(
    salted: DataFrame,
    table: DataFrame,
    hot_keys: HotKeys,
    how: str,
    n_shuffled_rows: int = 0,
) -> DataFrame:
    # Cast the join keys to matching types so that equal keys hash identically on both sides.
    key_casts = {
        name: F.col(name).try_cast(salted.schema[name].dataType)
        for name in hot_keys.key
    }
    all_salts = F.explode(F.sequence(F.lit(0), hot_keys.n_salts() - 1))
    replicated = table.withColumns(key_casts).withColumn("_salt", all_salts)
    return _shuffled_join(
        salted, replicated, (*hot_keys.key, "_salt"), how, n_shuffled_rows
    ).drop("_salt")
