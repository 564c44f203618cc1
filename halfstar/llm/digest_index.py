"""Exact deduplication against a persistent index of SHA-256 digests.

The index is a Spark table bucketed and sorted by digest. Each batch is aggregated to one row per
digest and checked against the index with a sort-merge anti-join, and new digests are appended as a
new published version. The anti-join is derived from an outer join, so the same pass also finds the
retained row for each known text. Only the batch's digests are shuffled, never the index or the
texts.

The oldest live version has one sorted file per bucket, so it is scanned without sorting. Only the
versions appended since then need to be sorted together, until `compact` merges all of them into one.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.rows import ROW_KEY, select_kept_documents, row_key
from halfstar.operators.cleaning import fingerprint_from_sums, fingerprint_sums
from halfstar.operators.joins import lookup, get_shuffle_partitions
from halfstar.storage.folders import Folder, passing_table_name
from halfstar.storage.scratch import materialize, to_scratch
from halfstar.storage.versions import Version, Versions

_LAYOUT_FILE = "layout.json"
_ENTRY_COLUMNS = ("keep_id", "delivery")

# Make Spark read each bucket in one task, and use its sort order if the bucket is a single file.
_BUCKET_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class DigestIndex:
    """Maps the digest of every text seen so far to the ID of its retained row.

    Texts are compared byte for byte, and null equals empty. The first batch containing a text
    retains its row with the largest `doc_id`; null IDs sort lowest. Reruns are idempotent: a known
    batch, identified by its tag or, if untagged, by a fingerprint of its rows, retains the texts it
    introduced before and adds only those missing from the index. The first batch fixes the number
    of buckets, which defaults to the session's shuffle partition count.
    """

    def __init__(self, folder: Folder, n_buckets: int | None = None):
        self.spark = folder.spark
        self._versions = Versions(folder)
        if latest := self._versions.latest():
            n_buckets = latest.folder.read_json(_LAYOUT_FILE)["n_buckets"]
        self.n_buckets = n_buckets or get_shuffle_partitions(self.spark)

    def add(self, docs: DataFrame, tag: str = "") -> DataFrame:
        """Index a batch; return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` per row.

        `group_size` is the number of rows in the batch with the same text. Duplicates of the
        retained row (same `doc_id` and text) are all reported as kept.
        """
        return self._decide(docs, tag).drop(*ROW_KEY)

    def drop_copies(self, docs: DataFrame, tag: str = "") -> DataFrame:
        """Index a batch and return exactly one of its rows for each new text."""
        return select_kept_documents(docs, self._decide(docs, tag))

    def compact(self) -> None:
        """Rewrite the index so each bucket has one sorted file instead of one per batch."""
        with _sorted_bucket_scan(self.spark), self.table() as index_df:
            self._publish(
                index_df.repartition(self.n_buckets, "digest"), "", is_whole=True
            )

    @contextmanager
    def table(self, versions: Sequence[Version] | None = None) -> Iterator[DataFrame]:
        """Yield the index as a temporary bucketed table of `digest`, `keep_id` and `delivery`."""
        versions = self._live_versions() if versions is None else versions
        with passing_table_name(self.spark) as table_name:
            self.spark.sql(f"""
                CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT, delivery INT, version INT)
                USING parquet PARTITIONED BY (version)
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS
                LOCATION {_quote_location(self._versions.folder)}
            """)
            partition_specs = [
                f"PARTITION (version = {number}) LOCATION {_quote_location(folder / 'digests')}"
                for number, _, folder in versions
            ]
            if partition_specs:
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}"
                )
            yield self.spark.table(table_name).drop("version")

    def merge_join(
        self, digests_df: DataFrame, index_df: DataFrame, how: str
    ) -> DataFrame:
        """Repartition the digests to match the index's buckets, then sort-merge join the two."""
        partitioned_df = digests_df.repartition(self.n_buckets, "digest")
        return partitioned_df.join(index_df.hint("merge"), "digest", how)

    @contextmanager
    def with_entries(self, digests_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the digests with their `keep_id` and `delivery`, which are null if not indexed.

        The DataFrame is only valid inside the `with` block.
        """
        live_versions = list(self._live_versions())
        with _sorted_bucket_scan(self.spark), self.table(live_versions[-1:]) as base_df:
            joined_df = self.merge_join(digests_df, base_df, "left")
            if len(live_versions) < 2:
                yield joined_df
                return
            with self.table(live_versions[:-1]) as appended_df:
                delta_df = appended_df.select(
                    "digest", F.struct(*_ENTRY_COLUMNS).alias("later")
                )
                coalesced_cols = {
                    name: F.coalesce(name, f"later.{name}") for name in _ENTRY_COLUMNS
                }
                joined_df = joined_df.join(delta_df.hint("merge"), "digest", "left")
                yield joined_df.withColumns(coalesced_cols).drop("later")

    def _decide(self, docs: DataFrame, tag: str) -> DataFrame:
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
        hashed_df = docs.select(F.col("doc_id").cast("long"), *row_key(), digest)
        materialized = materialize(
            hashed_df, sums=fingerprint_sums(["doc_id", "digest"])
        )
        rows_df = materialized.frame
        tag = tag or fingerprint_from_sums(materialized.stats["sums"])
        digests_df = rows_df.groupBy("digest").agg(
            F.max("doc_id").alias("last_id"), F.count("*").alias("group_size")
        )
        resolved_df = self._append(digests_df, tag)
        duplicates = materialize(
            resolved_df.where("group_size > 1 OR NOT is_new"), "digest"
        )

        is_unique = F.isnull("group_size")
        is_retained = F.col("is_new") & F.equal_null("doc_id", "keep_id")
        return lookup(rows_df, duplicates).select(
            "doc_id",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("keep_id"))
            .alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (is_unique | is_retained).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            *ROW_KEY,
        )

    def _append(self, digests_df: DataFrame, tag: str) -> DataFrame:
        """Append unseen digests to the index; return `keep_id` and `is_new` per input digest."""
        previous_tags = [version.tag for version in self._versions.newest_first()][::-1]
        batch_id = F.lit([*previous_tags, tag].index(tag))
        with self.with_entries(digests_df) as lookup_df:
            joined_df = to_scratch(lookup_df)
        new_entries_df = joined_df.where(F.isnull("delivery")).select(
            "digest", F.col("last_id").alias("keep_id"), batch_id.alias("delivery")
        )
        if tag not in previous_tags or not new_entries_df.isEmpty():
            self._publish(
                new_entries_df.repartition(self.n_buckets, "digest"),
                tag,
                is_whole=False,
            )
        return joined_df.withColumn(
            "is_new", F.coalesce("delivery", batch_id) == batch_id
        ).selectExpr(
            "digest", "group_size", "is_new", "if(is_new, last_id, keep_id) AS keep_id"
        )

    def _publish(self, entries_df: DataFrame, tag: str, is_whole: bool) -> None:
        with self._versions.publish(tag) as version:
            (version / "digests").write_buckets(entries_df, self.n_buckets, "digest")
            version.write_json(
                _LAYOUT_FILE, {"n_buckets": self.n_buckets, "is_whole": is_whole}
            )

    def _live_versions(self) -> Iterator[Version]:
        for version in self._versions.newest_first():
            yield version
            if version.folder.read_json(_LAYOUT_FILE)["is_whole"]:
                return


@contextmanager
def _sorted_bucket_scan(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _BUCKET_SCAN_SETTINGS}
    for key, value in _BUCKET_SCAN_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _quote_location(folder: Folder) -> str:
    escaped = folder.full_path.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
