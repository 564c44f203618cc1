"""Base class for rating feed jobs: source setup, exactly-once batches and restart recovery.

The feed is a directory of Parquet files written by a collector. Events may be redelivered or
arrive years late, so no watermark is set and late data is never dropped. Job state lives in
Spark's state store, on disk rather than on the heap, and each batch accesses only its own keys.
Only changed rows are written to the job's tables.
"""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.cleaning import fingerprint, filter_usable
from halfstar.session import is_local
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.storage.folders import Folder
from halfstar.storage.incremental import AppendTable, KeyedTable
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.versions import Versions

FILES_PER_BATCH = 64
REPLAY_BATCHES = 3

# Applied to a job's query unless already set on the session.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


class FeedJob(ABC):
    """A streaming job that keeps its tables and its checkpoint in one output folder.

    On restart, Spark replays at most the last batch, with the same rows and batch id. The tables
    skip batches whose tag is already committed, so no data is lost or duplicated.
    """

    settings: Mapping[str, str] = STATE_STORE_DEFAULTS

    def __init__(self, output: Folder):
        self.output = output
        self.spark = output.spark

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Define the streaming transformation. By default, keep valid events and deduplicate."""
        return filter_usable(feed_df).dropDuplicates(["event_id"])

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self,
        feed_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Poll for new files every `interval`, or if unset, process the available files and stop."""
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        feed_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)
        writer = (
            self.prepare(feed_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.output / "checkpoint").path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._on_batch)
        )
        with _query_start_lock, _temporary_conf_defaults(self.spark, self.settings):
            return writer.start()

    def catch_up(
        self, feed_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(feed_dir, files_per_batch).awaitTermination()
        return self.read()

    def replay(self, feed_df: DataFrame, n_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Backfill from `feed_df` by writing it once to the job's `inbox` and processing it."""
        inbox = (self.output / "inbox").path
        replayed = Versions(self.output / "replayed")
        files_per_batch = math.ceil(max(feed_df.rdd.getNumPartitions(), 1) / n_batches)
        if not replayed.has(digest := fingerprint(feed_df)):
            with replayed.publish(digest):
                feed_df.repartition(n_batches * files_per_batch).write.parquet(
                    inbox, mode="append"
                )
        return self.catch_up(inbox, files_per_batch)

    def compact(self) -> list[str]:
        """Compact each table into one part and return the obsolete folders. Call between runs."""
        tables = (
            attr
            for attr in vars(self).values()
            if isinstance(attr, AppendTable | KeyedTable)
        )
        return [path for table in tables for path in table.compact()]

    @scratch_scope()
    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the streaming state is updated once, however often it is read.
        # Read it back through the job's session because the stream's session has AQE disabled.
        batch_folder = Folder(self.spark, materialize(batch_df).scratch.path)
        self.apply(batch_folder.read(batch_df.schema), f"batch-{batch_id}")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config at startup."""
    defaults = dict(settings)
    if is_local(spark):
        # Each partition opens its own state store, so the default of 200 is excessive locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
