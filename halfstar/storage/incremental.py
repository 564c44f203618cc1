"""Incremental Parquet tables that support batch appends and upserts.

Each batch is published as a version containing only its own rows, so writes never read or rewrite
existing data. Batches with an already published tag are skipped, which makes replays idempotent.
Batches are merged on read until `compact` rewrites them as one.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.operators.joins import semi_join_bucketed, get_shuffle_partitions
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import materialize, create_local_df
from halfstar.storage.versions import Versions, read_paths

_LAYOUT_FILE = "layout.json"


class _Layout(NamedTuple):
    """A manifest of the versions that make up a table, oldest first, and its bucket count."""

    parts: list[str]
    n_buckets: int


class _BatchedTable(ABC):
    def __init__(self, folder: Folder, schema: str):
        self.spark = folder.spark
        self.versions = Versions(folder)
        self.schema = schema

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""

    def compact(self) -> list[str]:
        """Rewrite the table as a single part and return the obsolete data paths."""
        parts = self._layout(self.versions).parts
        if len(parts) < 2:
            return []
        self._publish(self.read(), "", is_whole=True)
        return [self._rows(part).path for part in parts]

    @abstractmethod
    def _write(self, df: DataFrame, folder: Folder, base_layout: _Layout) -> None:
        """Write one batch."""

    def _publish(self, df: DataFrame, tag: str, is_whole: bool) -> None:
        versions = self.versions.as_listed()
        if tag and versions.has(tag):
            return
        base_layout = self._empty_layout() if is_whole else self._layout(versions)
        fields = StructType.fromDDL(self.schema)
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )
        with versions.publish(tag) as version:
            self._write(typed_df, self._rows(version.name), base_layout)
            layout = base_layout._replace(parts=[*base_layout.parts, version.name])
            version.write_json(_LAYOUT_FILE, layout._asdict())

    def _layout(self, versions: Versions) -> _Layout:
        latest = versions.latest()
        return (
            _Layout(**latest.folder.read_json(_LAYOUT_FILE))
            if latest
            else self._empty_layout()
        )

    def _empty_layout(self) -> _Layout:
        return _Layout([], get_shuffle_partitions(self.spark))

    def _rows(self, part: str) -> Folder:
        return self.versions.folder / part / "rows"


class AppendTable(_BatchedTable):
    """An append-only table."""

    def read(self) -> DataFrame:
        paths = [self._rows(part).path for part in self._layout(self.versions).parts]
        return read_paths(self.spark, paths, self.schema)

    def append(self, df: DataFrame, tag: str = "") -> None:
        self._publish(df, tag, is_whole=False)

    def _write(self, df: DataFrame, folder: Folder, base_layout: _Layout) -> None:
        folder.write(df)


class KeyedTable(_BatchedTable):
    """An upsert table in which each batch replaces all existing rows for the keys it contains.

    The table is bucketed by key, so reads and joins with incoming batches do not shuffle stored
    rows. The bucket count is the session's shuffle partition count at the last full write.
    """

    def __init__(self, folder: Folder, schema: str, key: Sequence[str]):
        super().__init__(folder, schema)
        self.key = list(key)

    def read(self) -> DataFrame:
        layout = self._layout(self.versions)
        return self._newest(self._scan(layout), layout)

    def with_stored(self, batch_df: DataFrame) -> DataFrame:
        """Add a `stored` struct with the existing row for each key, or null if there is none.

        Only the batch's range of the first key column is read.
        """
        layout = self._layout(self.versions)
        first_key = F.col(self.key[0])
        batch = materialize(
            batch_df, *self.key, low=F.min(first_key), high=F.max(first_key)
        )
        in_range_df = self._scan(layout).where(
            first_key.between(batch.stats["low"], batch.stats["high"])
        )
        matched_df = self._newest(
            semi_join_bucketed(in_range_df, batch, layout.n_buckets), layout
        )
        stored_df = matched_df.select(*self.key, F.struct("*").alias("stored"))
        partitioned_df = batch.frame.repartition(layout.n_buckets, *self.key)
        return partitioned_df.join(stored_df.hint("merge"), self.key, "left")

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Replace the entire table with `df`."""
        self._publish(df, tag, is_whole=True)

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        self._publish(df, tag, is_whole=False)

    def _scan(self, layout: _Layout) -> DataFrame:
        if not layout.parts:
            return create_local_df(self.spark, [], self.schema)
        version_prefixes = ",".join(part.partition("-")[0] for part in layout.parts)
        parts_glob = self._rows("{" + version_prefixes + "}{,-*}")
        return parts_glob.read_buckets(
            f"{self.schema}, _part int", layout.n_buckets, *self.key
        )

    def _newest(self, df: DataFrame, layout: _Layout) -> DataFrame:
        if len(layout.parts) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_part"))
            )
            df = df.withColumn("_age", recency_rank).where("_age = 1")
        return df.drop("_part", "_age")

    def _write(self, df: DataFrame, folder: Folder, base_layout: _Layout) -> None:
        partitioned_df = df.repartition(base_layout.n_buckets, *self.key)
        versioned_df = partitioned_df.withColumn("_part", F.lit(len(base_layout.parts)))
        folder.write_buckets(versioned_df, base_layout.n_buckets, *self.key)
