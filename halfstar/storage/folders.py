"""Directory operations on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Write options for sorted tables read with selective filters: small pages improve page skipping.
PAGE_ROWS = 2_000
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": str(PAGE_ROWS)}

# Write options for large tables of IDs and timestamps: columns whose cardinality is too high for
# dictionary encoding are bit-packed.
PACKED_INTEGER_OPTIONS = {"parquet.writer.version": "PARQUET_2_0"}

# Write options for large tables of IDs and fitted values, which the default codec barely compresses.
COMPACT_OPTIONS = {**PACKED_INTEGER_OPTIONS, "compression": "zstd"}


@dataclass(frozen=True)
class Folder:
    """A path or URI that holds a Parquet table, small JSON files or subdirectories.

    Writes never overwrite data: writing to an existing path raises an error.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def full_path(self) -> str:
        """The fully qualified path. Spark's catalog would resolve a relative path differently."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def hadoop(self) -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` for this directory."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory is missing."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Write the rows as a Parquet table and return a DataFrame that reads it."""
        rows.write.options(**options).parquet(
            self.path, partitionBy=list(partition_by) or None
        )
        return self.read(rows.schema)

    def write_buckets(self, rows: DataFrame, n_buckets: int, *key: str) -> DataFrame:
        """Like `write`, but bucket and sort by `key` so joins on it do not shuffle this table."""
        with passing_table_name(self.spark) as table_name:
            writer = rows.write.bucketBy(n_buckets, *key).sortBy(*key)
            writer.saveAsTable(table_name, format="parquet", path=self.full_path)
            return self.spark.table(table_name)

    def read_buckets(self, schema: str, n_buckets: int, *key: str) -> DataFrame:
        """Read data written by `write_buckets`. The path may be a glob over several directories."""
        location = self.full_path.replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(key)
        with passing_table_name(self.spark) as table_name:
            self.spark.sql(f"""
                CREATE TABLE {table_name} ({schema}) USING parquet LOCATION '{location}'
                CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {n_buckets} BUCKETS
            """)
            return self.spark.table(table_name)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write_json(self, name: str, value: Any) -> None:
        file_system, path = (self / name).hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        file_system, path = (self / name).hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


@contextmanager
def passing_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table and drop the table on exit.

    Spark only supports bucketing for tables registered in its catalog.
    """
    table_name = f"halfstar_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
