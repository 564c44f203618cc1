"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage, survives the loss of any executor, and can be scanned by column. Its
size is measured while it is written, which is what later allows or forbids broadcasting it. It is
deleted at the end of the enclosing `scratch_scope`, or else when the application ends.
"""

from __future__ import annotations

import gc
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.session import is_local
from halfstar.storage.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
RELEASE_SHUFFLES_SETTING = "spark.halfstar.releaseShuffles"

# In-memory size of a row in a hash table: one word per field, plus a fixed per-row overhead.
_WORD_BYTES = 8
_OVERHEAD_WORDS = 3

_scratch_roots: dict[tuple[str, str], str] = {}
_written_in_scope: ContextVar[list[Folder]] = ContextVar("written_in_scope")


@dataclass(frozen=True)
class SizedTable:
    """A stored table with size statistics and at most one row per `key`, if a key is set."""

    frame: DataFrame
    key: tuple[str, ...]
    stats: Mapping[str, Any]
    scratch: Folder | None = None

    @property
    def n_rows(self) -> int:
        return self.stats["n_rows"]

    @property
    def n_bytes(self) -> int:
        """The estimated uncompressed in-memory size, in bytes."""
        schema = self.frame.schema
        fixed_bytes = self.n_rows * _WORD_BYTES * (len(schema) + _OVERHEAD_WORDS)
        return fixed_bytes + (
            self.stats["long_bytes"] if _get_variable_length_fields(schema) else 0
        )

    def select(self, *columns: Column | str) -> SizedTable:
        """Select the key and the given columns.

        Size statistics are reused, so string and array values must not grow.
        """
        return replace(self, frame=self.frame.select(*self.key, *columns))

    def where(self, condition: Column, n_rows: int | None = None) -> SizedTable:
        """Filter rows. Unless `n_rows` is given, the previous size is kept as an upper bound."""
        stats = self.stats if n_rows is None else {**self.stats, "n_rows": n_rows}
        return replace(self, frame=self.frame.where(condition), stats=stats)

    def keyed_by(self, *key: str) -> SizedTable:
        """Return the same table with a different join key, which must also be unique."""
        return replace(self, key=key)

    def rename_key(self, *names: str) -> SizedTable:
        renamed_df = self.frame.withColumnsRenamed(
            dict(zip(self.key, names, strict=True))
        )
        return replace(self, frame=renamed_df, key=names)

    def discard(self) -> None:
        """Delete the scratch files early if `materialize` wrote them; otherwise do nothing."""
        if self.scratch is not None:
            _delete_scratch(self.scratch)


def to_scratch(rows: DataFrame, **options: str) -> DataFrame:
    """Write the rows to a scratch table and return a DataFrame that reads it."""
    return _new_scratch_folder(rows.sparkSession).write(rows, **options)


def to_scratch_buckets(
    rows: DataFrame, n_buckets: int, *key: str, shuffle: bool = True
) -> DataFrame:
    """Like `to_scratch`, but bucket by `key` so later joins and aggregations on it avoid a shuffle.

    Set `shuffle=False` if each partition already contains rows for only one or a few buckets.
    """
    folder = _new_scratch_folder(rows.sparkSession)
    partitioned_df = rows.repartition(n_buckets, *key) if shuffle else rows
    return folder.write_buckets(partitioned_df, n_buckets, *key)


class ScratchBuckets:
    """A bucketed scratch table that is written incrementally without shuffling."""

    def __init__(self, spark: SparkSession, n_buckets: int, *key: str):
        self._folder = _new_scratch_folder(spark)
        self._layout = (n_buckets, *key)

    def add(self, rows: DataFrame) -> DataFrame:
        """Append the rows and return a DataFrame over all parts written so far."""
        (self._folder / uuid.uuid4().hex).write_buckets(rows, *self._layout)
        return (self._folder / "*").read_buckets(
            rows.schema.toNullable().toDDL(), *self._layout
        )


def materialize(rows: DataFrame, *key: str, **stats: Column) -> SizedTable:
    """Like `to_scratch`, but collect size statistics and any extra aggregates during the write."""
    folder = _new_scratch_folder(rows.sparkSession)
    observation = Observation()
    stored_df = folder.write(
        rows.observe(observation, *_build_stats_aggregates(rows, stats))
    )
    return SizedTable(stored_df, key, observation.get, folder)


def materialize_buckets(
    rows: DataFrame, n_buckets: int, *key: str, **stats: Column
) -> SizedTable:
    """Like `materialize`, but bucket by `key`. Each task writes one file per bucket it holds."""
    folder = _new_scratch_folder(rows.sparkSession)
    stored_df = folder.write_buckets(rows, n_buckets, *key)
    return replace(measure_table(stored_df, *key, **stats), scratch=folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in the `with` block or decorated function."""
    scratch_folders: list[Folder] = []
    token = _written_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        for folder in scratch_folders:
            _delete_scratch(folder)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then clean up its scratch tables and shuffle files."""
    folder = _new_scratch_folder(spark)
    with scratch_scope():
        result = folder.write(compute())
    cleanup_shuffle_files(spark)
    return result


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files, typically between two large steps of a job.

    Spark's ContextCleaner relies on garbage collection, which it otherwise forces only every 30
    minutes. GC pauses every job in the session, so if disk space is ample, disable this by setting
    `RELEASE_SHUFFLES_SETTING` to false.
    """
    if spark.conf.get(RELEASE_SHUFFLES_SETTING, "true").lower() == "true":
        gc.collect()
        spark._jvm.System.gc()


def measure_table(rows: DataFrame, *key: str, **stats: Column) -> SizedTable:
    """Compute size statistics without materializing. Use for inputs that are cheap to reread."""
    return SizedTable(
        rows, key, rows.agg(*_build_stats_aggregates(rows, stats)).first().asDict()
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Embed a few local rows of numbers, strings and lists as a literal in the query plan."""
    row_type = StructType.fromDDL(schema)
    rows_literal = F.from_json(F.lit(json.dumps(rows)), ArrayType(row_type))
    return spark.range(0, 1, numPartitions=1).select(F.inline(rows_literal))


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to the application's temporary directory.
    Spark removes that directory when the session stops.
    """
    path = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path is None and not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return Folder(spark, path or SparkFiles.getRootDirectory())


def resolve_output_folder(
    spark: SparkSession, path: str | None, job_name: str
) -> Folder:
    """Return the given output directory, or a new one under the shared directory.

    Neither is subject to scratch cleanup.
    """
    if path is not None:
        return Folder(spark, path)
    return (
        get_shared_folder(spark) / "halfstar-output" / f"{job_name}-{uuid.uuid4().hex}"
    )


def _new_scratch_folder(spark: SparkSession) -> Folder:
    """Allocate a unique path under this application's scratch root, which is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder.path)
    if cache_key not in _scratch_roots:
        root = shared_folder / f"halfstar-scratch-{uuid.uuid4().hex}"
        file_system, path = root.hadoop()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _scratch_roots[cache_key] = root.path
    folder = Folder(spark, _scratch_roots[cache_key]) / uuid.uuid4().hex
    _written_in_scope.get([]).append(folder)
    return folder


def _delete_scratch(folder: Folder) -> None:
    file_system, path = folder.hadoop()
    file_system.delete(path, True)


def _build_stats_aggregates(
    rows: DataFrame, stats: Mapping[str, Column]
) -> list[Column]:
    size_exprs = [
        f"nvl(sum({_byte_size_expr(field)}), 0)"
        for field in _get_variable_length_fields(rows.schema)
    ]
    return [
        F.expr("count(*) AS n_rows"),
        F.expr(f"{' + '.join(size_exprs) or 0} AS long_bytes"),
        *(column.alias(name) for name, column in stats.items()),
    ]


def _get_variable_length_fields(schema: StructType) -> list[StructField]:
    """Return the variable-length fields, whose values do not fit in a single word."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    return [
        field for field in schema if isinstance(field.dataType, variable_length_types)
    ]


def _byte_size_expr(field: StructField) -> str:
    match field.dataType:
        case StringType() | BinaryType():
            return f"octet_length(`{field.name}`)"
        case ArrayType(elementType=NumericType()):
            return f"array_size(`{field.name}`) * {_WORD_BYTES}"
        case ArrayType(elementType=ArrayType(elementType=NumericType())):
            return f"array_size(flatten(`{field.name}`)) * {_WORD_BYTES}"
        case _:
            return f"octet_length(to_json(`{field.name}`))"
