"""Directories of zip files, listed and read through Spark's file systems and credentials."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.text import MAX_DIGITS
from halfstar.operators.cleaning import fingerprint
from halfstar.operators.joins import repartition_by
from halfstar.sources.archives import UnpackedArchives
from halfstar.sources.task_files import TaskFolder
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import to_scratch
from halfstar.storage.versions import Versions

# Number of hash buckets that `archive_id_per_series` reserves to distinguish series.
_N_SERIES = 10**6

# Approximate number of compressed bytes per task when combining small files.
_BYTES_PER_TASK = 16 << 20

_NUMERIC_SUFFIX_PATTERN = r"(?i)((?:\A-)?[0-9]+(?:[-_.][0-9]+)*)\.zip\z"
_MAX_FILE_LENGTH_SETTING = "spark.sql.sources.binaryFile.maxLength"


def archive_id_of(file_name: Column) -> Column:
    """The number or date that ends the name: 42 of `export-00042.zip`, 202101 of `a-2021-01.zip`.

    The id puts uploads in order. A name without a number gets a negative id from its hash, so it
    counts as an early upload.
    """
    return F.coalesce(_parse_archive_id(file_name), _hashed_id(file_name))


def archive_id_per_series(file_name: Column) -> Column:
    """Derive an archive ID from the file name's numeric suffix and series prefix.

    `eu-1.zip` and `us-1.zip` are treated as separate exports, and both sort before `eu-2.zip`.
    """
    series = F.pmod(
        F.xxhash64(F.regexp_replace(file_name, _NUMERIC_SUFFIX_PATTERN, "")),
        F.lit(_N_SERIES),
    )
    composite_id = F.try_add(
        F.try_multiply(_parse_archive_id(file_name), F.lit(_N_SERIES)), series
    )
    return F.coalesce(composite_id, _hashed_id(file_name))


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for deriving archive IDs and handling files too large to load as a single value.

    With `stream_large`, tasks stream large files directly, which requires a file system supported
    by `task_files`. Otherwise, large files cannot be read.
    """

    id_of: Callable[[Column], Column] = archive_id_of
    max_whole_bytes: int = 1 << 30
    stream_large: bool = False


class ArchiveFolder:
    """A snapshot listing of the zip files in a directory, excluding subdirectories."""

    def __init__(
        self, spark: SparkSession, path: str, options: ArchiveOptions = ArchiveOptions()
    ):
        self._folder = Folder(spark, path)
        self._options = options
        reader = spark.read.options(
            pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
        )
        self._scan = reader.format("binaryFile").load(path)

        sizes = self._own_files(self._scan).select("file_name", "length")
        sizes = sizes.coalesce(spark.sparkContext.defaultParallelism)
        listed_files = self._own_files(_listed_paths(self._scan)).join(
            sizes, "file_name", "left"
        )
        n_bytes = F.zeroifnull("length")
        max_bytes = min(
            options.max_whole_bytes, int(spark.conf.get(_MAX_FILE_LENGTH_SETTING))
        )
        metadata = listed_files.withColumns(
            {"n_bytes": n_bytes, "is_large": n_bytes > max_bytes}
        )
        self._files = to_scratch(metadata.drop("path", "length"))

    def files(self) -> DataFrame:
        """Return `archive_id`, `file_name`, `n_bytes` and `is_large` for each file."""
        return self._files

    def can_read(self) -> Column:
        """Return a predicate on `files` for those within the size limit or allowed to stream."""
        return ~F.col("is_large") | self._options.stream_large

    def unpack(self, files: DataFrame) -> UnpackedArchives:
        """Decompress the given files that satisfy `can_read`, without opening any others.

        `files` must be bounded in size, because per-file metadata is collected to the driver.
        """
        small_files = files.where("n_bytes > 0 AND NOT is_large")
        selected = small_files.select(F.xxhash64("file_name"), "n_bytes").collect()
        hashes = ", ".join(f"{name_hash}L" for name_hash, _ in selected)
        # Filter on file metadata so that Spark prunes files while planning the scan.
        hashed_scan = self._scan.withColumn(
            "wanted", F.xxhash64(_percent_decode("_metadata.file_name"))
        )
        contents = self._own_files(hashed_scan.where(f"wanted IN ({hashes or 'NULL'})"))
        contents = contents.coalesce(
            _choose_num_tasks(files.sparkSession, [size for _, size in selected])
        )
        empty_files = files.where("n_bytes = 0").withColumn("content", F.lit(b""))
        archives = contents.unionByName(empty_files, allowMissingColumns=True)

        large_files = files.where(F.col("is_large") & self.can_read())
        if not self._options.stream_large or large_files.isEmpty():
            return UnpackedArchives(archives)
        archives = archives.unionByName(
            repartition_by(large_files, "file_name"), allowMissingColumns=True
        )
        return UnpackedArchives(archives, TaskFolder.of(self._folder).open)

    def _own_files(self, df: DataFrame) -> DataFrame:
        """Keep rows whose `path` is a top-level file, and add `archive_id` and `file_name`."""

        def path_depth(path: Column) -> Column:
            return F.regexp_count(
                F.regexp_replace(path, "^[^/]*:(//[^/]*)?", ""), F.lit("/[^/]")
            )

        name = F.substring_index("path", "/", -1)
        top_level_df = df.where(
            path_depth(F.col("path")) == path_depth(F.lit(self._folder.full_path)) + 1
        )
        return top_level_df.withColumns(
            {"archive_id": self._options.id_of(name), "file_name": name}
        )


def export_archives(archives: DataFrame, output: Folder) -> Folder:
    """Publish each archive as `<archive_id>.zip`, unless the current version already matches.

    Spark has no binary file writer, so the output must use a file system supported by `task_files`.
    """
    uploads = archives.select("archive_id", "content")

    def write_version(version: Folder) -> None:
        file_system, path = version.hadoop()
        file_system.mkdirs(path)
        folder = TaskFolder.of(version)

        def write_partition(rows: Iterator[Row]) -> None:
            for archive_id, content in rows:
                folder.write(f"{archive_id}.zip", content)

        uploads.foreachPartition(write_partition)

    return Versions(output).publish_once(fingerprint(uploads), write_version)


def _choose_num_tasks(spark: SparkSession, sizes: list[int]) -> int:
    """Return the maximum useful number of tasks for reading files of the given sizes.

    Spark assigns only a few files to each task, however small they are, so task startup can
    dominate read time. It also groups the largest files together, so those limit files per task.
    """
    cumulative_sizes = accumulate(sorted(sizes, reverse=True)[1:])
    files_per_task = 1 + sum(total <= _BYTES_PER_TASK for total in cumulative_sizes)
    return max(
        math.ceil(len(sizes) / files_per_task),
        2 * spark.sparkContext.defaultParallelism,
    )


def _listed_paths(scan: DataFrame) -> DataFrame:
    """Return every `path` in the scan's file index, including empty files that the scan skips."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    jdf = spark._jsparkSession.createDataset(uris, spark._jvm.Encoders.STRING()).toDF()
    return DataFrame(jdf, spark).select(_percent_decode("value").alias("path"))


def _percent_decode(uri_col: str) -> Column:
    """Decode a percent-encoded column. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))


def _parse_archive_id(file_name: Column) -> Column:
    suffix = F.regexp_extract(file_name, _NUMERIC_SUFFIX_PATTERN, 1)
    return F.regexp_replace(suffix, "(?<=[0-9])[-_.]", "").try_cast("long")


def _hashed_id(file_name: Column) -> Column:
    return -1 - F.pmod(F.xxhash64(file_name), F.lit(10**MAX_DIGITS))
