"""Atomic, versioned publishing of job output.

Each attempt writes to a new directory (`v000001`, `v000002`, ...) and adds a commit marker once all
its tables are written. Readers only see committed versions, so an interrupted job leaves the
previous result readable and a rerun supersedes it. No renames or deletes are needed, so this is as
safe on object stores as on HDFS. Each output directory supports only one writer at a time.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.folders import Folder
from halfstar.storage.scratch import scratch_scope, create_local_df

COMPLETE_MARKER = "_COMPLETE"
_VERSION_NAME = re.compile(r"v(\d+)(?:-(.+))?")


class NoPublishedVersionError(FileNotFoundError):
    """Raised when a directory contains no committed version."""


class Version(NamedTuple):
    """A single write attempt. Its tag identifies the source input or batch."""

    number: int
    tag: str
    folder: Folder


class Versions:
    """Lists and publishes the versions in an output directory."""

    def __init__(self, folder: Folder, cached_versions: list[Version] | None = None):
        self.folder = folder
        self._listed = cached_versions

    def as_listed(self) -> "Versions":
        """Snapshot the directory listing for repeated lookups and at most one publish."""
        return Versions(self.folder, self._attempts())

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first."""
        for version in self._attempts():
            if (version.folder / COMPLETE_MARKER).exists():
                yield version

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def has(self, tag: str) -> bool:
        """Return whether any committed version has the given tag."""
        tagged_versions = (
            version for version in self._attempts() if version.tag == tag
        )
        return any(
            (version.folder / COMPLETE_MARKER).exists() for version in tagged_versions
        )

    def current(self) -> Folder:
        """Return the directory of the latest committed version."""
        latest = self.latest()
        if latest is None:
            raise NoPublishedVersionError(
                f"{self.folder.path} holds no completely written version"
            )
        return latest.folder

    @contextmanager
    def publish(self, tag: str = "") -> Iterator[Folder]:
        """Yield a new version directory and commit it if the block exits without error."""
        next_number = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        folder = self.folder / (
            f"v{next_number:06d}-{tag}" if tag else f"v{next_number:06d}"
        )
        yield folder
        folder.write_json(COMPLETE_MARKER, {})

    def publish_once(self, tag: str, write_fn: Callable[[Folder], object]) -> Folder:
        """Publish the output of `write_fn`, unless the current version already has this tag.

        Any scratch tables created by `write_fn` are deleted afterwards.
        """
        versions = self.as_listed()
        latest = versions.latest()
        if tag and latest is not None and latest.tag == tag:
            return latest.folder
        with scratch_scope(), versions.publish(tag) as folder:
            write_fn(folder)
        return folder

    def _attempts(self) -> list[Version]:
        if self._listed is not None:
            return self._listed
        matches = filter(None, map(_VERSION_NAME.fullmatch, self.folder.children()))
        versions = [Version(int(m[1]), m[2] or "", self.folder / m[0]) for m in matches]
        return sorted(versions, key=lambda version: version.number, reverse=True)


def make_settings_tag(settings: object) -> str:
    """Return a short hash of the settings, whose `repr` must include all their values."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:12]


def read_versions(
    spark: SparkSession, versions: Iterable[Version], name: str, schema: str
) -> DataFrame:
    """Read the named table from each of the given versions into a single DataFrame."""
    return read_paths(
        spark, [(version.folder / name).path for version in versions], schema
    )


def read_paths(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def publish_table(output: Folder, name: str, df: DataFrame) -> DataFrame:
    """Publish a single table as a new version and return a DataFrame that reads it."""
    with Versions(output).publish() as version:
        return (version / name).write(df)


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the named table from the current version in a job's output directory."""
    return (Versions(Folder(spark, output_dir)).current() / name).read()
