"""Ingest zipped exports into a catalogue and a ratings table enriched with title, genres and day.

The output folder has two subfolders. `loads` gets a version for each batch of new archives, holding
the parsed lines, the quarantine and a manifest of processed files. The manifests prevent a file
from being read twice and an archive id from being loaded twice. `tables` then gets the catalogue
and the new ratings, bucketed by movie. An existing partition is rewritten only if the catalogue
entry for one of its movies has changed.

When files share an archive id, the first readable one is loaded and the others are quarantined. To
retry a failed upload, resend it under a new file name with the same id; to add ratings, use a new
id.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.catalogue import get_latest_entries, with_movie_attributes
from halfstar.operators.cleaning import RATING_FIELDS, with_day
from halfstar.operators.joins import lookup
from halfstar.sources.archive_folders import ArchiveFolder, ArchiveOptions
from halfstar.sources.archives import filter_by_member
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA
from halfstar.sources.text import (
    filter_accepted,
    clear_accepted_text,
    parse_movie_lines,
    parse_rating_lines,
    filter_rejected,
)
from halfstar.sources.zip_members import MOVIES_MEMBER, RATINGS_MEMBER
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import materialize, scratch_scope, to_scratch
from halfstar.storage.versions import Versions, read_paths

logger = logging.getLogger(__name__)

# Maximum number of files per load. An interrupted ingest keeps its completed loads.
FILES_PER_LOAD = 50_000

N_FILM_BUCKETS = 16

# Quarantine reasons for valid files: too large to read whole, or same id as a loaded file, with
# identical or different content. Oversized files are retried once they can be read.
TOO_LARGE = "too_large"
REPEATED_ID = "repeated_archive_id"
TAKEN_ID = "archive_id_taken"

_FILE_SCHEMA = "archive_id long, file_name string"
_LINE_SCHEMA = f"{_FILE_SCHEMA}, member string, line_no long, line string"
_LOAD_SCHEMAS = {
    "files": f"{_FILE_SCHEMA}, digest string, reason string",
    "rating_lines": f"{_LINE_SCHEMA}, status string, {RATING_SCHEMA}",
    "movie_lines": f"{_LINE_SCHEMA}, status string, {MOVIE_SCHEMA}",
    "quarantine": f"{_LINE_SCHEMA}, reason string",
}
ENRICHED_SCHEMA = (
    f"archive_id long, {RATING_SCHEMA}, day date, title string, genres string"
)

# Manifest for a version of the tables: the `loads` it covers and the partitions (`parts`) that hold
# their ratings, each as a (version name, bucket) pair.
_CONTENTS_FILE = "contents.json"

PartitionId = tuple[str, int]


@dataclass(frozen=True)
class IngestedArchives:
    """A single version of the tables in an output folder."""

    output: Folder
    version: Folder

    @classmethod
    def current(cls, output: Folder) -> "IngestedArchives":
        return cls(output, Versions(output / "tables").current())

    @property
    def loads(self) -> list[str]:
        return self.version.read_json(_CONTENTS_FILE)["loads"]

    @property
    def parts(self) -> set[PartitionId]:
        return set(map(tuple, self.version.read_json(_CONTENTS_FILE)["parts"]))

    def ratings(self) -> DataFrame:
        return _read_partitions(self.output, self.parts)

    def catalogue(self) -> DataFrame:
        return (self.version / "catalogue").read(MOVIE_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the currently quarantined files and lines, each with a `reason`."""
        entries = _read_loaded_table(self.output, self.loads, "quarantine")
        processed_files = _read_loaded_table(self.output, self.loads, "files").where(
            ~_was_too_large()
        )
        pending_files = entries.where(_was_too_large()).join(
            processed_files, "file_name", "left_anti"
        )
        return entries.where(~_was_too_large()).unionByName(pending_files)


def ingest_archives(
    archive_dir: str, output: Folder, options: ArchiveOptions = ArchiveOptions()
) -> IngestedArchives:
    """Incrementally load new archives and update the tables."""
    with scratch_scope():
        inbox, n_files = (
            ArchiveFolder(output.spark, archive_dir, options),
            FILES_PER_LOAD,
        )
        while n_files == FILES_PER_LOAD:
            n_files = _load_next_files(inbox, output)
            logger.info("dealt with %d new files", n_files)
    loads = _list_load_names(output)
    tag = f"loads-{len(loads)}"
    tables = Versions(output / "tables")
    return IngestedArchives(
        output, tables.publish_once(tag, lambda v: _write(output, loads, v))
    )


@scratch_scope()
def _load_next_files(inbox: ArchiveFolder, output: Folder) -> int:
    """Publish the next batch of new files, in archive id order, and return the file count."""
    known_files = _read_loaded_table(output, _list_load_names(output), "files")
    retry_status = known_files.groupBy("file_name").agg(
        F.every(_was_too_large()).alias("is_waiting")
    )
    listed_files = inbox.files().join(retry_status, "file_name", "left")
    new_files = listed_files.where(
        F.isnull("is_waiting") | F.col("is_waiting") & inbox.can_read()
    )
    batch = materialize(
        new_files.orderBy("archive_id", "file_name").limit(FILES_PER_LOAD)
    )
    if batch.n_rows == 0:
        return 0

    unpacked = inbox.unpack(batch.frame)
    oversized_files = batch.frame.where(~inbox.can_read()).select(
        "archive_id", "file_name"
    )
    files = _with_quarantine_reason(unpacked.outcomes(), known_files).unionByName(
        oversized_files.withColumn("reason", F.lit(TOO_LARGE)), allowMissingColumns=True
    )
    files = to_scratch(files)
    bad_files = files.where(F.isnotnull("reason")).drop("digest")
    raw_lines = unpacked.lines(without=bad_files)
    parsed = {
        "rating_lines": parse_rating_lines(
            filter_by_member(raw_lines, RATINGS_MEMBER), crlf=False
        ),
        "movie_lines": parse_movie_lines(
            filter_by_member(raw_lines, MOVIES_MEMBER), crlf=False
        ),
    }
    with Versions(output / "loads").publish() as load:
        quarantine = bad_files
        for name, lines in parsed.items():
            bad_lines = filter_rejected(
                (load / name).write(clear_accepted_text(lines))
            ).selectExpr("archive_id", "member", "line_no", "line", "status AS reason")
            quarantine = quarantine.unionByName(bad_lines, allowMissingColumns=True)
        (load / "quarantine").write(quarantine)
        (load / "files").write(files)
    return batch.n_rows


def _with_quarantine_reason(outcomes: DataFrame, known_files: DataFrame) -> DataFrame:
    """Add a quarantine `reason` for corrupt files and duplicate ids; null for loadable files."""
    loaded_digests = known_files.where(F.isnull("reason")).select(
        "archive_id", F.col("digest").alias("loaded")
    )
    readable_first = Window.partitionBy("archive_id").orderBy(
        F.isnull("digest"), "file_name"
    )
    preceding_rows = readable_first.rowsBetween(Window.unboundedPreceding, -1)
    existing_digest = F.coalesce("loaded", F.first("digest").over(preceding_rows))
    reason = F.coalesce(
        F.concat(F.lit("unreadable: "), "problem"),
        F.when(existing_digest == F.col("digest"), REPEATED_ID).when(
            existing_digest.isNotNull(), TAKEN_ID
        ),
    )
    joined = outcomes.join(loaded_digests, "archive_id", "left")
    return joined.select("archive_id", "file_name", "digest", reason.alias("reason"))


def _write(output: Folder, loads: list[str], version: Folder) -> None:
    """Write the catalogue and the ratings from new loads, and rewrite stale partitions."""
    entries = filter_accepted(_read_loaded_table(output, loads, "movie_lines"))
    catalogue = get_latest_entries(entries, "archive_id", "member", "line_no")
    catalogue = (version / "catalogue").write(catalogue)

    new_loads = set(loads)
    parts = set()
    stale_parts = set()
    if latest := Versions(output / "tables").latest():
        published = IngestedArchives(output, latest.folder)
        new_loads = new_loads - set(published.loads)
        parts = published.parts
        stale_parts = _find_stale_partitions(published, catalogue)

    columns = ["archive_id", *RATING_FIELDS]
    new_ratings = filter_accepted(
        _read_loaded_table(output, sorted(new_loads), "rating_lines")
    ).select(columns)
    ratings = with_day(
        new_ratings.union(_read_partitions(output, stale_parts).select(columns))
    )
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(N_FILM_BUCKETS))
    bucketed = ratings.withColumn("bucket", bucket).hint("rebalance", "bucket")
    enriched = with_movie_attributes(bucketed, catalogue, "title", "genres")
    item_index = (
        (version / "ratings")
        .write(enriched, ["bucket"])
        .select("bucket", "item_id")
        .distinct()
    )
    (version / "films").write(item_index.withColumn("version", F.lit(version.name)))

    partition_dirs = (version / "ratings").children()
    new_parts = {
        (version.name, n)
        for n in range(N_FILM_BUCKETS)
        if f"bucket={n}" in partition_dirs
    }
    version.write_json(
        _CONTENTS_FILE,
        {"loads": loads, "parts": sorted(parts - stale_parts | new_parts)},
    )


def _find_stale_partitions(
    published: IngestedArchives, catalogue: DataFrame
) -> set[PartitionId]:
    """Find partitions with a movie whose catalogue entry is new or changed. Scans no ratings."""
    changed_items = materialize(
        catalogue.subtract(published.catalogue()).select("item_id"), "item_id"
    )
    index_paths = {
        (published.output / f"tables/{name}/films").path for name, _ in published.parts
    }
    schema = "version string, bucket long, item_id long"
    matches = lookup(
        read_paths(catalogue.sparkSession, sorted(index_paths), schema),
        changed_items,
        how="semi",
    )
    return published.parts & set(
        map(tuple, matches.drop("item_id").distinct().collect())
    )


def _read_partitions(output: Folder, parts: set[PartitionId]) -> DataFrame:
    paths = [
        (output / f"tables/{name}/ratings/bucket={n}").path for name, n in sorted(parts)
    ]
    return read_paths(output.spark, paths, ENRICHED_SCHEMA)


def _list_load_names(output: Folder) -> list[str]:
    return [load.folder.name for load in Versions(output / "loads").newest_first()]


def _read_loaded_table(output: Folder, loads: list[str], table_name: str) -> DataFrame:
    paths = [(output / f"loads/{name}/{table_name}").path for name in loads]
    return read_paths(output.spark, paths, _LOAD_SCHEMAS[table_name])


def _was_too_large() -> Column:
    return F.col("reason").eqNullSafe(TOO_LARGE)
