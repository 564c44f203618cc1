"""Read zip archives containing `ratings.dat` and `movies.dat` at any directory depth."""

from collections.abc import Callable
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.joins import lookup, repartition_by
from halfstar.sources import zip_members
from halfstar.storage.scratch import materialize, to_scratch

_ARCHIVE_KEY = ("archive_id", "file_name")


class UnpackedArchives:
    """Archives decompressed once and stored as text blocks, repartitioned to avoid size skew.

    Each input row has `archive_id`, `file_name` and `content`. If `content` is null, `open_file`
    opens the file by name. Corruption may only be detected by the checksum at the end of a member,
    so lines from corrupt archives are filtered out when the blocks are read.
    """

    def __init__(
        self, archives: DataFrame, open_file: Callable[[str], BinaryIO] | None = None
    ):
        blocks = archives.select(*_ARCHIVE_KEY, "content").mapInArrow(
            partial(zip_members.unpack, open_file),
            from_arrow_schema(zip_members.BLOCK_SCHEMA),
        )
        self._blocks = to_scratch(
            repartition_by(blocks, *_ARCHIVE_KEY, "member", "first_line_no")
        )

    def outcomes(self) -> DataFrame:
        """Return each archive's error in `problem`, or a `digest` of its lines if readable."""
        return self._blocks.where(F.isnull("member")).select(
            *_ARCHIVE_KEY, "problem", "digest"
        )

    def unreadable(self) -> DataFrame:
        return self.outcomes().where(F.isnotnull("problem")).drop("digest")

    def lines(self, without: DataFrame | None = None) -> DataFrame:
        """Return each `line` with its archive key, `member` and `line_no`.

        Unreadable archives and those listed in `without` are excluded.
        """
        excluded = self.unreadable().select(*_ARCHIVE_KEY)
        if without is not None:
            excluded = excluded.union(without.select(*_ARCHIVE_KEY))
        blocks = self._blocks
        excluded = materialize(excluded, *_ARCHIVE_KEY)
        if excluded.n_rows:
            blocks = lookup(blocks, excluded, how="left_anti")
        lines = blocks.select(
            "*", F.posexplode(F.split("text", "\n")).alias("offset", "line")
        )
        line_no = F.col("first_line_no") + F.col("offset")
        return lines.select(*_ARCHIVE_KEY, "member", line_no.alias("line_no"), "line")


def filter_by_member(lines: DataFrame, base_name: str) -> DataFrame:
    """Keep lines from archive members with the given base name, in any directory."""
    return lines.where(F.substring_index("member", "/", -1) == base_name)


def describe_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's size, `status`, line counts and the earliest upload it duplicates."""

    @F.arrow_udf(from_arrow_schema(zip_members.SUMMARY_SCHEMA))
    def summarize(contents: pa.Array) -> pa.Array:
        summaries = [
            zip_members.summarize_archive(content.as_py()) for content in contents
        ]
        return pa.array(summaries, pa.struct(zip_members.SUMMARY_SCHEMA))

    summary_df = to_scratch(
        archives.select(
            "archive_id",
            F.octet_length("content").cast("long").alias("n_bytes"),
            F.sha2("content", 256).alias("digest"),
            summarize("content").alias("summary"),
        ).select("archive_id", "n_bytes", "digest", "summary.*")
    )
    originals = summary_df.groupBy("digest").agg(
        F.min("archive_id").alias("original"), F.count("*").alias("n_uploads")
    )
    status = (
        F.when(F.isnotnull("problem"), "unreadable")
        .when(F.isnull("n_rating_lines") | F.isnull("n_movie_lines"), "incomplete")
        .otherwise("ok")
    )
    return lookup(
        summary_df, materialize(originals.where("n_uploads > 1"), "digest")
    ).select(
        "archive_id",
        "n_bytes",
        status.alias("status"),
        "n_rating_lines",
        "n_movie_lines",
        F.nullif("original", "archive_id").alias("copy_of"),
    )
