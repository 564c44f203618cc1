"""Incremental upserts into the current ratings table and the catalogue.

A merge partitions the incoming batch to match the table's buckets, so stored rows are never
shuffled. It writes only the changed rows and publishes them atomically. An interrupted merge
therefore leaves the table unchanged, and rerunning a completed merge is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.catalogue import get_latest_entries
from halfstar.operators.cleaning import (
    USER_ITEM_KEY,
    fingerprint,
    filter_unusable,
    filter_usable,
)
from halfstar.operators.merging import greatest_by
from halfstar.sources.tables import (
    FEED_SCHEMA,
    LINE_SCHEMA,
    MOVIE_SCHEMA,
    RATING_SCHEMA,
)
from halfstar.sources.text import (
    filter_accepted,
    clear_accepted_text,
    parse_movie_lines,
    filter_rejected,
)
from halfstar.storage.folders import Folder
from halfstar.storage.incremental import AppendTable, KeyedTable
from halfstar.storage.scratch import scratch_scope, to_scratch


class CurrentRatings:
    """The latest rating for each (user, movie) pair.

    `event_id` is null for ratings from the initial log. `outcome` is relative to that log: 'kept'
    if unchanged, 'updated' if overwritten by an event, or 'inserted' if the pair is not in the log.
    """

    def __init__(self, folder: Folder):
        schema = f"{RATING_SCHEMA}, event_id long, outcome string"
        self.table = KeyedTable(folder / "ratings", schema, USER_ITEM_KEY)
        self.quarantine = KeyedTable(
            folder / "quarantine", f"{FEED_SCHEMA}, reason string", ["event_id"]
        )

    def load(self, ratings: DataFrame) -> None:
        """Overwrite the table from a raw log, breaking timestamp ties by highest rating."""
        latest = greatest_by(filter_usable(ratings), USER_ITEM_KEY, "ts", "rating")
        self.table.replace(
            latest.selectExpr("*", "bigint(NULL) AS event_id", "'kept' AS outcome")
        )

    @scratch_scope()
    def merge(self, events: DataFrame) -> None:
        """Upsert rating events. The result does not depend on event order or batch boundaries.

        Timestamp ties go to the highest event id, with any event taking precedence over the log.
        """
        self.quarantine.upsert(filter_unusable(events).distinct())
        latest = greatest_by(
            filter_usable(events), USER_ITEM_KEY, "ts", "event_id", "rating"
        )
        is_newer = "stored IS NULL OR (ts, event_id) > (stored.ts, stored.event_id)"
        changes = self.table.with_stored(latest).where(is_newer)
        outcome = F.when(F.col("stored.outcome") != "inserted", "updated").otherwise(
            "inserted"
        )
        self.table.upsert(changes.withColumn("outcome", outcome))


class Catalogue:
    """Titles and genres keyed by item. Merges insert and update movies but never delete them."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder / "movies", MOVIE_SCHEMA, ["item_id"])
        self.quarantine = AppendTable(
            folder / "quarantine", f"{LINE_SCHEMA}, status string"
        )

    def load(self, movies: DataFrame) -> None:
        self.table.replace(movies)

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert `item::title::genres` lines, keeping the highest `line_id` for each item.

        Returns the full catalogue, with this merge's `outcome`: 'inserted', 'updated' or 'kept'.
        """
        outcome = F.when(F.isnull("stored"), "inserted").when(
            F.expr("NOT (title <=> stored.title AND genres <=> stored.genres)"),
            "updated",
        )
        parsed = to_scratch(clear_accepted_text(parse_movie_lines(lines)))
        self.quarantine.append(filter_rejected(parsed), tag=fingerprint(parsed))
        latest = get_latest_entries(filter_accepted(parsed), "line_id")
        compared = self.table.with_stored(latest).withColumn("outcome", outcome)
        changes = to_scratch(compared.where(F.isnotnull("outcome")).drop("stored"))
        self.table.upsert(changes)
        merged = self.table.read().join(
            changes.select("item_id", "outcome"), "item_id", "left"
        )
        return merged.fillna({"outcome": "kept"})
