"""Streaming ingestion of rating events into a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_DAY, utc_datetime
from halfstar.operators.cleaning import filter_unusable, filter_usable
from halfstar.operators.joins import lookup
from halfstar.sources.tables import EVENT_SCHEMA, FEED_SCHEMA
from halfstar.storage.folders import Folder
from halfstar.storage.incremental import AppendTable
from halfstar.storage.scratch import measure_table
from halfstar.streaming.job import FeedJob

LATE_AFTER_SECONDS = SECONDS_PER_DAY


class RatingIngest(FeedJob):
    """Deduplicates events, appends valid ones with title, genres and day, and quarantines the rest."""

    def __init__(self, output: Folder, movies: DataFrame):
        super().__init__(output)
        self.films = measure_table(
            movies.select("item_id", "title", "genres"), "item_id"
        )
        self.events = AppendTable(
            output / "events",
            f"{EVENT_SCHEMA}, day date, title string, genres string, late boolean",
        )
        self.quarantine = AppendTable(
            output / "quarantine", f"{FEED_SCHEMA}, reason string"
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.dropDuplicates(["event_id"])

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        is_late = F.col("received_at") > utc_datetime(F.col("ts") + LATE_AFTER_SECONDS)
        self.quarantine.append(filter_unusable(batch_df), tag)
        self.events.append(
            lookup(filter_usable(batch_df), self.films).withColumn("late", is_late), tag
        )

    def read(self) -> DataFrame:
        return self.events.read()
