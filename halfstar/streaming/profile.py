"""Daily rating count and mean, updated incrementally."""

from pyspark.sql import DataFrame

from halfstar.functions.numeric import log_frequency
from halfstar.operators.profiles import mean_ratings
from halfstar.storage.folders import Folder
from halfstar.storage.incremental import KeyedTable
from halfstar.streaming.job import FeedJob


class DailyProfile(FeedJob):
    """Aggregates ratings by day. A late rating updates the row for its event date."""

    def __init__(self, output: Folder):
        super().__init__(output)
        schema = "day date, n long, avg_rating double, log_freq double"
        self.days = KeyedTable(output / "days", schema, ["day"])

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return mean_ratings(super().prepare(feed_df), ["day"])

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.days.upsert(batch_df.withColumn("log_freq", log_frequency("n")), tag)

    def read(self) -> DataFrame:
        return self.days.read()
