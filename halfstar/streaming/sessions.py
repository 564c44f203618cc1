"""Sessionization of each user's ratings by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.storage.folders import Folder
from halfstar.storage.incremental import KeyedTable
from halfstar.streaming.job import FeedJob

# Maximum gap, in seconds, between consecutive events in a session.
SESSION_GAP = 1800

# Period length in seconds is the next power of two above this many gaps: six days by default.
GAPS_PER_PERIOD = 256

_PARTIAL_SESSION_FIELDS = (
    "start_ts long, end_ts long, n long, total double, items array<long>"
)


class RatingSessions(FeedJob):
    """Keeps every session open in Spark's state store, since a late event can merge two sessions.

    State is keyed by user and period, so an event touches only a few days of data even for the most
    active user. The table stores sessions per period. The few near a period boundary also store
    their `items`, and are merged across the boundary on read.
    """

    def __init__(self, output: Folder, gap: int = SESSION_GAP):
        super().__init__(output)
        self.gap = gap
        self._period_bits = (gap * GAPS_PER_PERIOD).bit_length()
        self.sessions = KeyedTable(
            output / "sessions",
            f"user_id long, period long, {_PARTIAL_SESSION_FIELDS}, n_items long",
            ["user_id", "period"],
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        period = F.shiftright("ts", self._period_bits).alias("period")
        events = F.collect_list(F.struct("ts", "rating", "item_id")).alias("events")
        return super().prepare(feed_df).groupBy("user_id", period).agg(events)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.sessions.upsert(
            _build_partial_sessions(batch_df, self.gap, self._period_bits), tag
        )

    def read(self) -> DataFrame:
        """Return `start_ts`, `end_ts`, `n`, `n_items` and `avg_rating` for each user session."""
        partial_df = self.sessions.read()
        merged_df = _merge_boundary_sessions(
            partial_df.where(F.isnotnull("items")), self.gap
        )
        sessions_df = (
            partial_df.where(F.isnull("items"))
            .select(merged_df.columns)
            .union(merged_df)
        )
        return sessions_df.withColumn("avg_rating", F.col("total") / F.col("n")).drop(
            "total"
        )


def _build_partial_sessions(
    periods_df: DataFrame, gap: int, period_bits: int
) -> DataFrame:
    """Sessionize all `events` of each user and period, splitting sessions at period boundaries."""
    window = Window.partitionBy("user_id", "period").orderBy("ts")
    is_same_session = F.col("ts") - F.lag("ts").over(window) <= gap
    partial_df = (
        periods_df.select("user_id", "period", F.inline("events"))
        .withColumn("opening", F.when(is_same_session, None).otherwise(F.col("ts")))
        .withColumn("start_ts", F.max("opening").over(window))
        .groupBy("user_id", "period", "start_ts")
        .agg(
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.collect_set("item_id").alias("items"),
        )
    )
    max_offset = (1 << period_bits) - 1
    start, end = (F.col(name).bitwiseAND(max_offset) for name in ("start_ts", "end_ts"))
    is_near_boundary = (start < gap) | (end > max_offset - gap)
    return partial_df.withColumns(
        {"n_items": F.size("items"), "items": F.when(is_near_boundary, F.col("items"))}
    )


def _merge_boundary_sessions(partial_df: DataFrame, gap: int) -> DataFrame:
    """Merge partial sessions across period boundaries. Each user has at most two per period."""
    window = Window.partitionBy("user_id").orderBy("start_ts")
    is_same_session = F.try_subtract("start_ts", F.lag("end_ts").over(window)) <= gap
    starts_df = partial_df.withColumn(
        "opening", F.when(is_same_session, None).otherwise(F.col("start_ts"))
    )
    sessionized_df = starts_df.withColumn("start_ts", F.max("opening").over(window))
    exploded_df = sessionized_df.select(
        "*", F.posexplode("items").alias("place", "item_id")
    )
    return exploded_df.groupBy("user_id", "start_ts").agg(
        F.max("end_ts").alias("end_ts"),
        F.expr("sum(n) FILTER (WHERE place = 0) AS n"),
        F.count_distinct("item_id").alias("n_items"),
        F.expr("sum(total) FILTER (WHERE place = 0) AS total"),
    )
