"""Input series for the trend smoothers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import log_frequency
from halfstar.operators.entities import ENTITY_KEYS
from halfstar.operators.ordering import number_rows
from halfstar.operators.profiles import entity_means
from halfstar.storage.scratch import create_local_df, to_scratch

GRID_POINTS = 80
CONFIDENCE = 0.95

CURVE_SCHEMA = (
    "series string, grid_no int, x double, fit double, se double, lo double, hi double"
)


class SeriesSummary(NamedTuple):
    """Summary statistics for a series: point count, minimum and maximum x, and mean y."""

    n: int
    lo: int
    hi: int
    mean: float

    def grid(self) -> list[float]:
        """Return evenly spaced offsets from `lo` that span the series."""
        return [
            index * (self.hi - self.lo) / (GRID_POINTS - 1)
            for index in range(GRID_POINTS)
        ]


@dataclass(frozen=True)
class Points:
    """A few named series of any length, with columns `series`, `rank` (by x), `offset` and `y`.

    Using offsets from the minimum x preserves precision even when x is a very large id.
    """

    frame: DataFrame
    extents: Mapping[str, SeriesSummary]

    @classmethod
    def of(cls, series: Mapping[str, DataFrame]) -> "Points":
        """Combine series with distinct integer `x` and numeric `y`, dropping rows with nulls."""
        named_dfs = (
            df.select(F.lit(name).alias("series"), "x", "y")
            for name, df in series.items()
        )
        points_df = reduce(DataFrame.unionByName, named_dfs).dropna()
        ranked_df = number_rows(points_df, ["x"], "rank", by=["series"])
        stats_df = ranked_df.groupBy("series").agg(
            F.count("*"), F.min("x"), F.max("x"), F.avg("y")
        )
        summaries = {
            name: SeriesSummary(*stats) for name, *stats in sorted(stats_df.collect())
        }
        min_x = {name: (summary.lo,) for name, summary in summaries.items()}
        offset = F.coalesce(
            F.try_subtract("x", "lo"), F.col("x").cast("double") - F.col("lo")
        )
        offsets_df = join_series_settings(ranked_df, min_x, "lo long").withColumn(
            "offset", offset
        )
        return cls(offsets_df.select("series", "rank", "offset", "y"), summaries)

    def offsets_at(self, ranks: Mapping[str, list[int]]) -> dict[str, np.ndarray]:
        """Return the offsets of the points at the given ranks for each series."""
        settings = {name: (series_ranks,) for name, series_ranks in ranks.items()}
        selected_df = (
            join_series_settings(self.frame, settings, "ranks array<long>")
            .where(F.array_contains("ranks", F.col("rank")))
            .select("series", "rank", "offset")
        )
        offsets = {(name, rank): offset for name, rank, offset in selected_df.collect()}
        return {
            name: np.array([offsets[name, rank] for rank in series_ranks])
            for name, series_ranks in ranks.items()
        }


def join_series_settings(
    df: DataFrame, settings: Mapping[str, tuple], schema: str
) -> DataFrame:
    """Broadcast join one row of settings per series onto `df`, dropping series without settings."""
    rows = [(name, *values) for name, values in settings.items()]
    settings_df = create_local_df(df.sparkSession, rows, f"series string, {schema}")
    return df.join(F.broadcast(settings_df), "series")


def build_rating_series(
    ratings_df: DataFrame, kinds: Sequence[str] = tuple(ENTITY_KEYS)
) -> dict[str, DataFrame]:
    """Build series of mean rating by 'item' id, 'user' id and 'day', and log 'frequency' by day."""
    means_df = to_scratch(entity_means(ratings_df, kinds)).withColumnRenamed(
        "entity", "x"
    )
    series = {
        kind: means_df.where(F.col("kind") == kind).select(
            "x", F.col("avg_rating").alias("y")
        )
        for kind in kinds
    }
    frequency_df = means_df.where("kind = 'day'").select(
        "x", log_frequency("n").alias("y")
    )
    return {**series, "frequency": frequency_df}


def build_curve_rows(
    name: str,
    summary: SeriesSummary,
    fits: np.ndarray,
    se: np.ndarray,
    multiplier: float,
) -> list[tuple]:
    """Build `CURVE_SCHEMA` rows from fits and standard errors on the grid, mapping NaN to null."""
    values = np.column_stack([fits, se, fits - multiplier * se, fits + multiplier * se])
    values = np.where(np.isnan(values), None, values)
    return [
        (name, index + 1, summary.lo + offset, *values[index])
        for index, offset in enumerate(summary.grid())
    ]
