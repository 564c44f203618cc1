"""Mean rating trends over item id, user id and day, each evaluated at 80 evenly spaced points."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.queries.inputs import read_usable_ratings
from halfstar.trends.loess import loess
from halfstar.trends.series import Points, build_rating_series
from halfstar.trends.spline import penalised_spline


def trend_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the item, user and day means and the daily log frequency with LOESS."""
    points = Points.of(build_rating_series(read_usable_ratings(spark, data_dir)))
    return loess(points, band=False).select("series", "grid_no", "x", "fit")


def trend_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an auto-tuned ten-knot penalised spline to each series, with a 95% confidence band."""
    return penalised_spline(
        Points.of(build_rating_series(read_usable_ratings(spark, data_dir)))
    )


def daily_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LOESS trend of the daily mean rating, with a 95% confidence band."""
    daily_means = build_rating_series(read_usable_ratings(spark, data_dir), ["day"])[
        "day"
    ]
    return loess(Points.of({"day": daily_means})).drop("series")
