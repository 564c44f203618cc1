"""Two bias model variants in which a movie's effect depends on rating frequency."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import FREQUENCY_LOG_BASE, count_digits, log_frequency
from halfstar.models.bias import (
    DEFAULT_LAM,
    ITEM,
    ITEM_USER,
    USER,
    BiasModel,
    Effect,
    FitMethod,
    fit_bias_model,
)
from halfstar.operators.joins import lookup
from halfstar.operators.profiles import rating_sums, row_counts

# Divisor applied to an item's mean log frequency before it scales the item effect.
FREQUENCY_DIVISOR = -1000

ITEM_BY_FREQUENCY = Effect("frequency", ("item_id", "freq_band"), "b_f", optional=True)


class FrequencyScale(NamedTuple):
    """Parameters for frequency scaling, which divides an item effect by `1 + f / divisor`.

    `f` is the log of the daily rating count, averaged over the item's ratings.
    """

    log_base: int = FREQUENCY_LOG_BASE
    divisor: int = FREQUENCY_DIVISOR


DEFAULT_SCALE = FrequencyScale()


def with_day_count(ratings: DataFrame) -> DataFrame:
    """Add `day_count`, the number of ratings across all users on the row's day."""
    return lookup(ratings, row_counts(ratings, ["day"], "day_count"))


def fit_frequency_model(
    ratings: DataFrame, scale: FrequencyScale = DEFAULT_SCALE
) -> BiasModel:
    """Fit unregularized item effects scaled by daily rating volume, then user effects.

    The item table also includes `avg_log_freq`.
    """
    avg_log_freq = F.avg(log_frequency("day_count", scale.log_base)).alias(
        "avg_log_freq"
    )
    sums = rating_sums(with_day_count(ratings), ITEM.key, avg_log_freq)
    mu = sums.stats["mu"]
    b_i = F.try_divide(
        F.col("total") / F.col("n") - mu, 1 + F.col("avg_log_freq") / scale.divisor
    )
    items = sums.select("n", "avg_log_freq", b_i.alias(ITEM.column))
    return BiasModel(mu, 0.0, {ITEM: items}, FitMethod.FREQUENCY_SCALED).extend(
        ratings, USER
    )


def predict_with_user_frequency(
    ratings: DataFrame, target_df: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Fit on `ratings` and predict `target_df` with an extra effect `b_f` per movie and band.

    `freq_band` is the number of digits in the user's rating count for that day. For a row being
    predicted, that count is the one in `ratings` plus one for the row itself.
    """
    counts = row_counts(ratings, ["user_id", "day"], "user_day_count")

    def with_freq_band(df: DataFrame, count_offset: int) -> DataFrame:
        frequency = F.zeroifnull("user_day_count") + count_offset
        joined = lookup(df, counts, read_again=True)
        return joined.withColumn("freq_band", count_digits(frequency))

    model = fit_bias_model(ratings, lam, ITEM_USER).extend(
        with_freq_band(ratings, 0), ITEM_BY_FREQUENCY
    )
    return model.predict(with_freq_band(target_df, 1))
