"""Scalar and aggregate arithmetic on ratings, counts and errors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared at this precision so that distributed summation order cannot break ties.
RANKING_DECIMALS = 9

# Logarithm base for converting a rating count to a frequency.
FREQUENCY_LOG_BASE = 10_000


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and NaN, which Spark sorts above infinity."""
    return F.abs(value) < math.inf


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, RANKING_DECIMALS)


def log_frequency(count: Column | str, base: float = FREQUENCY_LOG_BASE) -> Column:
    """Return the unrounded logarithm of a positive count."""
    return F.log(float(base), count)


def count_digits(count: Column) -> Column:
    """Count the digits of a positive integer. Unlike a logarithm, this is exact at powers of 10."""
    return F.length(count.cast("string"))


def shrunk_mean(
    total: Column, count: Column, lam: float, prior: float | None = 0.0
) -> Column:
    """Return the mean shrunk towards `prior` by adding `lam` pseudo-observations."""
    return (total + F.lit(prior) * lam) / (count + lam)


def rmse(error: Column) -> Column:
    """Aggregate function: return the root mean squared error, or null if any error is null."""
    return F.when(F.count(error) == F.count("*"), F.sqrt(F.avg(error * error)))


def pearson(x: str, y: str) -> Column:
    """Aggregate function: return the Pearson correlation, or null if either column is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def numeric_grid(start: float, stop: float, step: float) -> tuple[float, ...]:
    """Return values from `start` to `stop` inclusive, in increments of `step`."""
    n_steps = math.floor((stop - start) / step + 1e-10)
    return tuple(float(start + index * step) for index in range(n_steps + 1))
