"""RMSE confidence interval from a Poisson bootstrap clustered by user.

When users are sampled with replacement, each user's count is asymptotically Poisson(1). These
counts are independent, so any task can derive them from a hash of the user and resample ids.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_RESAMPLES = 500

# Poisson(1) CDF: the probability that a user is sampled at most 0, 1, 2, ... times.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def bootstrap_rmse_interval(
    scored: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = N_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return one row with the row count `n`, exact `rmse` and interval bounds `lo` and `hi`."""
    user_sums = scored.groupBy("user_id").agg(
        F.count("*").alias("n"), F.sum(F.col("residual") ** 2).alias("squares")
    )
    # Resample 0 gives every user weight 1, which yields the exact RMSE in the same pass.
    is_exact = F.col("resample") == 0
    weighted = (
        user_sums.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples)))
        )
        .withColumn(
            "chance", F.xxhash64("user_id", "resample", F.lit(seed)) / 2.0**64 + 0.5
        )
        .withColumn(
            "times",
            F.when(is_exact, 1).otherwise(_poisson_inverse_cdf(F.col("chance"))),
        )
    )
    n_rows = F.sum(F.col("times") * F.col("n"))
    rmse = F.sqrt(F.try_divide(F.sum(F.col("times") * F.col("squares")), n_rows))
    resamples = weighted.groupBy("resample").agg(n_rows.alias("n"), rmse.alias("rmse"))
    resampled_rmse = F.when(~is_exact, F.col("rmse"))
    tail_prob = (1 - confidence) / 2
    return resamples.agg(
        F.zeroifnull(F.max(F.when(is_exact, F.col("n")))).alias("n"),
        F.max(F.when(is_exact, F.col("rmse"))).alias("rmse"),
        F.percentile(resampled_rmse, tail_prob).alias("lo"),
        F.percentile(resampled_rmse, 1 - tail_prob).alias("hi"),
    )


def _poisson_inverse_cdf(probability: Column) -> Column:
    counts = [F.when(probability < cdf, k) for k, cdf in enumerate(_POISSON_CDF)]
    return F.coalesce(*counts, F.lit(len(_POISSON_CDF)))
