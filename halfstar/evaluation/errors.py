"""Error analysis and calibration for model predictions."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.numeric import round_for_ranking, count_digits, rmse
from halfstar.functions.vectors import array_from_exprs
from halfstar.models.bias import ITEM, USER, BiasModel
from halfstar.operators.cleaning import RATING_SCALE
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import create_local_df

BANDS_PER_STAR = 4

# Tolerances for treating an effect as constant (variance) and effects as collinear (smallest
# eigenvalue of the correlation matrix).
_NO_VARIANCE, _COLLINEAR = 1e-20, 1e-10


def compare_model_stages(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Compute the RMSE of each model stage on the 'all' and 'warm' populations.

    Warm rows are those the full model can predict. If a method leaves any row of a population
    unscored, its `rmse` for that population is null to avoid an optimistic estimate.
    """
    populations = F.when(F.isnull("pred"), F.lit(["all"])).otherwise(
        F.lit(["all", "warm"])
    )
    methods = [step.method for step in model.steps()]
    errors = [
        (step.prediction - F.col("rating")).alias(step.method) for step in model.steps()
    ]
    metrics = (
        model.predict(ratings)
        .select(F.explode(populations).alias("population"), *errors)
        .unpivot("population", methods, "method", "error")
        .groupBy("method", "population")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.isnull("error")).alias("n_unscored"),
            rmse(F.col("error")).alias("rmse"),
        )
    )
    all_groups = create_local_df(
        ratings.sparkSession,
        [(method, population) for method in methods for population in ("all", "warm")],
        "method string, population string",
    )
    return all_groups.join(metrics, all_groups.columns, "left").fillna(
        {"n": 0, "n_unscored": 0}
    )


def errors_by_support(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Compute error metrics by order of magnitude of the user and item training rating counts.

    Every row is scored: a missing effect defaults to 0 and has support 0.
    """
    tables = [
        table.select(effect.column, F.col("n").alias(f"n_{effect.kind}"))
        for effect, table in model.tables.items()
    ]
    filled = lookup(ratings, *tables).fillna(
        0, [effect.column for effect in model.tables]
    )
    buckets = [
        _order_of_magnitude(f"n_{effect.kind}").alias(f"{effect.kind}_support")
        for effect in (USER, ITEM)
    ]
    error = model.prediction - F.col("rating")
    return filled.groupBy(*buckets).agg(
        F.count("*").alias("n"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        rmse(error).alias("rmse"),
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compute mean prediction, mean rating, and raw and clipped RMSE per quarter-star bin."""
    band = F.floor(round_for_ranking("pred") * BANDS_PER_STAR).cast("int")
    clipped = F.least(
        F.greatest("pred", F.lit(RATING_SCALE[0])), F.lit(RATING_SCALE[-1])
    )
    return scored.groupBy(band.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg("pred").alias("avg_pred"),
        F.avg("rating").alias("avg_rating"),
        rmse(F.col("residual")).alias("rmse"),
        rmse(F.col("rating") - clipped).alias("rmse_clipped"),
    )


def get_worst_predictions(scored: DataFrame, row_key: str, k: int) -> DataFrame:
    """Return the `k` rows with the largest absolute residual, ranked in `position`."""
    sort_cols = [round_for_ranking(F.abs("residual")).desc(), row_key]
    worst = scored.orderBy(*sort_cols).limit(k)
    return worst.withColumn("position", F.row_number().over(Window.orderBy(*sort_cols)))


def fit_blend_weights(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Regress held-out ratings on the model's effects, giving `weight` and `std_error` per `term`.

    A weight near 1 means the effect is correctly scaled. All estimates are null if there is no
    unique solution.
    """
    columns = [*(effect.column for effect in model.tables), "rating"]
    n, means, covariances = (
        model.score(ratings)
        .fillna(0, columns)
        .agg(
            F.count("*"),
            array_from_exprs(f"avg({name})" for name in columns),
            array_from_exprs(f"covar_pop({a}, {b})" for a in columns for b in columns),
        )
        .first()
    )
    terms = ["intercept", *(effect.kind for effect in model.tables)]
    fit = _solve_least_squares(
        n, np.array(means), np.reshape(covariances, (len(columns), -1))
    )
    rows = [
        (term, *(fit[index] if fit else (None, None)))
        for index, term in enumerate(terms)
    ]
    return create_local_df(
        ratings.sparkSession, rows, "term string, weight double, std_error double"
    )


def _order_of_magnitude(count_col: str) -> Column:
    """Round a count down to a power of ten, returning 0 for null."""
    return F.zeroifnull(F.pow(10, count_digits(F.col(count_col)) - 1).cast("long"))


def _solve_least_squares(
    n: int, means: np.ndarray, covariance: np.ndarray
) -> list[tuple] | None:
    """Return OLS (weight, standard error) pairs, intercept first, or None if the fit is degenerate.

    The label must be the last variable in `means` and `covariance`.
    """
    if n <= len(means):
        return None
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    mean_x = means[:-1]
    variances = np.diag(cov_xx)
    if variances.min() < _NO_VARIANCE:
        return None
    if (
        np.linalg.eigvalsh(cov_xx / np.sqrt(np.outer(variances, variances))).min()
        < _COLLINEAR
    ):
        return None
    inverse = np.linalg.inv(cov_xx)
    slopes = inverse @ cov_xy
    variance_scale = max(covariance[-1, -1] - slopes @ cov_xy, 0) / (n - len(means))
    weights = np.r_[means[-1] - mean_x @ slopes, slopes]
    std_errors = np.sqrt(
        variance_scale * np.r_[1 + mean_x @ inverse @ mean_x, np.diag(inverse)]
    )
    return list(zip(weights.tolist(), std_errors.tolist(), strict=True))
