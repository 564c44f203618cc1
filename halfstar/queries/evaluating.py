"""Evaluation metrics and error analysis for the additive models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.evaluation import errors
from halfstar.evaluation.backtest import backtest_by_year
from halfstar.evaluation.bootstrap import bootstrap_rmse_interval
from halfstar.models.bias import DEFAULT_LAM, fit_bias_model
from halfstar.operators.catalogue import with_movie_attributes
from halfstar.operators.distributions import approximate_percentiles
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, read_usable_probe, read_usable_ratings

N_LARGEST_ERRORS = 100
RESIDUAL_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

_SCORED_PROBE = (
    f"{sql.USABLE_RATINGS}, {sql.PROBE}, {sql.effects_ctes(5)}, {sql.predictions()}"
)


def probe_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the four unregularized models and count the rows they cannot score."""
    model = fit_bias_model(read_usable_ratings(spark, data_dir), lam=0)
    return errors.compare_model_stages(model, read_usable_probe(spark, data_dir))


PROBE_RMSE_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.PROBE}, {sql.effects_ctes(0)}, {sql.predictions()},
misses AS (
    SELECT method, population, probe_id,
           rating - CASE method WHEN 'mean' THEN mu WHEN 'item' THEN mu + b_i
                                WHEN 'item_user' THEN mu + b_i + b_u ELSE pred END AS miss
    FROM unnest(['mean', 'item', 'item_user', 'item_user_day']) AS methods(method)
         CROSS JOIN unnest(['all', 'warm']) AS populations(population)
         LEFT JOIN predicted ON population = 'all' OR pred IS NOT NULL)
SELECT method, population, count(probe_id) AS n, n - count(miss) AS n_unscored,
       if(n_unscored = 0, sqrt(avg(miss ^ 2)), NULL) AS rmse
FROM misses GROUP BY method, population
"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by user and movie rating count, including cold starts."""
    model = fit_bias_model(read_usable_ratings(spark, data_dir))
    return errors.errors_by_support(model, read_usable_probe(spark, data_dir))


ERROR_BY_SUPPORT_SQL = f"""
WITH {_SCORED_PROBE},
misses AS (
    SELECT *, mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_t, 0) - rating AS miss
    FROM predicted)
SELECT coalesce(CAST(10 ^ floor(log10(user_n)) AS BIGINT), 0) AS user_support,
       coalesce(CAST(10 ^ floor(log10(item_n)) AS BIGINT), 0) AS item_support,
       count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse
FROM misses GROUP BY 1, 2
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings in quarter-star bins, with raw and clipped RMSE."""
    model = fit_bias_model(read_usable_ratings(spark, data_dir))
    return errors.calibration(model.score(read_usable_probe(spark, data_dir)))


PREDICTION_CALIBRATION_SQL = f"""
WITH {_SCORED_PROBE}
SELECT CAST(floor(4 * round(pred, 9)) AS INTEGER) AS band, count(*) AS n, avg(pred) AS avg_pred,
       avg(rating) AS avg_rating, sqrt(avg((rating - pred) ^ 2)) AS rmse,
       sqrt(avg((rating - least(greatest(pred, 0.5), 5)) ^ 2)) AS rmse_clipped
FROM scored GROUP BY band
"""


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 probe ratings with the largest absolute error under the regularized model."""
    scored = fit_bias_model(read_usable_ratings(spark, data_dir)).score(
        read_usable_probe(spark, data_dir)
    )
    worst_predictions = errors.get_worst_predictions(
        scored, "probe_id", N_LARGEST_ERRORS
    )
    return with_movie_attributes(
        worst_predictions, catalogue(spark, data_dir), "title"
    ).select(
        "position",
        "probe_id",
        "user_id",
        "item_id",
        "title",
        "rating",
        "pred",
        "residual",
    )


LARGEST_ERRORS_SQL = f"""
WITH {_SCORED_PROBE}
SELECT CAST(row_number() OVER (ORDER BY round(abs(rating - pred), 9) DESC, probe_id) AS INTEGER)
           AS position,
       probe_id, user_id, item_id, title, rating, pred, rating - pred AS residual
FROM scored LEFT JOIN movies USING (item_id) QUALIFY position <= 100
"""


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the regularized model's residuals, for prediction intervals."""
    ratings = read_usable_ratings(spark, data_dir)
    scored = fit_bias_model(ratings).score(ratings)
    return approximate_percentiles(scored, "residual", RESIDUAL_PERCENTS)


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% RMSE confidence intervals for the unregularized and regularized models."""
    ratings = read_usable_ratings(spark, data_dir)
    probe = read_usable_probe(spark, data_dir)

    def compute_interval(lam: float) -> DataFrame:
        scored = fit_bias_model(ratings, lam).score(probe)
        return bootstrap_rmse_interval(scored).select(F.lit(lam).alias("lam"), "*")

    return compute_interval(0.0).unionByName(compute_interval(DEFAULT_LAM))


def effect_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blend weights for the item, user and day effects on held-out ratings."""
    model = fit_bias_model(read_usable_ratings(spark, data_dir))
    return errors.fit_blend_weights(model, read_usable_probe(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the item and user model on each year, training on all prior years."""
    return backtest_by_year(read_usable_ratings(spark, data_dir))


YEARLY_BACKTEST_SQL = f"""
WITH {sql.USABLE_RATINGS},
present AS (SELECT *, CAST(year(day) AS INTEGER) AS test_year FROM used),
past AS (
    SELECT * FROM used JOIN (SELECT DISTINCT test_year FROM present) ON year(day) < test_year),
means AS (SELECT test_year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY test_year),
items AS (
    SELECT test_year, item_id, sum(rating - mu) / (count(*) + 5) AS b_i
    FROM past JOIN means USING (test_year) GROUP BY test_year, item_id),
users AS (
    SELECT test_year, user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
    FROM past JOIN means USING (test_year) JOIN items USING (test_year, item_id)
    GROUP BY test_year, user_id)
SELECT test_year, n_train, count(b_i + b_u) AS n_warm, count(*) - n_warm AS n_cold,
       sqrt(avg((rating - mu) ^ 2) FILTER (b_i + b_u IS NOT NULL)) AS rmse_mean,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS rmse
FROM present JOIN means USING (test_year) LEFT JOIN items USING (test_year, item_id)
     LEFT JOIN users USING (test_year, user_id)
GROUP BY test_year, n_train
"""
