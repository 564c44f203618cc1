"""Hyperparameter tuning by RMSE. In each result, `best` flags exactly one row."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from halfstar.evaluation.search import (
    LAMBDA_GRID,
    Candidate,
    cross_validate,
    score_candidates,
    build_results_table,
)
from halfstar.models.frequency import FrequencyScale
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import read_usable_probe, read_usable_ratings

SEPARATE_LAMBDAS = (0.0, 2.5, 5.0, 10.0)
LOG_BASES = (10, 100, 1000, 10_000, 100_000)
DIVISORS = (-10_000, -1000, -100, -10, 10, 100, 1000, 10_000)


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probe RMSE for 41 lambda values, each shared by the item, user and day effects."""
    ratings = read_usable_ratings(spark, data_dir)
    probe = read_usable_probe(spark, data_dir)
    n, rmses = score_candidates(
        ratings, probe, [Candidate.shared(lam) for lam in LAMBDA_GRID]
    )
    rows = [(lam, n, rmse) for lam, rmse in zip(LAMBDA_GRID, rmses, strict=True)]
    return build_results_table(spark, rows, "lam double, n long, rmse double", rmses)


LAMBDA_SWEEP_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.PROBE},
{sql.separate_fits_ctes(sql.SHARED_LAMBDAS, "settings, used", "settings, probe")}
SELECT lam, n, rmse, row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, lam) = 1 AS best
FROM errors
"""


def separate_lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probe RMSE for 64 combinations of item, user and day lambda values."""
    ratings = read_usable_ratings(spark, data_dir)
    probe = read_usable_probe(spark, data_dir)
    grid = list(product(SEPARATE_LAMBDAS, repeat=3))
    rmses = score_candidates(ratings, probe, [Candidate(*lams) for lams in grid]).rmse
    rows = [(*lams, rmse) for lams, rmse in zip(grid, rmses, strict=True)]
    schema = "lam_item double, lam_user double, lam_day double, rmse double"
    return build_results_table(spark, rows, schema, rmses)


_SEPARATE_LAMBDAS = """SELECT CAST(COLUMNS(*) AS DOUBLE)
    FROM unnest([0, 2.5, 5, 10]) AS i(lam_item), unnest([0, 2.5, 5, 10]) AS u(lam_user),
         unnest([0, 2.5, 5, 10]) AS d(lam_day)"""

SEPARATE_LAMBDA_SEARCH_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.PROBE},
{sql.separate_fits_ctes(_SEPARATE_LAMBDAS, "settings, used", "settings, probe")}
SELECT lam_item, lam_user, lam_day, rmse,
       row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, lam_item, lam_user, lam_day) = 1
           AS best
FROM errors
"""


def frequency_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency model's probe RMSE over powers of ten for its log base and divisor."""
    ratings = read_usable_ratings(spark, data_dir)
    probe = read_usable_probe(spark, data_dir)
    scales = [FrequencyScale(*params) for params in product(LOG_BASES, DIVISORS)]
    candidates = [Candidate(0.0, 0.0, frequency=scale) for scale in scales]
    rmses = score_candidates(ratings, probe, candidates).rmse
    rows = [(*scale, rmse) for scale, rmse in zip(scales, rmses, strict=True)]
    return build_results_table(
        spark, rows, "log_base int, divisor int, rmse double", rmses
    )


_SCALES = f"SELECT * FROM unnest({list(LOG_BASES)}) AS b, unnest({list(DIVISORS)}) AS d"

FREQUENCY_PARAMETER_SWEEP_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.PROBE}, {sql.frequency_effects_ctes(scales=_SCALES)},
errors AS (
    SELECT log_base, divisor, sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS rmse
    FROM probe JOIN freq_items USING (item_id) JOIN freq_users USING (log_base, divisor, user_id)
    GROUP BY log_base, divisor)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, log_base, divisor) = 1 AS best
FROM ({_SCALES}) AS scales(log_base, divisor) LEFT JOIN errors USING (log_base, divisor)
"""


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 41 lambda values over five folds; return RMSE mean and standard deviation."""
    candidates = [Candidate.shared(lam) for lam in LAMBDA_GRID]
    results = cross_validate(read_usable_ratings(spark, data_dir), candidates)
    rows = [(lam, *result) for lam, result in zip(LAMBDA_GRID, results, strict=True)]
    mean_rmses = [mean for mean, _ in results]
    return build_results_table(
        spark, rows, "lam double, avg_rmse double, sd_rmse double", mean_rmses
    )


_FOLD_SETTINGS = f"SELECT * FROM ({sql.SHARED_LAMBDAS}), range(5) AS folds(fold)"
_FOLD_FITS = sql.separate_fits_ctes(
    _FOLD_SETTINGS,
    "settings JOIN folded ON fold <> own",
    "settings JOIN folded ON fold = own",
)

CROSS_VALIDATED_LAMBDA_SQL = f"""
WITH {sql.USABLE_RATINGS},
folded AS (
    SELECT *, CAST('0x' || md5(concat_ws(':', 3, user_id, item_id))[:8] AS BIGINT) % 5 AS own
    FROM used),
{_FOLD_FITS}
SELECT lam, avg(rmse) AS avg_rmse, stddev_samp(rmse) AS sd_rmse,
       row_number() OVER (ORDER BY round(avg(rmse), 9) NULLS LAST, lam) = 1 AS best
FROM errors GROUP BY lam
"""
