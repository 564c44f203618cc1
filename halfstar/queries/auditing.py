"""Data quality checks for issues that would distort a model, run before fitting."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.audits import audit_catalogue, audit_ratings
from halfstar.operators.components import connected_components
from halfstar.operators.predictors import (
    COUNT_PREDICTORS,
    correlate,
    build_predictor_table,
    screen_predictors,
)
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, read_usable_ratings
from halfstar.sources.tables import read_table


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid ratings, uncatalogued movies and duplicates in the raw log."""
    return audit_ratings(
        read_table(spark, data_dir, "ratings"), catalogue(spark, data_dir)
    )


RATING_QUALITY_AUDIT_SQL = """
WITH checked AS (
    SELECT user_id IS NULL AS null_user, item_id IS NULL AS null_item,
           rating IS NULL AS null_rating, ts IS NULL AS null_ts, NOT isfinite(rating) AS not_finite,
           isfinite(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) AS off_scale,
           item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM movies) AS unlisted_item,
           row_number() OVER (PARTITION BY user_id, item_id, rating, ts) > 1 AS repeated_row,
           row_number() OVER (PARTITION BY user_id, item_id) > 1
               AND user_id IS NOT NULL AND item_id IS NOT NULL AS repeated_pair
    FROM ratings),
counted AS (SELECT count(nullif(COLUMNS(*), false)) FROM checked)
SELECT check_name, n, n / (SELECT nullif(count(*), 0) FROM ratings) AS share
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME check_name VALUE n)
"""


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid, unrated and missing catalogue entries, with the number of ratings affected."""
    return audit_catalogue(
        catalogue(spark, data_dir),
        read_table(spark, data_dir, "genre_names"),
        read_table(spark, data_dir, "ratings"),
    )


CATALOGUE_AUDIT_SQL = f"""
WITH {sql.GENRES},
counts AS (SELECT item_id, count(*) AS n FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id),
titles AS (
    SELECT item_id, translate(trim(coalesce(title, ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM movies),
issues AS (
    SELECT item_id, 'no_title' AS issue FROM titles WHERE plain = ''
    UNION SELECT item_id, 'repeated_title' FROM titles WHERE plain <> ''
          QUALIFY count(*) OVER (PARTITION BY plain) > 1
    UNION SELECT item_id, 'no_genre' FROM movies ANTI JOIN names USING (item_id)
    UNION SELECT item_id, 'unknown_genre' FROM labels ANTI JOIN genre_names USING (genre)
    UNION SELECT item_id, 'repeated_genre' FROM pieces GROUP BY item_id, genre HAVING count(*) > 1
    UNION SELECT item_id, 'unrated' FROM movies ANTI JOIN counts USING (item_id)
    UNION SELECT item_id, 'unlisted' FROM counts ANTI JOIN movies USING (item_id))
SELECT item_id, issue, coalesce(n, 0) AS n_ratings FROM issues LEFT JOIN counts USING (item_id)
"""


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user-movie graph's connected components, across which effects aren't comparable."""
    return connected_components(read_usable_ratings(spark, data_dir))


_PREDICTORS = f"""{sql.USABLE_RATINGS},
predictors AS (
    SELECT row_number() OVER () AS row_no, rating AS outcome, rating, item_id, user_id, day_number,
           count(*) OVER (PARTITION BY item_id) AS item_count,
           count(*) OVER (PARTITION BY user_id) AS user_count,
           count(*) OVER (PARTITION BY day) AS day_count,
           count(*) OVER (PARTITION BY user_id, day) AS user_day_count
    FROM used),
long AS MATERIALIZED (
    UNPIVOT predictors ON COLUMNS(* EXCLUDE (row_no, outcome)) INTO NAME predictor VALUE x)"""


def predictor_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen predictors for low cardinality, a dominant value and weak correlation with rating."""
    candidates = ["item_id", "user_id", "day_number", *COUNT_PREDICTORS]
    return screen_predictors(
        build_predictor_table(read_usable_ratings(spark, data_dir)),
        candidates,
        "rating",
    )


PREDICTOR_SCREENING_SQL = f"""
WITH {_PREDICTORS}
SELECT predictor, count(DISTINCT x) AS n_distinct, max(n_equal) / count(*) AS top_share,
       var_samp(x) AS variance, nullif(corr(x, outcome), 'NaN') AS correlation
FROM (SELECT *, count(*) OVER (PARTITION BY predictor, x) AS n_equal FROM long)
WHERE predictor <> 'rating' GROUP BY predictor
"""


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of rating, day and count predictors."""
    variables = ["rating", "day_number", *COUNT_PREDICTORS]
    return correlate(
        build_predictor_table(read_usable_ratings(spark, data_dir)), variables
    )


PREDICTOR_CORRELATIONS_SQL = f"""
WITH {_PREDICTORS},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY predictor ORDER BY x)
              + (count(*) OVER (PARTITION BY predictor, x) - 1) / 2 AS r
    FROM long WHERE predictor NOT IN ('item_id', 'user_id'))
SELECT a.predictor AS name_a, b.predictor AS name_b,
       nullif(corr(a.x, b.x), 'NaN') AS pearson, nullif(corr(a.r, b.r), 'NaN') AS spearman
FROM ranked AS a JOIN ranked AS b ON a.row_no = b.row_no AND a.predictor < b.predictor
GROUP BY name_a, name_b
"""
