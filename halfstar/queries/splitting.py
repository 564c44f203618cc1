"""Split ratings into datasets and identify the rows that a fitted model can score."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.catalogue import with_movie_attributes
from halfstar.operators.cleaning import RATING_FIELDS
from halfstar.operators.sampling import describe_strata, mark_stratified_sample
from halfstar.operators.splits import (
    HOLDOUT_SAMPLE_SPEC,
    filter_cold_rows,
    split_holdout,
    split_train_test,
    filter_warm_rows,
)
from halfstar.plans.modelling_sets import publish_modelling_sets
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, read_usable_ratings
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import resolve_output_folder
from halfstar.storage.versions import Versions

logger = logging.getLogger(__name__)


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the exact rating quartile bins used to stratify all splits."""
    return describe_strata(read_usable_ratings(spark, data_dir))


RATING_STRATA_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.stratified_sample_ctes("tenth", "used", 10, 1)},
strata AS (
    SELECT breaks, unnest(generate_series(1, greatest(len(breaks) - 1, 1))) AS stratum
    FROM tenth_breaks WHERE breaks IS NOT NULL)
SELECT CAST(stratum AS INTEGER) AS stratum, breaks[stratum] AS lo,
       coalesce(breaks[stratum + 1], lo) AS hi, count(rating) AS n, avg(rating) AS avg_rating
FROM strata LEFT JOIN tenth_entrants USING (stratum) GROUP BY stratum, breaks
"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% sample of the ratings in each stratum."""
    ratings = read_usable_ratings(spark, data_dir).drop("day")
    return mark_stratified_sample(
        ratings, HOLDOUT_SAMPLE_SPEC.share, HOLDOUT_SAMPLE_SPEC.seed
    )


STRATIFIED_SAMPLE_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.stratified_sample_ctes("tenth", "used", 10, 1)}
SELECT user_id, item_id, rating, ts, CAST(stratum AS INTEGER) AS stratum, held_out FROM tenth
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 10% for validation, moving rows with an unseen user or item back to the dev set."""
    return split_holdout(read_usable_ratings(spark, data_dir).drop("day"))


HOLDOUT_SPLIT_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.stratified_sample_ctes("tenth", "used", 10, 1)}
SELECT user_id, item_id, rating, ts, if(held_out AND known, 'validation', 'dev') AS set_name,
       held_out AND NOT known AS returned
FROM tenth
"""


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the ratings 50/50, dropping test rows whose user or item is not in the training set.

    Publishes the `sets` and `sizes` tables, where dropped rows are labelled 'discarded'.
    """
    labelled = split_train_test(read_usable_ratings(spark, data_dir))
    with Versions(
        resolve_output_folder(spark, output_dir, "train_test_split")
    ).publish() as version:
        splits = (version / "sets").write(labelled, partition_by=["set_name"])
        sizes = (version / "sizes").write(
            splits.groupBy("set_name").agg(F.count("*").alias("n"))
        )
    logger.info("dropped %d drawn rows", dict(sizes.collect()).get("discarded", 0))
    return splits.where(F.col("set_name") != "discarded")


TRAIN_TEST_SPLIT_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.stratified_sample_ctes("half", "used", 2, 2)}
SELECT user_id, item_id, rating, ts, day, if(held_out, 'test', 'train') AS set_name
FROM half WHERE known
"""


def modelling_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train, test and validation sets with no cold-start users or items to score."""
    splits = publish_modelling_sets(
        read_table(spark, data_dir, "ratings"),
        resolve_output_folder(spark, output_dir, "modelling_sets"),
        catalogue(spark, data_dir),
    )
    return splits.rows().select("set_name", *RATING_FIELDS, "day", "title", "genres")


MODELLING_SETS_SQL = f"""
WITH {sql.MODELLING_SETS}
SELECT set_name, user_id, item_id, rating, ts, day, title, genres
FROM labelled LEFT JOIN movies USING (item_id)
"""


def warm_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows whose user and item both appear in the usable ratings."""
    return filter_warm_rows(
        read_table(spark, data_dir, "probe_ratings"),
        read_usable_ratings(spark, data_dir),
    )


WARM_PROBE_ROWS_SQL = f"""
WITH {sql.USABLE_RATINGS}
SELECT * FROM probe_ratings
WHERE user_id IN (SELECT user_id FROM used) AND item_id IN (SELECT item_id FROM used)
"""


def cold_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold-start probe rows with the movie title and the reason they are unscorable."""
    cold_rows = filter_cold_rows(
        read_table(spark, data_dir, "probe_ratings"),
        read_usable_ratings(spark, data_dir),
    )
    enriched = with_movie_attributes(
        cold_rows, catalogue(spark, data_dir), "title", "genres"
    )
    return enriched.select(
        "probe_id", "user_id", "item_id", "title", "genres", "reason"
    )


COLD_PROBE_ROWS_SQL = f"""
WITH {sql.USABLE_RATINGS},
marked AS (
    SELECT *, (user_id IN (SELECT user_id FROM used)) IS TRUE AS known_user,
           (item_id IN (SELECT item_id FROM used)) IS TRUE AS known_item
    FROM probe_ratings)
SELECT probe_id, user_id, item_id, title, genres,
       CASE WHEN known_item THEN 'user' WHEN known_user THEN 'item' ELSE 'both' END AS reason
FROM marked LEFT JOIN movies USING (item_id) WHERE NOT (known_user AND known_item)
"""
