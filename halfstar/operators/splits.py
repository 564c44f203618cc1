"""Train, test and validation splits with no cold-start users or items in the scored sets.

Every split operator takes usable ratings and labels them, without dropping or duplicating rows.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.sampling import (
    Draw,
    prepare_sampling_buckets,
    compute_stratified_sample,
)
from halfstar.storage.scratch import materialize

HOLDOUT_SAMPLE_SPEC = Draw(Fraction(1, 10), seed=1)
TEST_SAMPLE_SPEC = Draw(Fraction(1, 2), seed=2)


@dataclass(frozen=True)
class SplitSettings:
    """Sampling specs for the validation set (from all rows) and the test set (from the rest)."""

    holdout: Draw = HOLDOUT_SAMPLE_SPEC
    test: Draw = TEST_SAMPLE_SPEC


def split_holdout(ratings: DataFrame, spec: Draw = HOLDOUT_SAMPLE_SPEC) -> DataFrame:
    """Set `set_name` to 'validation' for a stratified sample and to 'dev' for the rest.

    A sampled row whose user or item has no unsampled rows cannot be scored, so it is reassigned to
    'dev' and flagged as `returned`.
    """
    remaining, sampled = _sample_and_flag_cold(
        prepare_sampling_buckets(ratings, spec), spec
    )
    return remaining.selectExpr(
        *ratings.columns, "'dev' AS set_name", "false AS returned"
    ).union(
        sampled.selectExpr(*ratings.columns, "if(cold, 'dev', 'validation')", "cold")
    )


def split_train_test(ratings: DataFrame, spec: Draw = TEST_SAMPLE_SPEC) -> DataFrame:
    """Set `set_name` to 'test' for a stratified sample and to 'train' for the rest.

    A sampled row whose user or item is missing from 'train' is labelled 'discarded'.
    """
    return _label_train_test(
        prepare_sampling_buckets(ratings, spec), spec, ratings.columns
    )


def label_modelling_sets(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Hold out 'validation', then split the rest into 'train', 'test' and 'discarded'."""
    bucketed = prepare_sampling_buckets(ratings, settings.holdout, settings.test)
    remaining, sampled = _sample_and_flag_cold(
        bucketed, settings.holdout, read_again=True
    )
    dev = remaining.unionByName(sampled.where("cold").drop("cold"))
    validation = sampled.where("NOT cold").selectExpr(*ratings.columns, "'validation'")
    return _label_train_test(dev, settings.test, ratings.columns).union(validation)


def flag_known_ids(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add `known_user` and `known_item` flags for ids in `reference_df`. Null ids never match."""
    return _flag_members(
        df,
        _aggregate_by_user_and_item(reference_df, F.count("*")),
        "known",
        read_again=True,
    )


def filter_warm_rows(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return rows whose user and item both appear in `reference_df`, not necessarily as a pair."""
    return (
        flag_known_ids(df, reference_df)
        .where("known_user AND known_item")
        .select(*df.columns)
    )


def filter_cold_rows(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the rows `filter_warm_rows` excludes, with a `reason` of 'user', 'item' or 'both'."""
    reason = (
        F.when(F.col("known_item"), "user")
        .when(F.col("known_user"), "item")
        .otherwise("both")
    )
    cold_df = flag_known_ids(df, reference_df).where("NOT (known_user AND known_item)")
    return cold_df.select(*df.columns, reason.alias("reason"))


def _label_train_test(bucketed: DataFrame, spec: Draw, columns: list[str]) -> DataFrame:
    remaining, sampled = _sample_and_flag_cold(bucketed, spec)
    return remaining.selectExpr(*columns, "'train' AS set_name").union(
        sampled.selectExpr(*columns, "if(cold, 'discarded', 'test')")
    )


def _sample_and_flag_cold(
    bucketed: DataFrame, spec: Draw, read_again: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return (remaining, sampled), flagging rows as `cold` if their user or item is fully sampled.

    Cold ids are far fewer than known ids, and only the sampled rows need to be joined to them.
    """
    sample = compute_stratified_sample(bucketed, spec)
    flagged = bucketed.withColumn("drawn", sample.is_drawn)
    cold_ids = _aggregate_by_user_and_item(
        flagged, F.bool_and("drawn").alias("entirely")
    ).where("entirely")
    sampled = _flag_members(
        bucketed.where(sample.is_drawn), cold_ids, "cold", read_again
    )
    sampled = sampled.selectExpr(*bucketed.columns, "cold_user OR cold_item AS cold")
    return bucketed.where(sample.is_left), sampled


def _aggregate_by_user_and_item(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate per user and per item in a single scan. The other id is null in each row."""
    return df.groupingSets([["user_id"], ["item_id"]], "user_id", "item_id").agg(
        agg_expr
    )


def _flag_members(
    df: DataFrame, ids_df: DataFrame, prefix: str, read_again: bool
) -> DataFrame:
    """Add `<prefix>_user` and `<prefix>_item` flags for ids that appear in `ids_df`."""
    flag_cols = {"user_id": f"{prefix}_user", "item_id": f"{prefix}_item"}
    materialized = materialize(
        ids_df.select(*flag_cols), **{key: F.count(key) for key in flag_cols}
    )
    lookup_tables = [
        materialized.where(F.isnotnull(key), materialized.stats[key])
        .keyed_by(key)
        .select(F.lit(1).alias(flag))
        for key, flag in flag_cols.items()
    ]
    flagged = lookup(df, *lookup_tables, read_again=read_again)
    return flagged.withColumns({flag: F.isnotnull(flag) for flag in flag_cols.values()})
