"""Screen candidate predictors for low cardinality, low variance and collinearity."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import pearson
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import running_total
from halfstar.operators.profiles import row_counts
from halfstar.storage.scratch import SizedTable, materialize, to_scratch

# Maps each count predictor to its grouping key.
COUNT_PREDICTORS = {
    "item_count": ["item_id"],
    "user_count": ["user_id"],
    "day_count": ["day"],
    "user_day_count": ["user_id", "day"],
}


def build_predictor_table(ratings: DataFrame) -> DataFrame:
    """Materialize one row per rating: both IDs, `rating`, `day_number` and the count predictors."""
    counts = [row_counts(ratings, key, name) for name, key in COUNT_PREDICTORS.items()]
    day_number = F.unix_date("day").cast("long").alias("day_number")
    with_counts = lookup(ratings, *counts)
    return to_scratch(
        with_counts.select(
            "item_id", "user_id", "rating", day_number, *COUNT_PREDICTORS
        )
    )


def screen_predictors(
    df: DataFrame, predictors: Sequence[str], outcome: str
) -> DataFrame:
    """Compute each predictor's `n_distinct`, `top_share`, `variance` and outcome `correlation`."""
    frequency_stats = (
        _value_counts(df, predictors)
        .groupBy("predictor")
        .agg(
            F.count("*").alias("n_distinct"),
            (F.max("n") / F.sum("n")).alias("top_share"),
        )
    )
    moments = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.var_samp(name).alias("variance"),
            pearson(name, outcome).alias("correlation"),
        )
        for name in predictors
    ]
    predictor_stats = _aggregate_to_rows(df, moments).join(
        frequency_stats, "predictor", "left"
    )
    return predictor_stats.fillna({"n_distinct": 0}).select(
        "predictor", "n_distinct", "top_share", "variance", "correlation"
    )


def correlate(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute `pearson` and `spearman` correlations for each variable pair (`name_a`, `name_b`)."""

    def cosine_similarity(x: str, y: str) -> Column:
        return F.expr(
            f"try_divide(sum({x} * {y}), sqrt(sum({x} * {x}) * sum({y} * {y})))"
        )

    pairs = [
        F.struct(
            F.lit(a).alias("name_a"),
            F.lit(b).alias("name_b"),
            cosine_similarity(f"{a}_value", f"{b}_value").alias("pearson"),
            cosine_similarity(f"{a}_rank", f"{b}_rank").alias("spearman"),
        )
        for a, b in combinations(sorted(variables), 2)
    ]
    return _aggregate_to_rows(_with_centred_values_and_ranks(df, variables), pairs)


def _with_centred_values_and_ranks(
    df: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Add mean-centred `<variable>_value` and `<variable>_rank`. Ties get their average rank.

    Only the distinct values are sorted; the results are then joined back to the rows.
    """
    variable_filters = {name: F.col("predictor") == name for name in variables}
    counts = materialize(
        _value_counts(df, variables),
        **{
            name: F.struct(
                F.count_if(condition).alias("n_distinct"),
                F.sum(F.when(condition, F.col("n"))).alias("n"),
                F.sum(
                    F.when(condition, F.col("value").cast("double") * F.col("n"))
                ).alias("total"),
            )
            for name, condition in variable_filters.items()
        },
    )
    cumulative_counts = to_scratch(
        running_total(counts.frame, ["value"], "n", "last", by=["predictor"])
    )

    def build_centred_lookup(name: str) -> SizedTable:
        n_distinct, n, total = counts.stats[name]
        mean = F.lit(total / n) if n_distinct > 1 else F.col("value")
        lookup_df = cumulative_counts.where(variable_filters[name]).select(
            F.col("value").cast(df.schema[name].dataType).alias(name),
            (F.col("value").cast("double") - mean).alias(f"{name}_value"),
            (F.col("last") - (F.col("n") + n) / 2).alias(f"{name}_rank"),
        )
        return SizedTable(lookup_df, (name,), {"n_rows": n_distinct})

    return lookup(df, *map(build_centred_lookup, variables))


def _value_counts(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot([], list(predictors), "predictor", "value")
    return unpivoted.groupBy("predictor", "value").agg(F.count("*").alias("n"))


def _aggregate_to_rows(df: DataFrame, aggregate_structs: Sequence[Column]) -> DataFrame:
    """Compute all aggregate structs in one scan and return one row per struct."""
    return df.agg(F.array(*aggregate_structs).alias("all")).select(F.inline("all"))
