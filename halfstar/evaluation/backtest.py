"""Expanding-window backtest by calendar year, with all years fitted at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import shrunk_mean
from halfstar.models.bias import DEFAULT_LAM
from halfstar.operators.joins import HotKeys, lookup, choose_num_partitions
from halfstar.operators.profiles import rating_sums
from halfstar.storage.scratch import SizedTable, materialize, create_local_df


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_LAM) -> DataFrame:
    """Return the RMSE of the global mean and of the item and user bias model per `test_year`.

    Both are fitted on all earlier years and evaluated on the `n_warm` rows whose user and item
    appear in an earlier year.
    """
    with_year = ratings.withColumn("year", F.year("day")).dropna(subset="year")
    item_years = rating_sums(with_year, ["item_id", "year"]).frame
    history = _compute_history_per_year(item_years)
    user_sums = _sum_residuals_per_user(
        with_year, _item_effects(item_years, history, lam), history
    )

    def sum_warm_users(value: Column | str) -> Column:
        return F.sum(F.when(F.col("n_before") > 0, F.zeroifnull(value)))

    # Expand the square to get the error after the user effect from sums computed without it.
    b_u = shrunk_mean(F.col("sum_before"), F.col("n_before"), lam)
    sse = F.col("squares") - b_u * (2 * F.col("sum_known") - F.col("n_known") * b_u)
    n_warm = F.zeroifnull(sum_warm_users("n_known"))
    errors = user_sums.groupBy("test_year").agg(
        n_warm.alias("n_warm"),
        (F.sum("n") - n_warm).alias("n_cold"),
        F.sqrt(F.try_divide(sum_warm_users("misses"), n_warm)).alias("rmse_mean"),
        F.sqrt(F.try_divide(sum_warm_users(F.greatest(sse, F.lit(0.0))), n_warm)).alias(
            "rmse"
        ),
    )
    years = create_local_df(
        ratings.sparkSession, history, "test_year int, n_train long, mu double"
    )
    return years.drop("mu").join(errors, "test_year")


def _compute_history_per_year(item_years: DataFrame) -> list[tuple[int, int, float]]:
    """Return each year after the first with the count and mean of all earlier ratings."""
    history, n_before, total_before = [], 0, 0.0
    for year, n, total in sorted(
        item_years.groupBy("year").sum("n", "total").collect()
    ):
        if n_before:
            history.append((year, n_before, total_before / n_before))
        n_before = n_before + n
        total_before = total_before + total
    return history


def _item_effects(
    item_years: DataFrame, history: list[tuple[int, int, float]], lam: float
) -> SizedTable:
    """Compute each item's `effects` array by test year, null where it has no earlier ratings."""

    def effect_for_year(test_year: int, mu: float) -> Column:
        n = F.when(F.col("year") < test_year, F.col("n"))
        return shrunk_mean(F.sum(F.col("total") - n * mu), F.sum(n), lam)

    effects = F.array(*(effect_for_year(year, mu) for year, _, mu in history)).cast(
        "array<double>"
    )
    return materialize(
        item_years.groupBy("item_id").agg(effects.alias("effects")), "item_id"
    )


def _sum_residuals_per_user(
    ratings: DataFrame, item_effects: SizedTable, history: list[tuple[int, int, float]]
) -> DataFrame:
    """Aggregate residuals after item effects per user and test year, before and within that year.

    Ratings are shuffled once by user and only then exploded into one row per test year.
    """
    hot_keys = HotKeys.find_each(ratings, [("user_id",), ("item_id",)])["user_id",]
    df = lookup(ratings, item_effects).select("user_id", "year", "rating", "effects")
    partition_cols = ("user_id", "salt") if hot_keys.hashes else ("user_id",)
    n_partitions = choose_num_partitions(ratings.sparkSession, hot_keys.n_rows)
    df = df.withColumn("salt", hot_keys.salt(df)).repartition(
        n_partitions, *partition_cols
    )
    years = F.lit([year for year, _, _ in history]).cast("array<int>")
    means = F.lit([mu for _, _, mu in history]).cast("array<double>")
    exploded = (
        df.select(
            "user_id", "year", "rating", F.posexplode("effects").alias("place", "b_i")
        )
        .withColumn("test_year", F.get(years, "place"))
        .where("year <= test_year")
        .withColumn("miss", F.col("rating") - F.get(means, "place"))
    )
    known_item_filter = "FILTER (WHERE year = test_year AND b_i IS NOT NULL)"
    return exploded.groupBy("user_id", "test_year").agg(
        F.expr("count_if(year < test_year) AS n_before"),
        F.expr("sum(miss - b_i) FILTER (WHERE year < test_year) AS sum_before"),
        F.expr("count_if(year = test_year) AS n"),
        F.expr(f"count(*) {known_item_filter} AS n_known"),
        F.expr(f"sum(miss - b_i) {known_item_filter} AS sum_known"),
        F.expr(f"sum((miss - b_i) * (miss - b_i)) {known_item_filter} AS squares"),
        F.expr(f"sum(miss * miss) {known_item_filter} AS misses"),
    )
