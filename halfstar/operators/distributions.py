"""Fixed-size summaries: histograms, quantiles and mergeable distinct counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.storage.scratch import materialize

HISTOGRAM_BINS = 30

# Fallback bin width for values that are constant up to floating-point error.
FLAT_RANGE, FLAT_BIN_WIDTH = 1e-12, 0.1

# A value within this many bin widths above a bin's upper edge is treated as on the edge.
BIN_EDGE_TOLERANCE = 1e-8

# 2**14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
SKETCH_LG_REGISTERS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def histogram(
    df: DataFrame, column: str, by: str, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return the edges `lo` and `hi` and the row count `n`, possibly 0, per group and `bin`.

    Bins are equal-width, centred on multiples of their width and closed on the right.
    """
    value_range = F.max(column) - F.min(column)
    width = F.when(value_range < FLAT_RANGE, FLAT_BIN_WIDTH).otherwise(
        value_range / (n_bins - 1)
    )
    origin = width / 2 + F.floor((F.min(column) - width / 2) / width) * width
    bin_params = materialize(
        df.groupBy(by).agg(width.alias("width"), origin.alias("origin")), by
    )

    bin_index = F.ceil(
        (F.col(column) - F.col("origin")) / F.col("width") - BIN_EDGE_TOLERANCE
    )
    bin_counts = (
        lookup(df, bin_params)
        .groupBy(
            by,
            "origin",
            "width",
            F.greatest(bin_index, F.lit(1)).cast("int").alias("bin"),
        )
        .count()
    )
    groups = bin_counts.groupBy(by, "origin", "width").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"),
        F.sequence(F.lit(1), F.max("bin")).alias("bins"),
    )
    lo = F.col("origin") + (F.col("bin") - 1) * F.col("width")
    return groups.withColumn("bin", F.explode("bins")).select(
        by,
        "bin",
        lo.alias("lo"),
        (lo + F.col("width")).alias("hi"),
        F.zeroifnull(F.try_element_at("counts", "bin")).alias("n"),
    )


def approximate_percentiles(
    df: DataFrame, column: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles in a single scan, returning one row per `pct` with the row count `n`."""
    quantiles = [percent / 100 for percent in percents]
    summary = df.agg(
        F.count("*").alias("n"),
        F.percentile_approx(column, quantiles, QUANTILE_ACCURACY).alias("all"),
    )
    exploded = summary.select(
        "*", F.posexplode(F.lit(list(percents))).alias("index", "pct")
    )
    return exploded.select("pct", "n", F.get("all", "index").alias(column))


def monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Aggregate by `month` into `n_ratings` and HyperLogLog sketches of `users` and `items`."""
    return ratings.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg("user_id", SKETCH_LG_REGISTERS).alias("users"),
        F.hll_sketch_agg("item_id", SKETCH_LG_REGISTERS).alias("items"),
    )


def activity_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into counts for each month, each year and 'all'.

    A month may appear more than once, so sketches from later batches can simply be appended.
    """
    month = F.date_format("month", "yyyy-MM")
    year = F.date_format("month", "yyyy")
    return (
        sketches.withColumn("period", F.explode(F.array(month, year, F.lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
        )
    )
