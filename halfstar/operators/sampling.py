"""Deterministic stratified sampling with an exact quota per rating stratum.

Each user-item pair gets a sampling hash, the MD5 of the seed and the two IDs. The sample takes the
rows with the smallest hashes in each stratum. It is independent of row order and partitioning, and
repeated ratings of a pair within a stratum fall on the same side of the split.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.ordering import OrderStatistics, sort_in_chunks
from halfstar.storage.folders import PACKED_INTEGER_OPTIONS, SMALL_PAGE_OPTIONS
from halfstar.storage.scratch import create_local_df, to_scratch

QUARTILES = tuple(Fraction(quarter, 4) for quarter in range(5))

# Sampling hashes are first counted in buckets keyed by this many leading hexadecimal digits.
BUCKET_DIGITS = 3
N_BUCKETS = 16**BUCKET_DIGITS


@dataclass(frozen=True)
class Draw:
    """The exact fraction to sample from each stratum, and the seed for the sampling hash."""

    share: Fraction
    seed: int

    def __post_init__(self) -> None:
        # Convert via str so that 0.1 becomes exactly 1/10 rather than its float approximation.
        object.__setattr__(self, "share", Fraction(str(self.share)))
        if not 0 < self.share <= 1:
            raise ValueError(f"share must be above 0 and at most 1, not {self.share}")

    @property
    def bucket_column(self) -> str:
        return f"bucket_{self.seed % 2**64}"


@dataclass(frozen=True)
class StratifiedSample:
    """Column expressions for the stratum and sample membership of each bucketed row."""

    stratum: Column
    is_drawn: Column
    is_left: Column


def quartile_breaks(
    df: DataFrame, column: str = "rating", weight: str | None = None
) -> list[float]:
    """Return a column's distinct, linearly interpolated quartiles, including its min and max."""
    order_stats = OrderStatistics(df, column, weight=weight)
    if order_stats.n_rows == 0:
        return []
    positions = [1 + (order_stats.n_rows - 1) * quartile for quartile in QUARTILES]
    ranks = [
        rank
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    ]
    bounds = [row[column] for row in order_stats.at(ranks)]
    brackets = zip(positions, bounds[::2], bounds[1::2], strict=True)
    return sorted(
        {lo + float(position % 1) * (hi - lo) for position, lo, hi in brackets}
    )


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """Return the 1-based index of the right-closed interval between breaks containing `value`."""
    return sum(((value > edge).cast("int") for edge in breaks[1:-1]), F.lit(1))


def describe_strata(ratings: DataFrame) -> DataFrame:
    """Return the bounds, row count and mean rating of each stratum, including empty strata."""
    breaks = quartile_breaks(ratings)
    intervals = pairwise(breaks * 2 if len(breaks) == 1 else breaks)
    strata = create_local_df(
        ratings.sparkSession,
        [
            (stratum_id, lo, hi)
            for stratum_id, (lo, hi) in enumerate(intervals, start=1)
        ],
        "stratum int, lo double, hi double",
    )
    stratum_stats = ratings.groupBy(
        stratum_of(F.col("rating"), breaks).alias("stratum")
    ).agg(F.count("*").alias("n"), F.avg("rating").alias("avg_rating"))
    return strata.join(stratum_stats, "stratum", "left").fillna({"n": 0})


def sampling_hash(seed: int) -> Column:
    """Return the 32-digit hexadecimal MD5 hash of the seed, user ID and item ID."""
    return F.md5(F.concat_ws(":", F.lit(seed), "user_id", "item_id"))


def fold_of(n_folds: int, seed: int) -> Column:
    """Return a 0-based fold index that is the same for all ratings of a user-item pair."""
    return _hex_prefix_to_long(sampling_hash(seed), 8) % n_folds


def mark_stratified_sample(
    ratings: DataFrame, fraction: Fraction, seed: int
) -> DataFrame:
    """Add `stratum` and a `held_out` flag that marks `ceil(n * fraction)` rows of each stratum.

    Rows whose hash ties with the last sampled row are also included.
    """
    spec = Draw(fraction, seed)
    bucketed_df = prepare_sampling_buckets(ratings, spec)
    sample = compute_stratified_sample(bucketed_df, spec)
    sample_cols = sample.stratum.alias("stratum"), sample.is_drawn.alias("held_out")
    return bucketed_df.select(*ratings.columns, *sample_cols)


def prepare_sampling_buckets(ratings: DataFrame, *specs: Draw) -> DataFrame:
    """Materialize the ratings once, with a hash bucket column for each sample.

    Each sample is taken from the rows left by the previous one. Rows are sorted in large chunks by
    approximate sampling order, so reading only the sampled, remaining or cutoff rows skips the rest.
    """
    bucket_cols = {
        spec.bucket_column: _hex_prefix_to_long(
            sampling_hash(spec.seed), BUCKET_DIGITS
        ).cast("short")
        for spec in specs
    }
    positions = [
        F.col(spec.bucket_column) + i * N_BUCKETS for i, spec in enumerate(specs)
    ]
    # Hashes are uniform, so each cutoff falls close to bucket `share * N_BUCKETS`.
    likely_sampled = [
        F.when(
            F.col(spec.bucket_column) <= int((spec.share + 0.02) * N_BUCKETS), position
        )
        for spec, position in zip(specs, positions, strict=True)
    ]
    sort_key = F.coalesce(*likely_sampled, positions[-1])
    sorted_df = sort_in_chunks(ratings.withColumns(bucket_cols), sort_key)
    return to_scratch(sorted_df, **SMALL_PAGE_OPTIONS, **PACKED_INTEGER_OPTIONS)


def compute_stratified_sample(bucketed_df: DataFrame, spec: Draw) -> StratifiedSample:
    """Define the sample by finding each stratum's cutoff hash, without shuffling the rows.

    A single histogram by rating and bucket gives the strata and the bucket in which each quota is
    reached. Only the hashes in those cutoff buckets are recomputed and ranked.
    """
    bucket = F.col(spec.bucket_column)
    row_hash = sampling_hash(spec.seed)
    counts = bucketed_df.groupBy("rating", bucket.alias("bucket")).agg(
        F.count("*").alias("n")
    )
    counts = to_scratch(counts)
    stratum = stratum_of(F.col("rating"), quartile_breaks(counts, weight="n"))
    cutoff_buckets, ranks = _find_stratum_cutoffs(
        counts.withColumn("stratum", stratum), spec.share
    )
    cutoff_bucket = _lookup_by_stratum(stratum, cutoff_buckets)
    # These two predicates are redundant, but simple enough to push down for Parquet page skipping.
    may_remain = bucket >= min(cutoff_buckets.values(), default=0)
    may_be_sampled = bucket <= max(cutoff_buckets.values(), default=0)

    candidates = bucketed_df.where(
        may_remain & may_be_sampled & (bucket == cutoff_bucket)
    )
    candidates = candidates.select(stratum.alias("stratum"), row_hash.alias("ticket"))
    cutoff_rows = OrderStatistics(candidates, "stratum", "ticket").at(ranks)
    cutoff_hash = _lookup_by_stratum(
        stratum, {row.stratum: row.ticket for row in cutoff_rows}
    )
    within_cutoff = F.when(bucket == cutoff_bucket, row_hash <= cutoff_hash)
    within_cutoff = within_cutoff.otherwise(bucket < cutoff_bucket)
    # The same predicates short-circuit the much slower stratum expression for nearly every row.
    is_sampled = may_be_sampled & (~may_remain | within_cutoff)
    return StratifiedSample(
        stratum, is_sampled, may_remain & (~may_be_sampled | ~within_cutoff)
    )


def _find_stratum_cutoffs(
    counts: DataFrame, fraction: Fraction
) -> tuple[dict[int, int], list[int]]:
    """Return each stratum's cutoff bucket and its last sampled row's rank among all candidates.

    The candidates are the rows in the cutoff buckets of all strata.
    """
    histogram = sorted(counts.groupBy("stratum", "bucket").sum("n").collect())
    cutoff_buckets, ranks, n_candidates = {}, [], 0
    for stratum, bins in groupby(histogram, key=lambda row: row[0]):
        _, buckets, sizes = zip(*bins, strict=True)
        prefix_sums = list(accumulate(sizes, initial=0))
        quota = math.ceil(prefix_sums[-1] * fraction)
        cutoff_index = bisect_left(prefix_sums, quota) - 1
        cutoff_buckets[stratum] = buckets[cutoff_index]
        ranks.append(n_candidates + quota - prefix_sums[cutoff_index])
        n_candidates += sizes[cutoff_index]
    return cutoff_buckets, ranks


def _hex_prefix_to_long(hex_string: Column, n_digits: int) -> Column:
    return F.conv(F.substring(hex_string, 1, n_digits), 16, 10).cast("long")


def _lookup_by_stratum(stratum: Column, values: Mapping[int, int | str]) -> Column:
    return F.get(
        F.lit([values.get(stratum_id) for stratum_id in range(len(QUARTILES))]), stratum
    )
