"""Initial partitioning of the corpus into regions.

Unrelated texts all have a pairwise distance close to 1. Pivots sampled from the whole corpus would
be equidistant from almost every document, so every set would be replicated to every region. This
level therefore assigns each set's pivot and replicas based on shared shingles.

It uses two exact filters. First, a set cannot link with any other if the fraction of shingles unique
to it exceeds the radius. Second, prefix filtering: with shingles sorted from rare to common, two
linked sets must share a shingle in their prefixes (Chaudhuri, Ganti and Kaushik, 2006). Boilerplate
sorts last, so it only groups documents that contain little else.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.jaccard.space import ShingleSpace
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import (
    materialize_and_cleanup,
    materialize,
    cleanup_shuffle_files,
    to_scratch,
)


def drop_isolated_sets(
    space: ShingleSpace, sets: DataFrame, shingle_samples: DataFrame
) -> DataFrame:
    """Drop sets whose sampled shingles (`probes`) prove that they cannot link with any other set.

    Samples cover a fixed part of the hash space, so a shingle sampled in only one set is unique to it.
    """
    by_shingle = shingle_samples.select(
        "set_id", F.explode("probes").alias("probe")
    ).groupBy("probe")
    id_ranges = by_shingle.agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
    )
    unique_counts = (
        id_ranges.where("set_id = last")
        .groupBy("set_id")
        .agg(F.count("*").alias("n_own"))
    )
    size = F.col("size")
    is_candidate = space.links(size - F.zeroifnull("n_own"), size)
    return sets.join(unique_counts, "set_id", "left").where(is_candidate).drop("n_own")


def assign_initial_regions(space: ShingleSpace, sets: DataFrame) -> DataFrame:
    """Return `region`, `set_id` and `is_resident` for the `shingles` sets that may have a link."""

    def compute() -> DataFrame:
        prefixes = to_scratch(_find_shared_prefixes(space, sets))
        cleanup_shuffle_files(sets.sparkSession)
        size_bounds = prefixes.groupBy("shingle", F.col("home").alias("pivot_id")).agg(
            F.min("size").alias("least"), F.max("size").alias("most")
        )
        size = F.col("size")
        length_filter = space.links(size, F.col("least")) & space.links(
            F.col("most"), size
        )
        candidates = lookup(
            prefixes,
            materialize(size_bounds, "shingle"),
            how="inner",
            may_broadcast=False,
        )
        members = (
            candidates.where(length_filter)
            .select("pivot_id", "set_id", "home")
            .distinct()
        )
        return members.select(
            F.col("pivot_id").cast("string").alias("region"),
            "set_id",
            (F.col("pivot_id") == F.col("home")).alias("is_resident"),
        )

    return materialize_and_cleanup(sets.sparkSession, compute)


def _find_shared_prefixes(space: ShingleSpace, sets: DataFrame) -> DataFrame:
    """Return each set's prefix (its rarest shared shingles) and its primary pivot (`home`).

    The pivot is the lowest-id set containing the most frequent prefix shingle, so a cluster of
    similar sets picks the same one.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("set_id", size, F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min("set_id").alias("first_holder")
    )
    shared_shingles = materialize(shingle_stats.where("n_holders > 1"), "shingle")
    cleanup_shuffle_files(sets.sparkSession)

    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("n_holders"), "shingle"
    )
    ranked = lookup(
        postings, shared_shingles, how="inner", may_broadcast=False
    ).withColumn("n_from_here", F.row_number().over(frequency_window).cast("long"))
    # A pair's rarest shared shingle must leave enough more frequent ones to reach the required overlap.
    prefixes = ranked.where(space.links(F.col("n_from_here"), F.col("size")))
    primary_pivot = F.first("first_holder").over(frequency_window)
    return prefixes.select("set_id", "size", "shingle", primary_pivot.alias("home"))
