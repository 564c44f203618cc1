"""Exact secondary partitioning for dense cells whose members are about equidistant from the pivot.

Filled-in forms and templated pages produce such cells, and more pivots cannot separate them. They
are instead partitioned by their diffs from the template:

- A diff shingle that is unique to one member cannot contribute to any overlap, so it is dropped.
- Members left with the same diff and excess have the same links, so they are deduplicated to one
  representative per equivalence class.
- Prefix filtering: with diff shingles sorted from rare to common, the first one a linked pair shares
  must be followed by enough others to reach the required overlap. Only each member's prefix is
  indexed, and a pair is matched in the group of its first shared shingle. The member closer to the
  pivot is on the build side (`is_host`) and needs the shorter prefix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.jaccard.space import ShingleSpace
from halfstar.llm.jaccard.tiles import join_tiles, estimate_load
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import SizedTable, materialize, to_scratch

_DEDUP_KEY = ("cell", "excess", "digest")
_GROUP_KEY = ("cell", "shingle")


def join_on_shared_diffs(
    space: ShingleSpace, members: DataFrame, block_size: int
) -> DataFrame:
    """Return the links that depend on overlapping diffs, in the output schema of `join_cells`."""
    members, classes = deduplicate_members(members)
    tile_links = to_scratch(
        join_tiles(
            space, build_join_tiles(space, classes.frame, block_size), block_size
        )
    )

    # Tiles identify each equivalence class by `number`, so map it back to the representative's id.
    representatives = classes.keyed_by("number").select("leader")
    cross_class_edges = lookup(
        tile_links,
        representatives.rename_key("set_id"),
        representatives.select(F.col("leader").alias("other")).rename_key("neighbour"),
    ).selectExpr("leader", "0L", "other")

    counts = tile_links.groupBy(F.col("set_id").alias("number")).agg(
        F.sum("n_links").alias("n_outside")
    )
    has_internal_links = space.overlap_links(
        F.size("differs").cast("long"), 2 * F.col("excess")
    )
    class_counts = classes.frame.join(counts, "number", "left").select(
        *_DEDUP_KEY,
        "leader",
        "n_outside",
        F.when(has_internal_links, F.col("n_copies")).alias("n_inside"),
    )
    class_counts = materialize(
        class_counts.where("n_outside > 0 OR n_inside > 0"), *_DEDUP_KEY
    )
    member_links = lookup(members, class_counts, how="inner").selectExpr(
        "set_id",
        "if(is_resident, zeroifnull(n_outside) + zeroifnull(n_inside - n_copies), 0) AS n_links",
        "leader AS neighbour",
    )
    return member_links.union(cross_class_edges)


def deduplicate_members(members: DataFrame) -> tuple[DataFrame, SizedTable]:
    """Prune `differs` to shared shingles; return members that have any and their equivalence classes."""
    member_cols = ("cell", "set_id", "is_resident", "excess", "n_copies")
    postings = members.select(*member_cols, F.explode("differs").alias("shingle"))
    shared_diffs = materialize(
        postings.groupBy(*_GROUP_KEY).count().where("count > 1"), *_GROUP_KEY
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    members = to_scratch(
        lookup(postings, shared_diffs, how="inner")
        .groupBy(*member_cols)
        .agg(rarest_first.alias("differs"))
        .withColumn("digest", F.unhex(F.md5(F.to_json("differs"))))
    )
    classes = members.groupBy(*_DEDUP_KEY).agg(
        F.min("set_id").alias("leader"),
        F.sum("n_copies").alias("n_copies"),
        F.first("differs").alias("differs"),
    )
    classes_with_ids = classes.withColumn("number", F.monotonically_increasing_id())
    return members, materialize(classes_with_ids, *_DEDUP_KEY)


def build_join_tiles(
    space: ShingleSpace, classes: DataFrame, block_size: int
) -> DataFrame:
    """Build the input for `join_tiles`. Each tile pairs a build block and a probe block of one group."""
    min_excess = materialize(
        classes.groupBy("cell").agg(F.min("excess").alias("least")), "cell"
    )
    postings = lookup(classes, min_excess).select(
        "*", F.posexplode("differs").alias("n_before", "shingle")
    )
    excess = F.col("excess")
    n_remaining = (F.size("differs") - F.col("n_before")).cast("long")
    in_build_prefix = space.overlap_links(n_remaining, F.greatest(2 * excess, F.lit(1)))
    min_pair_excess = F.greatest(excess + F.col("least"), F.lit(1))
    in_probe_prefix = (excess > 0) & space.overlap_links(n_remaining, min_pair_excess)
    join_sides = F.array_compact(
        F.array(F.when(in_build_prefix, True), F.when(in_probe_prefix, False))
    )
    postings = to_scratch(postings.withColumn("is_host", F.explode(join_sides)))

    is_build_side = F.col("is_host")
    load = estimate_load("differs") / block_size
    groups = postings.groupBy(*_GROUP_KEY).agg(
        F.ceil(F.sum(F.when(is_build_side, load))).alias("host_blocks"),
        F.ceil(F.sum(F.when(~is_build_side, load))).alias("seeker_blocks"),
        (F.min("number") < F.max("number")).alias("has_two"),
    )
    groups = materialize(groups.dropna().where("has_two"), *_GROUP_KEY)
    n_own_blocks = F.when(is_build_side, F.col("host_blocks")).otherwise(
        F.col("seeker_blocks")
    )
    n_other_blocks = F.col("host_blocks") + F.col("seeker_blocks") - n_own_blocks
    return (
        lookup(postings, groups, how="inner")
        .withColumn("own", F.pmod(F.xxhash64("leader"), n_own_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_other_blocks - 1)))
        .selectExpr(
            "concat_ws(' ', cell, shingle, if(is_host, own, other), if(is_host, other, own)) tile",
            *("is_host", "NOT is_host AS is_seeker", "n_before", "number AS set_id"),
            *("true AS is_resident", "excess", "n_copies", "differs"),
        )
    )
