"""Exact join within leaf cells. Emits link counts and spanning edges instead of every pair.

The symmetric difference of two sets equals that of their diffs from the pivot, so whether they link
depends only on each set's `excess` and the overlap of their diffs (see `ShingleSpace.excess`).

- If their excesses sum to 0 or less, the triangle inequality guarantees a link without comparing
  them. A cluster of near duplicates therefore costs one cumulative sum, regardless of its size.
- Any other pair must share a diff shingle to link. A small cell is searched for such pairs as a
  single tile, while a large cell is first partitioned by diff shingle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.jaccard.crowds import join_on_shared_diffs
from halfstar.llm.jaccard.space import ShingleSpace
from halfstar.llm.jaccard.tiles import join_tiles, estimate_load
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import materialize


def join_cells(space: ShingleSpace, members: DataFrame, block_size: int) -> DataFrame:
    """Join the sets within each cell and return rows of `set_id`, `n_links` and `neighbour`.

    Summing `n_links` per set gives the number of documents in other sets that it links with. The
    (`set_id`, `neighbour`) edges have the same connected components as the full link graph.
    """
    cell_stats = members.groupBy("cell").agg(
        (F.sum(estimate_load("differs")) > block_size).alias("is_crowd"),
        F.max("excess").alias("most"),
    )
    candidate_cells = materialize(
        cell_stats.where("most > 0"), "cell", n_crowds=F.count_if("is_crowd")
    )
    candidates = lookup(
        members, candidate_cells.select("is_crowd"), how="inner", read_again=True
    )

    small_cell_tiles = candidates.where("NOT is_crowd").selectExpr(
        "cell AS tile",
        "true AS is_host",
        "true AS is_seeker",
        "0 AS n_before",
        "set_id",
        "is_resident",
        "excess",
        "n_copies",
        "differs",
    )
    links = _find_guaranteed_links(members).union(
        join_tiles(space, small_cell_tiles, block_size)
    )
    if candidate_cells.stats["n_crowds"]:
        links = links.union(
            join_on_shared_diffs(space, candidates.where("is_crowd"), block_size)
        )
    return links


def _find_guaranteed_links(members: DataFrame) -> DataFrame:
    """Count links between sets whose excesses sum to at most 0, using the lowest as `neighbour`."""
    histogram = members.groupBy("cell", "excess").agg(
        F.sum("n_copies").alias("n"), F.min("set_id").alias("first")
    )
    # Emit two rows per bucket: its count at `excess`, and a cumulative-sum query at `-excess`.
    stacked = histogram.selectExpr(
        "cell", "first", "stack(2, excess, n, -excess, 0L) AS (place, n)"
    )
    running_window = Window.partitionBy("cell").orderBy("place", F.desc("n"))
    link_counts = stacked.select(
        "cell",
        "n",
        (-F.col("place")).alias("excess"),
        F.sum("n").over(running_window).alias("n_sure"),
        F.first(F.when(F.col("n") > 0, F.col("first")), True)
        .over(running_window)
        .alias("neighbour"),
    )
    link_counts = materialize(
        link_counts.where("n = 0 AND n_sure > 0").drop("n"), "cell", "excess"
    )
    return lookup(members.where("is_resident"), link_counts, how="inner").selectExpr(
        "set_id", "n_sure - if(excess <= 0, n_copies, 0) AS n_links", "neighbour"
    )
