"""Connected components of the bipartite user-item graph, in which each rating is an edge.

The graph is contracted iteratively: each vertex merges into the highest-priority vertex among
itself and its neighbours. High-degree vertices take priority, which collapses a real rating graph
in very few rounds. Hashes break ties, so even a long chain shrinks by a constant factor per round.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.entities import stack_entities
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import SizedTable, materialize, to_scratch

# A vertex priority (`attraction`) packs floor(log2(degree)) above this many hash bits.
_HASH_BITS = 56


def connected_components(ratings: DataFrame) -> DataFrame:
    """Label each user and item with its component's id (smallest user id), user and item counts."""
    edges = ratings.select("user_id", F.col("item_id").alias("vertex"))
    items = materialize(_vertex_priorities(edges), "vertex")
    # Contract users first: each merges into one of their items, leaving an item-only graph.
    user_merges = (
        lookup(edges, items)
        .groupBy("user_id")
        .agg(_highest_priority_vertex().alias("neighbour"))
    )
    user_merges = materialize(user_merges, "user_id")
    roots = component_roots(lookup(edges, user_merges))

    members = stack_entities(
        {
            "user": user_merges.frame.select(
                "user_id", F.col("neighbour").alias("vertex")
            ),
            "item": items.frame.select(F.col("vertex").alias("item_id"), "vertex"),
        }
    )
    members = to_scratch(relabel(members, roots, "vertex"))
    is_user = F.col("kind") == "user"
    components = members.groupBy("vertex").agg(
        F.min(F.when(is_user, F.col("entity"))).alias("component_id"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_items"),
    )
    return lookup(members, materialize(components, "vertex")).drop("vertex")


def component_roots(raw_edges: DataFrame) -> SizedTable | None:
    """Map each `vertex` and `neighbour` to its component root `into`; None if there are no edges."""
    merge_maps = []
    edges = _distinct_edges(raw_edges)
    while edges.n_rows:
        merge_map = _choose_merges(edges.frame)
        merge_maps.append(merge_map)
        contracted = relabel(edges.frame, merge_map, "vertex", "neighbour")
        previous = edges
        edges = _distinct_edges(contracted)
        previous.discard()
    # Later maps are smaller, so composing them in reverse keeps the total work linear.
    roots = merge_maps.pop() if merge_maps else None
    for merge_map in reversed(merge_maps):
        roots = materialize(relabel(merge_map.frame, roots, "into"), "vertex")
    return roots


def _distinct_edges(raw_edges: DataFrame) -> SizedTable:
    edges = raw_edges.where(F.col("vertex") != F.col("neighbour")).select(
        F.least("vertex", "neighbour").alias("vertex"),
        F.greatest("vertex", "neighbour").alias("neighbour"),
    )
    return materialize(edges.distinct())


def _choose_merges(edges: DataFrame) -> SizedTable:
    """Map each `vertex` that has an edge to its merge target `into`."""
    endpoints = F.array("vertex", "neighbour")
    incident_edges = edges.select(endpoints.alias("ends")).withColumn(
        "vertex", F.explode("ends")
    )
    candidates = lookup(
        incident_edges, materialize(_vertex_priorities(incident_edges), "vertex")
    )
    targets = (
        candidates.withColumn("chooser", F.explode("ends"))
        .groupBy("chooser")
        .agg(_highest_priority_vertex().alias("into"))
    )
    return materialize(targets.withColumnRenamed("chooser", "vertex"), "vertex")


def _vertex_priorities(edges: DataFrame) -> DataFrame:
    degree_bits = F.shiftleft(F.floor(F.log2(F.count("*"))), _HASH_BITS)
    tie_breaker = F.shiftrightunsigned(F.xxhash64("vertex"), 64 - _HASH_BITS)
    return edges.groupBy("vertex").agg((degree_bits + tie_breaker).alias("attraction"))


def _highest_priority_vertex() -> Column:
    return F.max_by("vertex", "attraction")


def relabel(df: DataFrame, merge_map: SizedTable | None, *columns: str) -> DataFrame:
    """Replace the vertices in `columns` with their merge targets, keeping unmapped ones as is."""
    if merge_map is None:
        return df
    targets = [
        merge_map.select(F.expr(f"`into` AS new_{name}")).rename_key(name)
        for name in columns
    ]
    relabelled = {name: F.coalesce(f"new_{name}", name) for name in columns}
    return lookup(df, *targets).withColumns(relabelled).select(*df.columns)
