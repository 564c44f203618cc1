"""Near-duplicate detection using the connected components of the exact Jaccard join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.jaccard.cells import join_cells
from halfstar.llm.jaccard.regions import assign_initial_regions, drop_isolated_sets
from halfstar.llm.jaccard.space import ShingleSpace
from halfstar.llm.jaccard.voronoi import assign_voronoi_cells
from halfstar.llm.rows import ROW_KEY, select_kept_documents, row_key
from halfstar.operators.components import component_roots, relabel
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import (
    SizedTable,
    materialize_and_cleanup,
    materialize,
    cleanup_shuffle_files,
    to_scratch,
)

# Cells with at most this many sets are not split further. A tile holds about twice as many.
LEAF_SIZE = 512


def find_near_duplicate_groups(
    docs: DataFrame, space: ShingleSpace = ShingleSpace(), leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    `component_id` is the smallest id in the row's connected component, including its own, and
    `n_links` is the number of other rows it matches directly. The similarity threshold is inclusive.
    Texts that are null or have no words match nothing. Duplicate rows match each other. Rows with a
    null id are included, and a component with only null ids gets a null `component_id`.
    """
    return _assign_components(docs, space, leaf_size).drop(*ROW_KEY, "kept")


def drop_near_duplicates(
    docs: DataFrame, space: ShingleSpace = ShingleSpace(), leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all columns. Ties are broken by hash."""
    return select_kept_documents(docs, _assign_components(docs, space, leaf_size))


def _assign_components(
    docs: DataFrame, space: ShingleSpace, leaf_size: int
) -> DataFrame:
    spark = docs.sparkSession

    def compute() -> DataFrame:
        rows, sets, candidates = _summarise_corpus(docs, space)
        cleanup_shuffle_files(spark)
        shingled = _load_candidate_shingles(docs, space, candidates)
        cells = assign_voronoi_cells(
            space, assign_initial_regions(space, shingled.frame), shingled, leaf_size
        )
        links = to_scratch(join_cells(space, cells, leaf_size))
        return _build_group_report(rows, _find_components(sets, links))

    return materialize_and_cleanup(spark, compute)


def _summarise_corpus(
    docs: DataFrame, space: ShingleSpace
) -> tuple[DataFrame, DataFrame, SizedTable]:
    """Return all rows, their distinct shingle sets, and the candidate sets that may have a link.

    `rank` sorts rows by id, nulls last. A set's `leader` is the minimum rank among its rows.
    """
    rank = F.struct(F.isnull("doc_id").alias("lacks_id"), *row_key()).alias("rank")
    summarised_docs = docs.select(rank, space.outline("text").alias("outline"))
    summaries = materialize(summarised_docs.select("rank", "outline.*"))
    rows = to_scratch(summaries.frame.drop("probes"))
    by_fingerprint = rows.where("size > 0").groupBy("fingerprint", "size")
    sets = by_fingerprint.agg(
        F.min("rank").alias("leader"), F.count("*").alias("n_copies")
    )
    sets = materialize(
        sets.withColumn("set_id", F.monotonically_increasing_id()), "fingerprint"
    )

    shingle_samples = lookup(summaries.frame, sets.select("set_id"), how="inner")
    candidates = drop_isolated_sets(space, sets.frame, shingle_samples)
    candidates = materialize(
        candidates.select("leader.*", "set_id", "n_copies"), *ROW_KEY
    )
    summaries.discard()
    return rows, sets.frame, candidates


def _load_candidate_shingles(
    docs: DataFrame, space: ShingleSpace, candidates: SizedTable
) -> SizedTable:
    """Re-read and shingle candidate texts, which is cheaper than storing every document's shingles."""
    texts = lookup(docs.select(*row_key(), "text"), candidates, how="inner")
    unique_texts = texts.groupBy("set_id", "n_copies").agg(
        F.first("text").alias("text")
    )
    shingles = space.shingles("text").alias("shingles")
    return materialize(unique_texts.select("set_id", "n_copies", shingles), "set_id")


def _find_components(sets: DataFrame, links: DataFrame) -> SizedTable:
    """Return `n_links` and the component `leader` by `fingerprint`, for sets with copies or links."""
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    vertices = sets.join(link_counts, "set_id", "left").select(
        "fingerprint",
        "leader",
        F.col("set_id").alias("vertex"),
        (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links"),
    )
    roots = component_roots(links.select(F.col("set_id").alias("vertex"), "neighbour"))
    labelled = to_scratch(relabel(vertices.where("n_links > 0"), roots, "vertex"))
    leaders = materialize(
        labelled.groupBy("vertex").agg(F.min("leader").alias("leader")), "vertex"
    )
    return materialize(
        lookup(labelled.drop("leader"), leaders).drop("vertex"), "fingerprint"
    )


def _build_group_report(rows: DataFrame, components: SizedTable) -> DataFrame:
    rank = F.col("rank")
    leader = F.coalesce("leader", "rank")
    return lookup(rows, components).select(
        F.when(~rank["lacks_id"], rank["id_key"]).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.when(~leader["lacks_id"], leader["id_key"]).alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (rank == leader).alias("kept"),
        *(rank[name].alias(name) for name in ROW_KEY),
    )
