import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from halfstar.llm.jaccard.cells import join_cells
from halfstar.llm.jaccard.crowds import build_join_tiles, deduplicate_members
from halfstar.llm.jaccard.join import (
    LEAF_SIZE,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from halfstar.llm.jaccard.regions import assign_initial_regions
from halfstar.llm.jaccard.space import ShingleSpace
from halfstar.llm.jaccard.voronoi import assign_voronoi_cells
from halfstar.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from halfstar.storage.scratch import materialize
from tests.helpers import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words


def brute_force_groups(texts, space):
    """Return (index, shingle count, lowest index in its group, link count) for each text."""
    shingle_sets = [
        {
            tuple(w[i : i + space.width])
            for i in range(max(len(w) - space.width, 0) + 1)
            if w
        }
        for w in (text.encode().lower().split() for text in texts)
    ]
    threshold = Fraction(str(space.similarity))
    groups, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a & b and len(a & b) >= threshold * len(a | b):
            n_links[i] += 1
            n_links[j] += 1
            min_group, max_group = sorted((groups[i], groups[j]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (i, len(shingle_sets[i]), groups[i], n_links[i])
        for i in range(len(shingle_sets))
    ]


def make_near_duplicate_chain(seed, n_texts, n_words):
    """Generate each text by slightly editing a recent one, so the last drifts far from the first."""
    rng = random.Random(seed)
    chain = [random_words(seed, n_words)]
    while len(chain) < n_texts:
        words = list(rng.choice(chain[-3:]))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            new_words = random_words(rng.random(), rng.randrange(3))
            words[pos : pos + rng.randrange(3)] = new_words
        chain.append(words)
    return [" ".join(words) for words in chain]


def make_sets_table(spark, texts, space):
    shingles = space.shingles("text").alias("shingles")
    sets_df = make_documents_df(spark, texts).select(
        F.col("doc_id").alias("set_id"), shingles
    )
    return materialize(sets_df.withColumn("n_copies", F.lit(1).cast("long")), "set_id")


def assign_single_region(sets):
    return sets.frame.selectExpr("'all' AS region", "set_id", "true AS is_resident")


@pytest.mark.parametrize(
    "space", [ShingleSpace(3, 0.9), ShingleSpace(5, 0.8), ShingleSpace(1, 0.5)], ids=str
)
def test_groups_and_links_match_brute_force(spark, space):
    threshold_boundary_texts = [
        " ".join(random_words(7, n_words)) for n_words in (22, 20, 19)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\twords",
        *threshold_boundary_texts,
        *make_near_duplicate_chain(0, 150, 100),
        *(
            text
            for seed in range(1, 40)
            for text in make_near_duplicate_chain(seed, 4, 5 * seed)
        ),
        *(" ".join(random_words(seed, seed % 9, n_different=3)) for seed in range(80)),
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), space, leaf_size=24
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(texts, space)


def test_recursive_pivot_partitioning_preserves_all_links(spark):
    space = ShingleSpace(3, 0.9)
    texts = make_near_duplicate_chain(0, 200, 80)
    texts += [
        text for seed in range(1, 30) for text in make_near_duplicate_chain(seed, 3, 80)
    ]
    sets = make_sets_table(spark, texts, space)
    cells_df = materialize(
        assign_voronoi_cells(space, assign_single_region(sets), sets, leaf_size=24)
    ).frame

    members = cells_df.toPandas()
    assert members.cell.str.count("/").max() > 1
    assert members.groupby("cell").size().max() < len(texts) / 3
    assert (
        members.set_id[members.is_resident].is_unique and not members.is_resident.all()
    )
    links_df = (
        join_cells(space, cells_df, 8)
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n"))
    )
    expected = [
        (set_id, n) for set_id, _, _, n in brute_force_groups(texts, space) if n
    ]
    assert collect_sorted_rows(links_df.where("n > 0")) == expected


def test_dense_cluster_is_joined_without_pairwise_comparison(spark):
    space = ShingleSpace(3, 0.9)
    original = random_words(0, 300)
    edited = (
        [*original[: n % 300], f"x{n}", *original[n % 300 + 1 :]] for n in range(2000)
    )
    texts = list(map(" ".join, edited))
    sets = make_sets_table(spark, texts, space)
    cells_df = assign_voronoi_cells(
        space, assign_initial_regions(space, sets.frame), sets, leaf_size=64
    )
    assert cells_df.where("excess > 0").count() == 0 and cells_df.count() < 4 * len(
        texts
    )
    assert collect_sorted_rows(join_cells(space, cells_df, 64), "n_links") == [
        (len(texts) - 1,)
    ] * len(texts)


def make_templated_texts(
    n_texts, n_choices, positions=range(20, 90, 30), n_filled=(3,)
):
    """Generate texts by filling a few positions in a 100-word template from `n_choices` values."""
    rng = random.Random(0)
    template = random_words(0, 100)
    texts = []
    for _ in range(n_texts):
        filled = rng.sample(positions, rng.choice(n_filled))
        words = (
            f"x{rng.randrange(n_choices)}" if i in filled else w
            for i, w in enumerate(template)
        )
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("space", [ShingleSpace(3, 0.9), ShingleSpace(5, 0.8)], ids=str)
def test_templated_text_groups_and_links_match_brute_force(spark, set_conf, space):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    texts = [
        *make_templated_texts(400, 25),
        *make_templated_texts(300, 10**6, range(0, 100, 9), n_filled=(2, 3, 4)),
        *make_templated_texts(300, 2, range(3, 100, 12), n_filled=(3, 4, 5, 6)),
    ]
    expected = brute_force_groups(texts, space)
    assert 20 < len({group for _, _, group, _ in expected}) < 900
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(make_documents_df(spark, texts), space, 16)
        )
        == expected
    )


def test_tile_rows_scale_roughly_linearly_with_cluster_size(spark):
    def count_tile_rows(n):
        texts = make_templated_texts(n, n // 20) + make_templated_texts(
            n, 10**9, range(100), n_filled=(1, 2, 3)
        )
        sets = make_sets_table(spark, texts, space)
        _, deduplicated = deduplicate_members(
            assign_voronoi_cells(space, assign_single_region(sets), sets, LEAF_SIZE)
        )
        return build_join_tiles(space, deduplicated.frame, LEAF_SIZE).count()

    space = ShingleSpace(3, 0.9)
    small_count = count_tile_rows(2000)
    large_count = count_tile_rows(8000)
    assert 0 < large_count < 6 * small_count


def test_shared_boilerplate_produces_no_candidates(spark):
    space = ShingleSpace(3, 0.9)
    boilerplate = random_words(0, 80)
    texts = [" ".join(boilerplate + random_words(seed, 20)) for seed in range(1, 300)]
    assert (
        assign_initial_regions(
            space, make_sets_table(spark, texts, space).frame
        ).count()
        == 0
    )


def test_handles_edge_case_rows(odd_docs):
    assert collect_sorted_rows(find_near_duplicate_groups(odd_docs)) == [
        (None, 0, None, 0),
        (None, 3, None, 0),
        (1, 4, 1, 2),
        (2, 4, 1, 2),
        (2, 4, 1, 2),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (5, 239_996, 5, 0),
        (6, 1, 6, 0),
        (6, 2, 6, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_first_document_per_group(spark):
    texts = [
        text for seed in range(8) for text in make_near_duplicate_chain(seed, 10, 60)
    ] + ["copy"] * 40
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, texts))
    expected_ids = sorted(
        {group for _, _, group, _ in brute_force_groups(texts, ShingleSpace())}
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (doc_id, texts[doc_id], "a") for doc_id in expected_ids
    ]


def test_handles_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(NEAR_DUPLICATES_SQL, medium_dir)
    assert_same_table(near_duplicates(spark, medium_dir).toArrow(), expected)
