"""Find pairs of users who rated largely the same movies, using locality-sensitive hashing (LSH).

Users with identical item sets are deduplicated to one representative (`leader`). Each band hashes
a representative's items into four bins and keeps the minimum hash per bin (one-permutation
MinHash). Representatives that match on all four share a bucket and become a candidate pair, which
is then verified exactly. An item fills at most one bin, so sharing a single popular movie is not
enough to put users in the same bucket.

A pair with Jaccard similarity 3/5 collides in a given band with probability at least 9%, and so in
at least one of 48 bands with probability 99%. A lower threshold needs more bands for the same
recall.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.cleaning import USER_ITEM_KEY
from halfstar.operators.joins import lookup, repartition_by
from halfstar.storage.scratch import SizedTable, materialize, to_scratch

MIN_ITEMS = 10
MIN_JACCARD = Fraction(3, 5)
N_BANDS, BINS_PER_BAND = 48, 4

# Item sets, buckets and groups of identical users are processed in chunks of about this size.
CHUNK_SIZE = 1000

# An item set is identified by its size and two independent 64-bit digests.
_SET_ID = ("n", "digest_1", "digest_2")


def similar_user_pairs(
    ratings: DataFrame,
    min_items: int = MIN_ITEMS,
    min_jaccard: Fraction = MIN_JACCARD,
    n_bands: int = N_BANDS,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return similar pairs (`user_a` < `user_b`) with their exact `n_common` and `jaccard`.

    Candidate generation is approximate, so a few pairs may be missed.
    """
    representatives, members = _group_identical_users(ratings, min_items, piece_size)
    chunks = _chunk_item_sets(ratings, representatives, piece_size)
    candidates = _candidate_pairs(
        to_scratch(_lsh_buckets(chunks.frame, n_bands)), min_jaccard, piece_size
    )
    union_size = F.col("n_a") + F.col("n_b") - F.col("n_common")
    similar_pairs = (
        _count_common_items(to_scratch(candidates), chunks)
        .where(_ratio_at_least(F.col("n_common"), min_jaccard, union_size))
        .select(
            "user_a",
            "user_b",
            "n_common",
            (F.col("n_common") / union_size).alias("jaccard"),
        )
    )
    identical_pairs = representatives.frame.where("n_users > 1").selectExpr(
        "leader AS user_a", "leader AS user_b", "n AS n_common", "1D AS jaccard"
    )
    return _expand_to_user_pairs(
        to_scratch(similar_pairs.unionByName(identical_pairs)), representatives, members
    )


def _group_identical_users(
    ratings: DataFrame, min_items: int, piece_size: int
) -> tuple[SizedTable, SizedTable]:
    """Group users by identical item set, skipping sets with fewer than `min_items` items.

    Returns each set's representative (`leader`) and its member `users` in `n_groups` arrays.
    """
    digests = [
        F.expr(f"bit_xor(xxhash64({seed}, item_id)) AS digest_{seed}")
        for seed in (1, 2)
    ]
    user_items = ratings.select(*USER_ITEM_KEY).distinct()
    item_sets = user_items.groupBy("user_id").agg(F.count("*").alias("n"), *digests)
    item_sets = to_scratch(item_sets.where(F.col("n") >= min_items))
    representatives = item_sets.groupBy(*_SET_ID).agg(
        F.min("user_id").alias("leader"),
        F.count("*").alias("n_users"),
        F.ceil(F.count("*") / piece_size).alias("n_groups"),
    )
    representatives = materialize(representatives, *_SET_ID)
    members = (
        lookup(item_sets, representatives)
        .groupBy("leader", F.expr("pmod(xxhash64(user_id), n_groups) AS group"))
        .agg(F.collect_list("user_id").alias("users"))
    )
    return representatives.keyed_by("leader"), materialize(members, "leader", "group")


def _chunk_item_sets(
    ratings: DataFrame, representatives: SizedTable, piece_size: int
) -> SizedTable:
    """Hash-partition each representative's `n` items into `n_pieces` (a power of two) arrays."""
    n_chunks = F.expr(
        f"shiftleft(1L, int(greatest(0, ceil(log2(n / {piece_size}))))) AS n_pieces"
    )
    chunks = (
        lookup(
            ratings,
            representatives.select("n", n_chunks).rename_key("user_id"),
            how="inner",
        )
        .groupBy(
            "user_id",
            "n",
            "n_pieces",
            F.expr("pmod(xxhash64(item_id), n_pieces) AS piece"),
        )
        .agg(F.collect_set("item_id").alias("items"))
    )
    return materialize(chunks, "user_id", "piece")


def _lsh_buckets(chunks: DataFrame, n_bands: int) -> DataFrame:
    """Return one row per user and band, with the user's LSH `bucket`."""
    min_hash_per_bin = (
        F.expr(f"min(if((hashed & {BINS_PER_BAND - 1}) = {bin_index}, hashed, NULL))")
        for bin_index in range(BINS_PER_BAND)
    )
    return (
        repartition_by(chunks, "user_id", "piece")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .withColumn("item_id", F.explode("items"))
        .withColumn("hashed", F.xxhash64("band", "item_id"))
        .groupBy("user_id", "n", "n_pieces", "band")
        .agg(F.xxhash64(*min_hash_per_bin).alias("bucket"))
        .drop("band")
    )


def _candidate_pairs(
    buckets: DataFrame, min_jaccard: Fraction, piece_size: int
) -> DataFrame:
    """Return user pairs that share a bucket and whose set sizes allow reaching `min_jaccard`.

    To limit skew, large buckets are salted into groups so that each pair of groups can be compared
    in a separate task.
    """
    shared_buckets = buckets.groupBy("bucket").count().where("count > 1")
    shared_buckets = shared_buckets.select(
        "bucket", F.ceil(F.col("count") / piece_size).alias("n_groups")
    )
    bucket_users = lookup(
        buckets, materialize(shared_buckets, "bucket"), how="inner", read_again=True
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return bucket_users.selectExpr(
            "bucket",
            f"pmod(xxhash64(user_id), n_groups) AS group_{suffix}",
            f"explode(sequence(0L, n_groups - 1)) AS group_{other_suffix}",
            f"user_id AS user_{suffix}",
            f"n AS n_{suffix}",
            f"n_pieces AS n_pieces_{suffix}",
        )

    join_keys = ["bucket", "group_a", "group_b"]
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), join_keys)
        .where(F.col("user_a") < F.col("user_b"))
        .where(
            _ratio_at_least(
                F.least("n_a", "n_b"), min_jaccard, F.greatest("n_a", "n_b")
            )
        )
        .drop(*join_keys)
        .distinct()
    )


def _count_common_items(candidates: DataFrame, chunks: SizedTable) -> DataFrame:
    """Count each pair's common items by intersecting their item sets chunk by chunk.

    Chunk counts are powers of two, so each chunk of the more finely partitioned set maps to
    exactly one chunk of the other.
    """
    chunk_pairs = candidates.selectExpr(
        "*", "explode(sequence(0L, greatest(n_pieces_a, n_pieces_b) - 1)) AS piece"
    ).selectExpr("*", "piece % n_pieces_a AS piece_a", "piece % n_pieces_b AS piece_b")
    chunk_lookups = [
        chunks.select(F.col("items").alias(f"items_{s}")).rename_key(
            f"user_{s}", f"piece_{s}"
        )
        for s in "ab"
    ]
    return (
        lookup(chunk_pairs, *chunk_lookups, how="inner")
        .groupBy("user_a", "user_b", "n_a", "n_b")
        .agg(F.sum(F.size(F.array_intersect("items_a", "items_b"))).alias("n_common"))
    )


def _expand_to_user_pairs(
    pairs: DataFrame, representatives: SizedTable, members: SizedTable
) -> DataFrame:
    """Expand each pair of representatives into all pairs of their member users."""
    pairs = pairs.selectExpr("*", "user_a = user_b AS identical")
    for user_col in ("user_a", "user_b"):
        with_counts = lookup(
            pairs,
            representatives.select("n_groups").rename_key(user_col),
            read_again=True,
        )
        exploded = with_counts.selectExpr(
            "*", "explode(sequence(0L, n_groups - 1)) AS group"
        )
        repartitioned = repartition_by(exploded, "user_a", "user_b", "group")
        with_members = lookup(repartitioned, members.rename_key(user_col, "group"))
        pairs = with_members.withColumn(user_col, F.explode("users")).select(
            *pairs.columns
        )
    return pairs.where("user_a < user_b OR NOT identical").selectExpr(
        "least(user_a, user_b) AS user_a",
        "greatest(user_a, user_b) AS user_b",
        "n_common",
        "jaccard",
    )


def _ratio_at_least(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator
