"""Ranking metrics for top-k recommendations, evaluated on held-out ratings."""

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import DEFAULT_LAM, ITEM, fit_bias_model
from halfstar.operators.cleaning import USER_ITEM_KEY
from halfstar.operators.joins import lookup
from halfstar.operators.profiles import rank_by
from halfstar.recommend.unseen import LIST_LENGTH, first_unseen
from halfstar.storage.scratch import materialize, to_scratch

# Minimum rating for a movie to count as relevant.
RELEVANCE_THRESHOLD = 4.0

# Maps each ranker to the item table column it sorts by.
RANKERS = {"popularity": "n", "effect": ITEM.column}


def compare_rankers(
    train: DataFrame, test: DataFrame, k: int = LIST_LENGTH, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute mean precision, recall and NDCG of each user's top `k` unseen movies per `ranker`.

    A movie is relevant to a user who rated it at least `RELEVANCE_THRESHOLD` in `test` and did not
    rate it in `train`. Metrics are averaged over the `n_users` users in `train` with a relevant
    movie.
    """
    positives = (
        test.where(F.col("rating") >= RELEVANCE_THRESHOLD)
        .select(*USER_ITEM_KEY)
        .distinct()
    )
    test_users = materialize(positives.select("user_id").distinct(), "user_id")
    seen = to_scratch(
        lookup(train, test_users, how="left_semi").select(*USER_ITEM_KEY).distinct()
    )
    relevant = to_scratch(positives.join(seen, USER_ITEM_KEY, "left_anti"))
    n_seen = _count_per_user(seen, "n")
    n_relevant = _count_per_user(relevant, "n_relevant")
    users = to_scratch(n_seen.join(n_relevant, "user_id"))

    items = fit_bias_model(train, lam, [ITEM]).tables[ITEM].frame
    metrics = []
    for ranker, score_col in RANKERS.items():
        ranking = rank_by(items, score_col, "item_id", "rank").select("item_id", "rank")
        hits = first_unseen(users, seen, ranking, k).join(
            relevant, USER_ITEM_KEY, "left_semi"
        )
        metrics.append(
            _mean_ranking_metrics(users, hits, k).select(
                F.lit(ranker).alias("ranker"), "*"
            )
        )
    return reduce(DataFrame.unionByName, metrics)


def _count_per_user(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("user_id").agg(F.count("*").alias(count_col))


def _mean_ranking_metrics(users: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    per_user = hits.groupBy("user_id").agg(
        F.count("*").alias("n_hits"),
        F.sum(1 / F.log2(F.col("position") + 1)).alias("gain"),
    )
    ideal_dcgs = list(
        accumulate(1 / math.log2(position + 1) for position in range(1, k + 1))
    )
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least("n_relevant", F.lit(k)).cast("int")
    )
    return (
        users.join(per_user, "user_id", "left")
        .fillna(0, ["n_hits", "gain"])
        .agg(
            F.count("*").alias("n_users"),
            F.avg(F.col("n_hits") / k).alias(f"precision_{k}"),
            F.avg(F.col("n_hits") / F.col("n_relevant")).alias(f"recall_{k}"),
            F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_{k}"),
        )
    )
