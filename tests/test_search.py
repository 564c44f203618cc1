import numpy as np
import pandas as pd
import pytest

from halfstar.evaluation.search import Candidate, cross_validate, score_candidates
from halfstar.operators.sampling import fold_of
from tests.helpers import counting_rows, make_random_ratings


def reference_rmse(train, test, lam):
    test = test[test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)]
    train_resid = train.rating - train.rating.mean()
    test_resid = test.rating - train.rating.mean()
    for key in ("item_id", "user_id", "day"):
        groups = train_resid.groupby(train[key])
        effects = groups.sum() / (groups.size() + lam)
        train_resid = train_resid - train[key].map(effects)
        test_resid = test_resid - test[key].map(effects).fillna(0)
    return np.sqrt((test_resid**2).mean())


@pytest.mark.usefixtures("as_if_large")
def test_cross_validation_writes_no_per_user_rows_and_is_exact_with_user_skew(spark):
    ratings_df = make_random_ratings(spark, 20_000, hot_share=0.3)
    lambdas = (0.0, 2.5)
    with counting_rows(spark) as metrics:
        actual = cross_validate(ratings_df, [Candidate.shared(lam) for lam in lambdas])
    assert metrics.written <= 20_000 + 30

    ratings = ratings_df.withColumn("fold", fold_of(5, 3)).toPandas()
    fold_rmses = pd.DataFrame(
        [
            reference_rmse(
                ratings[ratings.fold != fold], ratings[ratings.fold == fold], lam
            )
            for lam in lambdas
        ]
        for fold in range(5)
    )
    np.testing.assert_allclose(
        actual, np.column_stack([fold_rmses.mean(), fold_rmses.std()]), atol=1e-10
    )


def test_single_split_search_materializes_only_item_sums(spark):
    train_df = make_random_ratings(spark, 5_000)
    test_df = make_random_ratings(spark, 1_000)
    with counting_rows(spark) as metrics:
        actual = score_candidates(train_df, test_df, [Candidate.shared(1.0)]).rmse
    assert metrics.written == 30
    assert actual == pytest.approx(
        [reference_rmse(train_df.toPandas(), test_df.toPandas(), 1.0)]
    )


def test_search_does_not_shuffle_individual_ratings(spark):
    train_df = make_random_ratings(spark, 20_000)
    test_df = make_random_ratings(spark, 5_000)
    with counting_rows(spark) as metrics:
        actual = score_candidates(train_df, test_df, [Candidate.shared(1.0)]).rmse
    assert metrics.shuffled < 10_000
    assert actual == pytest.approx(
        [reference_rmse(train_df.toPandas(), test_df.toPandas(), 1.0)]
    )
