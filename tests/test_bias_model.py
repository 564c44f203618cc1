"""Tests for the additive bias model, using six ratings whose effects can be computed by hand."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from halfstar.evaluation import search
from halfstar.evaluation.search import (
    LAMBDA_GRID,
    Candidate,
    find_best_index,
    score_candidates,
)
from halfstar.models.bias import ITEM, fit_bias_model
from halfstar.models.frequency import DEFAULT_SCALE, fit_frequency_model
from halfstar.models.store import IncompleteModelError, load_model, save_model
from halfstar.operators.cleaning import filter_usable
from tests.helpers import (
    SimulatedStop,
    counting_rows,
    make_ratings_df,
    collect_sorted_rows,
    inject_write_failure,
)

TRAIN = [
    (1, 10, 5.0, 0),
    (1, 20, 3.0, 43199),
    (2, 10, 4.0, 43200),
    (2, 30, 2.0, 86400),
    (3, 20, 4.0, 100000),
    (3, 30, 3.0, 1000),
]
# The last rating falls on a day that is not in the training set.
TEST = [(1, 30, 3.0, 86400), (2, 20, 2.5, 0), (3, 10, 5.0, 259200)]


@pytest.fixture
def train(spark):
    return make_ratings_df(spark, TRAIN)


@pytest.fixture
def test(spark):
    return make_ratings_df(spark, TEST)


def collect_effects(model):
    """Return the day, item and user effects, in that order."""
    return [effect for *_, effect in collect_sorted_rows(model.effect_rows())]


def collect_predictions(model, df):
    return [
        pred for _, pred in collect_sorted_rows(model.predict(df), "user_id", "pred")
    ]


@pytest.mark.parametrize(
    "lam, effects, predictions",
    [
        (0, [0, 0, 1, 0, -1, 0, -1 / 2, 1 / 2], [5 / 2, 3, 5]),
        (
            1,
            [1 / 72, -1 / 72, 2 / 3, 0, -2 / 3, 1 / 9, -1 / 3, 2 / 9],
            [211 / 72, 229 / 72, 79 / 18],
        ),
    ],
)
def test_effects_and_predictions(train, test, lam, effects, predictions):
    model = fit_bias_model(train, lam)
    assert model.mu == 3.5
    assert collect_effects(model) == pytest.approx(effects)
    assert collect_predictions(model, test) == pytest.approx(predictions)


def test_predictions_are_unclipped_and_null_for_unknown_users_and_items(spark):
    model = fit_bias_model(
        make_ratings_df(spark, [(1, 1, 5.0, 0), (2, 2, 5.0, 0), (3, 2, 1.0, 0)]), 0
    )
    test_df = make_ratings_df(spark, [(1, 99, 3.0, 0), (2, 1, 3.0, 0), (99, 1, 3.0, 0)])
    assert collect_predictions(model, test_df) == [None, pytest.approx(7), None]


def test_effects_can_be_fitted_around_given_mean(train):
    model = fit_bias_model(train, lam=0, effects=[ITEM], mu=3.0)
    assert collect_effects(model) == pytest.approx([1.5, 0.5, -0.5])


def test_negative_regularization_is_rejected(train):
    with pytest.raises(ValueError):
        fit_bias_model(train, -1)


def test_frequency_scales_item_effects(train):
    items = collect_sorted_rows(
        fit_frequency_model(train).tables[ITEM].frame, "item_id", "avg_log_freq", "b_i"
    )
    assert items[0] == pytest.approx((10, 0.119280, 1.000119), abs=1e-6)


@pytest.mark.parametrize("per_pass", [2, 64])
def test_mixed_candidate_types_are_scored_together(train, test, monkeypatch, per_pass):
    monkeypatch.setattr(search, "MAX_CANDIDATES_PER_PASS", per_pass)
    expected = {
        Candidate(): 1.080123,
        Candidate(1): 0.757677,
        Candidate(1, 1): 0.523128,
        Candidate(0, 0, frequency=DEFAULT_SCALE): 0.408321,
        Candidate.shared(0): 0.408248,
        Candidate.shared(1): 0.529602,
    }
    n_scored, rmses = score_candidates(train, test, list(expected))
    assert (n_scored, rmses) == (3, pytest.approx(list(expected.values()), abs=1e-6))


def test_grid_search_finds_best_lambda(train, test):
    rmses = score_candidates(
        train, test, [Candidate.shared(lam) for lam in LAMBDA_GRID]
    ).rmse
    best_index = find_best_index(rmses)
    assert (LAMBDA_GRID[best_index], rmses[best_index]) == (
        0.25,
        pytest.approx(0.397488, abs=1e-6),
    )


def test_rmse_is_null_when_no_rows_can_be_scored(spark, train):
    unknown_user_df = make_ratings_df(spark, [(99, 10, 3.0, 0)])
    assert score_candidates(train, unknown_user_df, [Candidate.shared(1)]) == (
        0,
        [None],
    )


def test_find_best_index_picks_first_on_ties_and_ranks_nulls_last():
    assert find_best_index([None, 0.5 + 1e-12, 0.5]) == 1
    assert find_best_index([None, None]) == 0


def test_loaded_model_predictions_match_fitted_model(train, test, output):
    model = fit_bias_model(train, 1)
    save_model(model, output)
    loaded = load_model(output)
    assert (loaded.mu, loaded.lam, loaded.method) == (3.5, 1, "item_user_day")
    assert collect_predictions(loaded, test) == collect_predictions(model, test)


def test_incomplete_model_is_rejected(train, output, monkeypatch):
    model = fit_bias_model(train)
    inject_write_failure(monkeypatch, "/day")
    with pytest.raises(SimulatedStop):
        save_model(model, output)
    with pytest.raises(IncompleteModelError):
        load_model(output)

    for part_file in Path(save_model(model, output).path).glob("user/*.parquet"):
        pq.write_table(pq.read_table(part_file).slice(1), part_file)
        part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(IncompleteModelError, match="rows in user instead of"):
        load_model(output)


@pytest.mark.usefixtures("as_if_large")
def test_search_shuffles_training_rows_once_by_item_and_once_by_user(spark):
    columns = (
        "id % 500 AS user_id",
        "id % 101 AS item_id",
        "double(id % 5) AS rating",
        "0L AS ts",
    )
    ratings_df = filter_usable(spark.range(100_000).selectExpr(*columns))
    with counting_rows(spark) as search_metrics:
        score_candidates(
            ratings_df, ratings_df.where("item_id = 1"), [Candidate.shared(1)]
        )
    assert 100_000 <= search_metrics.shuffled < 1.1 * 100_000
    # As above, only the item join shuffles individual rows; the shuffle by user moves packed chunks.
    with counting_rows(spark) as cv_metrics:
        search.cross_validate(ratings_df, [Candidate.shared(1)])
    assert 100_000 <= cv_metrics.shuffled < 1.1 * 100_000
