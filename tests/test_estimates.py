"""Tests comparing summary statistics and estimates with exact single-machine results."""

import math

import numpy as np
import pandas as pd
import pytest

from halfstar.evaluation.errors import fit_blend_weights
from halfstar.models.bias import fit_bias_model
from halfstar.operators.distributions import activity_by_period, histogram
from halfstar.queries import evaluating, profiling
from halfstar.queries.inputs import read_usable_probe, read_usable_ratings
from halfstar.storage.scratch import create_local_df
from halfstar.storage.versions import read_published
from tests import brute_force
from tests.helpers import collect_sorted_rows


def test_histogram_bins_are_right_closed_and_kept_when_empty(spark):
    values = [("wide", x) for x in (0.0, 0.5, 0.6, 29.0)] + [("flat", 2.0)] * 3
    bins_df = histogram(
        create_local_df(spark, values, "kind string, x double"), "x", by="kind"
    )
    flat_bin, *wide_bins = collect_sorted_rows(bins_df)
    assert flat_bin == ("flat", 1, pytest.approx(1.95), pytest.approx(2.05), 3)
    assert [n for *_, n in wide_bins] == [2, 1, *[0] * 27, 1]
    assert wide_bins[0][2:4] == (-0.5, 0.5)


def test_distinct_counts_are_within_tolerance_and_sketches_can_be_merged(
    spark, data_dir, output
):
    ratings = brute_force.load_valid_ratings(data_dir)
    dates = pd.to_datetime(ratings.day, unit="D").dt
    periods = pd.concat(
        ratings.assign(period=dates.strftime(fmt)) for fmt in ("%Y-%m", "%Y", "all")
    )
    by_period = periods.groupby("period")
    actual = profiling.approx_distinct_counts(spark, data_dir, output.path).toPandas()
    actual = actual.set_index("period").sort_index()
    assert actual.n_ratings.to_dict() == by_period.size().to_dict()
    for estimate, key in ((actual.n_users, "user_id"), (actual.n_items, "item_id")):
        exact = by_period[key].nunique()
        assert ((estimate - exact).abs() <= np.maximum(0.05 * exact, 2)).all()

    sketches_df = read_published(spark, output.path, "monthly_sketches")
    merged = (
        activity_by_period(sketches_df.union(sketches_df))
        .where("period = 'all'")
        .first()
    )
    assert (merged.n_ratings, merged.n_users) == (
        2 * len(ratings),
        actual.n_users["all"],
    )


def test_residual_quantiles_are_within_rank_error_tolerance(spark, medium_dir):
    ratings = brute_force.load_valid_ratings(medium_dir)
    residuals = np.sort(brute_force.add_bias_effects(ratings, ratings).residual)
    n = len(ratings)
    actual = collect_sorted_rows(
        evaluating.approx_residual_quantiles(spark, medium_dir)
    )
    assert [row[:2] for row in actual] == [
        (pct, n) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for pct, _, value in actual:
        lo = math.floor((pct / 100 - 0.001) * n)
        hi = math.ceil((pct / 100 + 0.001) * n)
        assert residuals[lo - 1] - 1e-9 <= value <= residuals[hi] + 1e-9


def test_bootstrap_interval_matches_normal_approximation(spark, small_dir):
    ratings = brute_force.load_valid_ratings(small_dir)
    probe = brute_force.load_valid_ratings(small_dir, "probe_ratings")
    intervals = collect_sorted_rows(
        evaluating.rmse_bootstrap_interval(spark, small_dir)
    )
    assert [lam for lam, *_ in intervals] == [0, 5]
    for lam, n, rmse, lo, hi in intervals:
        scored = brute_force.add_bias_effects(ratings, probe, lam)
        assert (n, rmse) == (
            len(scored),
            pytest.approx(np.sqrt((scored.residual**2).mean())),
        )
        centered_sse_by_user = (
            (scored.residual**2 - rmse**2).groupby(scored.user_id).sum()
        )
        se = np.linalg.norm(centered_sse_by_user) / (2 * n * rmse)
        assert (lo, hi) == pytest.approx(
            (rmse - 1.96 * se, rmse + 1.96 * se), abs=se / 2
        )


def test_blend_weights_match_ordinary_least_squares(spark, data_dir):
    probe = brute_force.load_valid_ratings(data_dir, "probe_ratings")
    scored = brute_force.add_bias_effects(
        brute_force.load_valid_ratings(data_dir), probe
    ).assign(one=1.0)
    design = scored[["one", "b_item_id", "b_user_id", "b_day"]].to_numpy()
    weights, (sse,), *_ = np.linalg.lstsq(design, scored.rating)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * sse / (len(scored) - 4)
    )
    actual = (
        evaluating.effect_blend_weights(spark, data_dir).toPandas().set_index("term")
    )
    actual = actual.loc[["intercept", "item", "user", "day"]]
    np.testing.assert_allclose(
        actual, np.column_stack([weights, std_errors]), rtol=1e-8
    )


def test_blend_weights_are_null_without_unique_solution(spark, odd_dir):
    model = fit_bias_model(read_usable_ratings(spark, odd_dir))
    probe_df = read_usable_probe(spark, odd_dir)
    single_item_df = probe_df.where("item_id = 2")
    two_pairs_df = probe_df.where(
        "(user_id = 1 AND item_id = 5) OR (user_id = 3 AND item_id = 2)"
    )
    for df in (
        probe_df.limit(4),
        single_item_df,
        two_pairs_df.union(two_pairs_df).union(two_pairs_df),
    ):
        assert (
            collect_sorted_rows(fit_blend_weights(model, df), "weight", "std_error")
            == [(None, None)] * 4
        )
