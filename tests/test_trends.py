import numpy as np
import pytest

from halfstar.queries import smoothing
from halfstar.storage.scratch import create_local_df
from halfstar.trends.series import Points
from tests import brute_force


def make_points(spark, **series):
    return Points.of(
        {
            name: create_local_df(
                spark, list(zip(x, map(float, y), strict=True)), "x long, y double"
            )
            for name, (x, y) in series.items()
        }
    )


def collect_curves(df):
    return dict(list(df.toPandas().sort_values("grid_no").groupby("series")))


def loess_weights(x, x0):
    """Return the weight of each y value in the local quadratic fit at x0."""
    distance = np.abs(x - x0)
    bandwidth = np.sort(distance)[int(0.75 * len(x)) - 1]
    sqrt_weights = np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 1.5
    return (
        np.linalg.pinv(np.vander((x - x0) / bandwidth, 3) * sqrt_weights[:, None])[-1]
        * sqrt_weights
    )


def fit_reference_spline(x, y):
    """Fit a penalised spline using a truncated power basis, dense design matrix and grid search."""
    x = (x - x.min()) / np.ptp(x)
    knots = np.quantile(x, np.linspace(0, 1, 10))

    def natural_basis(x_eval):
        cubes = np.clip(x_eval[:, None] - knots, 0, None) ** 3
        scaled = (cubes[:, :-1] - cubes[:, -1:]) / (1 - knots[:-1])
        return np.column_stack(
            [np.ones_like(x_eval), x_eval, scaled[:, :-1] - scaled[:, -1:]]
        )

    def cardinal_basis(x_eval):
        return natural_basis(x_eval) @ np.linalg.inv(natural_basis(knots))

    centring_transform = np.linalg.qr(
        cardinal_basis(x).sum(axis=0)[:, None], mode="complete"
    )[0][:, 1:]
    design = cardinal_basis(x) @ centring_transform
    second_derivs = (
        np.diff(cardinal_basis(np.linspace(0, 1, 2001)) @ centring_transform, 2, axis=0)
        * 2000**2
    )
    eigenvalues, eigenvectors = np.linalg.eigh(second_derivs.T @ second_derivs / 2000)
    penalty = (
        eigenvectors
        @ np.diag([0.1 * eigenvalues[1], *eigenvalues[1:]])
        @ eigenvectors.T
    )

    def fit(lam):
        precision = design.T @ design + lam * penalty
        coefs = np.linalg.solve(precision, design.T @ y)
        rss = ((y - y.mean() - design @ coefs) ** 2).sum()
        reml = (len(x) - 1) * np.log(rss + lam * coefs @ penalty @ coefs)
        reml += np.linalg.slogdet(precision)[1] - 9 * np.log(lam)
        return reml, rss, coefs, np.linalg.inv(precision)

    _, rss, coefs, unscaled_cov = min(
        map(fit, np.logspace(-9, 7, 3000)), key=lambda result: result[0]
    )
    variance = rss / (len(x) - 1 - np.trace(unscaled_cov @ design.T @ design))
    grid_design = cardinal_basis(np.linspace(0, 1, 80)) @ centring_transform
    variance_factor = 1 / len(x) + np.diag(grid_design @ unscaled_cov @ grid_design.T)
    return y.mean() + grid_design @ coefs, np.sqrt(variance * variance_factor)


def test_loess_matches_direct_weighted_fits(spark, small_dir):
    curves = collect_curves(smoothing.trend_loess(spark, small_dir))
    for name, points in brute_force.compute_trend_series(small_dir).items():
        x = points.index.to_numpy(float)
        grid = np.linspace(x.min(), x.max(), 80)
        np.testing.assert_allclose(curves[name].x, grid)
        expected = [loess_weights(x, x0) @ points for x0 in grid]
        np.testing.assert_allclose(curves[name].fit, expected, atol=1e-9)


def test_daily_confidence_band_matches_direct_fits(spark, data_dir):
    band = smoothing.daily_trend_band(spark, data_dir).toPandas().sort_values("grid_no")
    daily_series = brute_force.compute_trend_series(data_dir)["day"]
    x = daily_series.index.to_numpy(float)
    y = daily_series.to_numpy()
    grid_weights = np.array([loess_weights(x, x0) for x0 in band.x])
    residuals = y - np.array([loess_weights(x, x0) for x0 in x]) @ y
    np.testing.assert_allclose(band.fit, grid_weights @ y, atol=1e-7)
    expected = np.sqrt(np.mean(residuals**2)) * np.linalg.norm(grid_weights, axis=1)
    np.testing.assert_allclose(band.se, expected, rtol=0.05)
    np.testing.assert_allclose(band.hi - band.fit, band.fit - band.lo)
    assert ((band.hi - band.fit) / band.se).between(1.95, 2.02).all()


def test_spline_matches_dense_reference_fit(spark, small_dir):
    curves = collect_curves(smoothing.trend_spline(spark, small_dir))
    for name, points in brute_force.compute_trend_series(small_dir).items():
        fit, se = fit_reference_spline(points.index.to_numpy(float), points.to_numpy())
        np.testing.assert_allclose(curves[name].fit, fit, atol=se.min() / 50)
        np.testing.assert_allclose(curves[name].se, se, rtol=0.01)
