"""Unit tests for the NumPy kernels against reference implementations and synthetic ground truth."""

import numpy as np
import pytest

from skyledger.kernels import arima, boosting, isolation, stl, unit_root
from skyledger.kernels.boosting import BoostingSettings
from skyledger.kernels.trees import Trees, leaf_sums
from tests import brute_force
from tests.support import make_seasonal_temperatures


@pytest.fixture
def rng():
    return np.random.default_rng(3)


def test_leaf_sums_match_per_tree_traversal(rng):
    trees = Trees(
        rng.integers(4, size=(300, 7)),
        rng.normal(size=(300, 7)),
        rng.normal(size=(300, 8)),
    )
    points = rng.normal(size=(250, 4))

    def traverse_tree(feature, threshold, leaf, point):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if point[feature[node]] > threshold[node] else 1)
        return leaf[node - len(feature)]

    expected = [
        sum(traverse_tree(*tree, point) for tree in zip(*trees, strict=True))
        for point in points
    ]
    assert leaf_sums(trees, points) == pytest.approx(expected)


def test_isolation_forest_scores_injected_outliers_highest(rng):
    points = np.vstack([rng.normal(size=(400, 5)), 8 * rng.choice([-1, 1], (6, 5))])
    scores = isolation.fit_and_score(
        np.column_stack([points, np.zeros((406, 11))]), seed=1
    )
    assert set(np.argsort(scores)[-6:]) == set(range(400, 406))
    assert 0 < scores.min() and scores.max() < 1


@pytest.mark.parametrize("size", [1, 2, 300])
def test_isolation_forest_gives_identical_points_neutral_scores(size):
    assert isolation.fit_and_score(np.ones((size, 3)), seed=1) == pytest.approx(0.5)


@pytest.mark.parametrize(
    ("size", "period"), [(14, 4), (17, 5), (20, 6), (45, 7), (150, 7)]
)
def test_stl_matches_brute_force(size, period):
    values = make_seasonal_temperatures(size, seed=size)
    values[size // 2] += 25
    for actual, expected in zip(
        stl.decompose(values, period),
        brute_force.robust_stl(values, period),
        strict=True,
    ):
        assert np.abs(actual - expected).mean() < 0.02


def test_stl_leaves_an_outlier_in_the_remainder(rng):
    time = np.arange(140)
    true_trend = 0.1 * time
    true_seasonal = np.sin(2 * np.pi * time / 7)
    values = true_trend + true_seasonal + rng.normal(0, 0.3, 140)
    spiked = values + 15 * (time == 70)
    trend, seasonal = stl.decompose(spiked, period=7)
    assert (spiked - trend - seasonal)[70] == pytest.approx(15, abs=0.6)
    assert np.abs(trend - true_trend).max() < 0.3


def test_dickey_fuller_p_values_at_critical_values():
    p_values = [
        unit_root.p_value(statistic) for statistic in (-20, -3.43, -2.86, -2.57, 3)
    ]
    assert p_values == pytest.approx([0, 0.01, 0.05, 0.1, 1], abs=1e-3)


def test_arima_recovers_simulated_coefficients(rng):
    ar, ma, seasonal_ar, seasonal_ma = true_coefficients = (0.5, 0.3, -0.3, -0.6)
    e = rng.normal(size=4000)
    w = np.zeros(4000)
    y = np.zeros(4000)
    for t in range(8, 4000):
        w[t] = ar * w[t - 1] + seasonal_ar * w[t - 7] - ar * seasonal_ar * w[t - 8]
        w[t] += (
            e[t] + ma * e[t - 1] + seasonal_ma * e[t - 7] + ma * seasonal_ma * e[t - 8]
        )
        y[t] = w[t] + y[t - 1] + y[t - 7] - y[t - 8]
    parameters, _ = arima.fit(np.arange(4000), y)
    assert parameters["coefficients"] == pytest.approx(true_coefficients, abs=0.06)
    assert parameters["sigma2"] == pytest.approx(1, abs=0.06)


def test_arima_forecasts_extend_series_with_zero_residuals():
    values = make_seasonal_temperatures(200, seed=1)
    parameters, fitted = arima.fit(np.arange(200), values, backcast=False)
    forecasts, half_widths = arima.predict(parameters, np.arange(40))
    residuals = brute_force.arima_errors(
        np.append(values, forecasts), *parameters["coefficients"]
    )
    assert residuals[-40:] == pytest.approx(0, abs=1e-9)
    assert residuals[:-40] == pytest.approx((values - fitted)[8:])
    ar, ma = parameters["coefficients"][:2]
    assert half_widths[:2] == pytest.approx(
        1.959964 * np.sqrt(parameters["sigma2"] * [1, 1 + (1 + ar + ma) ** 2])
    )


def test_arima_forecast_with_backcasting_matches_exact_conditional_mean():
    values = make_seasonal_temperatures(120, seed=2)
    parameters, _ = arima.fit(np.arange(120), values)
    ar, ma, seasonal_ar, seasonal_ma = parameters["coefficients"]
    extended = np.append(values, arima.predict(parameters, np.arange(12))[0])
    # Removing the autoregressive terms leaves a moving-average process with known covariance.
    observed, future = np.split(
        brute_force.arima_errors(extended, ar, 0, seasonal_ar, 0), [112]
    )
    ma_weights = {0: 1, 1: ma, 7: seasonal_ma, 8: ma * seasonal_ma}
    ma_matrix = sum(
        weight * np.eye(124, 132, 8 - lag) for lag, weight in ma_weights.items()
    )
    covariance = ma_matrix @ ma_matrix.T
    precision_weighted = np.linalg.solve(covariance[:112, :112], observed)
    assert future == pytest.approx(
        covariance[112:, :112] @ precision_weighted, abs=1e-8
    )
    assert parameters["sigma2"] == pytest.approx(observed @ precision_weighted / 112)


def test_stump_picks_best_split_subject_to_min_leaf_rows():
    features = np.column_stack([np.zeros(32), np.arange(32.0)])
    targets = np.where(features[:, 1] >= 30, 10.0, 0.0)
    settings = BoostingSettings(
        trees=1, depth=1, learning_rate=1, row_share=1, feature_share=1, min_leaf_rows=4
    )
    parameters, fitted = boosting.fit(features, targets, settings)
    assert fitted == pytest.approx([0] * 28 + [5] * 4)
    assert parameters["gain"] == pytest.approx([0, 32 * targets.var() - 100])


def test_boosted_trees_learn_an_interaction(rng):
    features = rng.uniform(-1, 1, (1500, 5))
    targets = 4 * features[:, 0] * features[:, 1]
    parameters, fitted = boosting.fit(
        features[:1200], targets[:1200], BoostingSettings()
    )
    predicted, _ = boosting.predict(parameters, features)
    assert predicted[:1200] == pytest.approx(fitted)
    assert brute_force.rmse(targets[1200:], predicted[1200:]) < 0.25 * targets.std()
    assert set(np.argsort(parameters["gain"])[-2:]) == {0, 1}


@pytest.mark.parametrize("size", [2, 90, isolation.SAMPLE_SIZE])
def test_isolation_forest_scores_short_series_during_fit(rng, monkeypatch, size):
    points = np.column_stack(
        [rng.normal(size=(size, 2)), rng.integers(2, size=(size, 3)), np.zeros(size)]
    )
    forest_rng = np.random.default_rng(1)
    samples = np.stack(
        [
            points[forest_rng.choice(size, size, replace=False)]
            for _ in range(isolation.N_TREES)
        ]
    )
    expected = isolation.scores(
        isolation.build_forest(samples, forest_rng), points, size
    )
    monkeypatch.delattr(isolation, "leaf_sums")
    assert all(
        np.array_equal(isolation.fit_and_score(points, seed=1), expected)
        for _ in range(2)
    )
