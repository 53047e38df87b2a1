import numpy as np
import pytest

from skyledger.llm import calibration


def test_isotonic_regression_pools_violators_and_ties():
    scores = np.array([1.0, 2, 3, 4, 4, 5])
    labels = np.array([0.0, 1, 0, 1, 0, 1])
    curve = calibration.fit_isotonic(scores, labels)
    assert list(np.interp([0, 1, 2, 3, 4, 5, 9], *curve)) == [0, 0, 0.5, 0.5, 0.5, 1, 1]


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < calibration.sigmoid(0.5 * scores - 1)
    assert calibration.fit_platt(scores, labels) == pytest.approx((0.5, -1), abs=0.05)


def test_selects_tightest_thresholds_meeting_recall_and_precision_targets():
    scores = np.array([0.9, 0.8, 0.7, 0.6, 0.5])
    assert calibration.threshold_for_recall(scores, 0.7) == 0.6
    assert (
        calibration.threshold_for_precision(scores, np.array([1, 1, 0, 1, 0]), 0.75)
        == 0.6
    )
    assert calibration.threshold_for_precision(scores, np.zeros(5), 0.5) == 1


def test_frequency_weights_are_equivalent_to_repeated_samples():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=50)
    counts = rng.integers(1, 9, 50)
    labels = scores + rng.normal(size=50) > 0
    repeated = scores.repeat(counts), labels.repeat(counts)
    assert calibration.fit_platt(scores, labels, counts) == pytest.approx(
        calibration.fit_platt(*repeated)
    )
    assert calibration.threshold_for_recall(
        scores, 0.9, counts
    ) == calibration.threshold_for_recall(repeated[0], 0.9)
