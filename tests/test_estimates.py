"""Check that approximate quantiles, sampling and smoothing stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from skyledger.columns import MEASURES, WEATHER_MEASURES
from skyledger.operators.sampling import deterministic_sample
from skyledger.plans import exploration
from skyledger.plans.cleaning_sql import CLEAN_OBSERVATIONS
from tests import brute_force
from tests.support import read_input, read_report, run_sql, to_pandas


def test_approx_outlier_fences_are_within_error_bounds(spark, any_dir):
    actual = to_pandas(exploration.approx_outlier_fences(spark, any_dir)).set_index(
        "measure_name"
    )
    raw = read_input(any_dir, "observations")
    assert set(actual.index) == set(MEASURES)
    for name, row in actual.iterrows():
        values = raw[name].dropna()
        assert row.n_values == len(values)
        assert row.isna().sum() == (5 if values.empty else 0)
        for probability, estimate in {
            0.25: row.q1,
            0.5: row.median_value,
            0.75: row.q3,
        }.items():
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1
        margin = 3 * (row.q3 - row.q1)
        assert [row.lower_fence, row.upper_fence] == pytest.approx(
            [row.q1 - margin, row.q3 + margin], nan_ok=True
        )


def test_density_curves_match_exact_kde(spark, any_dir):
    curves = to_pandas(exploration.measure_density_curves(spark, any_dir), "point_no")
    station_days = read_input(any_dir, "station_days")
    assert set(curves.measure_name) == {
        name for name in WEATHER_MEASURES if station_days[name].nunique() > 1
    }
    for name, curve in curves.groupby("measure_name"):
        values = station_days[name].dropna().to_numpy()
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        z = (grid[:, None] - values) / bandwidth
        exact = np.exp(-z * z / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert curve.x.to_numpy() == pytest.approx(grid)
        assert np.abs(curve.density - exact).max() <= 0.005 * exact.max()


def test_sample_correlations_approximate_full_dataset(spark, any_dir, tmp_path):
    actual = to_pandas(
        exploration.air_quality_sample_correlation(spark, any_dir, tmp_path)
    )
    cleaned = run_sql(CLEAN_OBSERVATIONS, any_dir).to_pandas()
    assert list(actual.n_sampled) == [min(2000, len(cleaned))] * 6
    assert len(read_report(tmp_path, "air_quality_sample")) == actual.n_sampled[0]
    expected = [
        cleaned[name].corr(cleaned.temperature_celsius) for name in actual.measure_name
    ]
    assert list(actual.r) == pytest.approx(
        expected, abs=0.1 if len(cleaned) > 2000 else 1e-9
    )


def test_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(50_000)
    sampled_ids = sorted(
        row.id for row in deterministic_sample(df, 1000, ["id"]).collect()
    )
    assert sampled_ids == sorted(
        row.id
        for row in deterministic_sample(df.repartition(13), 1000, ["id"]).collect()
    )
    assert len(set(sampled_ids)) == 1000
    assert np.histogram(sampled_ids, bins=5, range=(0, 50_000))[0] == pytest.approx(
        200, abs=50
    )


def test_sample_has_requested_size_despite_duplicate_rows(spark):
    assert (
        deterministic_sample(
            spark.range(20_000).selectExpr("id % 3 AS id"), 10, ["id"]
        ).count()
        == 10
    )


def test_stl_covers_all_days_of_series_meeting_min_length(spark, any_dir):
    components = to_pandas(
        exploration.robust_stl_decomposition(spark, any_dir), "station_id", "obs_date"
    )
    expected = brute_force.gap_filled_series(
        read_input(any_dir, "station_days"), min_days=14
    )
    assert components.notna().all().all()
    assert components.observed.to_numpy() == pytest.approx(
        pd.concat(expected).to_numpy()
    )
    assert components.remainder.to_numpy() == pytest.approx(
        components.observed - components.trend - components.seasonal
    )
    for station_id, series in expected.items():
        if len(series) < 100:
            trend, seasonal = brute_force.robust_stl(
                series.to_numpy(), min(7, len(series) // 3)
            )
            actual = components[components.station_id == station_id]
            assert (
                np.abs(actual.trend - trend).mean() < 0.05
                and np.abs(actual.seasonal - seasonal).mean() < 0.05
            )
