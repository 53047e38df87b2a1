import math

import numpy as np
import pytest

from skyledger.operators.evaluation import compare_with_best
from skyledger.panel import FORECASTS
from skyledger.plans.evaluation import best_model_significance
from tests.support import day, read_input, table, to_pandas


def test_diebold_mariano_matches_full_matrix_reference(spark, any_dir):
    log = (
        read_input(any_dir, "forecast_log")
        .query("phase == 'test'")
        .dropna(subset=["actual", "predicted"])
    )
    losses = log.assign(loss=(log.actual - log.predicted) ** 2).groupby("series_id")
    results = (
        to_pandas(best_model_significance(spark, any_dir))
        .set_index(["series_id", "model_name"])
        .to_dict("index")
    )
    for series_id, rows in losses:
        by_model = rows.pivot(index="target_date", columns="model_name", values="loss")
        best = by_model.mean().round(9).idxmin()
        for name in by_model.columns.drop(best):
            diffs = (by_model[name] - by_model[best]).dropna().to_numpy()
            if not len(diffs):
                continue
            indices = np.arange(len(diffs))
            centred = diffs - diffs.mean()
            variance = (
                centred
                @ np.maximum(1 - abs(indices[:, None] - indices) / 8, 0)
                @ centred
                / len(diffs)
            )
            statistic = (
                diffs.mean() / math.sqrt(variance / len(diffs))
                if len(diffs) >= 30 and variance > 1e-9
                else np.nan
            )
            expected = [
                best,
                len(diffs),
                diffs.mean(),
                statistic,
                math.erfc(abs(statistic) / math.sqrt(2)),
            ]
            assert list(results.pop((series_id, name)).values()) == pytest.approx(
                expected, abs=1e-9, nan_ok=True
            )
    assert not results


def test_only_noisier_model_is_significantly_worse_than_best(spark):
    rng = np.random.default_rng(0)
    rows = [
        {
            "series_id": 1,
            "model_name": name,
            "target_date": day(offset),
            "actual": 0.0,
            "predicted": error,
        }
        for name, noise in {"one": 1.0, "twin": 1.0, "noisy": 2.0}.items()
        for offset, error in enumerate(rng.normal(0, noise, 300))
    ]
    comparisons = compare_with_best(
        table(spark, "forecast_log", rows), FORECASTS
    ).collect()
    noisy, equivalent = sorted(comparisons, key=lambda row: row.model_name)
    assert noisy.p_value < 1e-6 and equivalent.p_value > 0.05
