import numpy as np
import pandas as pd
import pytest

from skyledger.plans import evaluation
from skyledger.sources.outputs import OutputFolder
from tests import brute_force
from tests.support import read_input, read_report, to_pandas


def load_multi_model_series(data_dir: str) -> dict[int, pd.DataFrame]:
    log = (
        read_input(data_dir, "forecast_log")
        .query("phase == 'test'")
        .dropna(subset=["actual", "predicted"])
    )
    return {
        key: rows
        for key, rows in log.groupby("series_id")
        if rows.model_name.nunique() > 1
    }


def align_on_common_dates(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    predictions = rows.pivot(
        index="target_date", columns="model_name", values="predicted"
    ).dropna()
    return (
        predictions,
        rows.groupby("target_date").actual.mean()[predictions.index].to_numpy(),
    )


def test_stacking_matches_ridge_reference_and_saved_parameters(
    spark, any_dir, tmp_path
):
    result = to_pandas(
        evaluation.ensemble_stacking(spark, any_dir, tmp_path), "target_date"
    )
    saved = to_pandas(
        OutputFolder(spark, tmp_path).load_parameters("stacking")
    ).set_index("series_id")
    aligned = {
        key: align_on_common_dates(rows)
        for key, rows in load_multi_model_series(any_dir).items()
    }
    assert (
        set(result.series_id)
        == set(saved.index)
        == {key for key, (_, actual) in aligned.items() if len(actual)}
    )
    for series_id, rows in result.groupby("series_id"):
        (predictions, actual), params = aligned[series_id], saved.loc[series_id]
        assert list(rows.target_date) == list(predictions.index)
        assert list(rows.in_fit) == list(
            np.arange(len(actual)) < max(1, len(actual) // 2)
        )
        assert list(rows.stacked) == pytest.approx(
            brute_force.ridge_blend(predictions.to_numpy(), actual), abs=1e-9
        )
        recomputed = (
            params.intercept + predictions[params.model_names] @ params.coefficients
        )
        assert list(rows.stacked) == pytest.approx(list(recomputed))


def test_comparison_metrics_match_reference(spark, any_dir, tmp_path):
    result = to_pandas(evaluation.ensemble_comparison(spark, any_dir, tmp_path))
    series = load_multi_model_series(any_dir)
    assert set(result.series_id) == set(series)
    for series_id, rows in series.items():
        eval_pairs = {
            ("Individual", name): (group.actual, group.predicted)
            for name, group in rows.groupby("model_name")
        }
        weights = [1 / (brute_force.rmse(*pair) or 1) for pair in eval_pairs.values()]
        predictions, actual = align_on_common_dates(rows)
        if len(actual):
            eval_pairs["Ensemble", "Simple Average"] = actual, predictions.mean(axis=1)
            eval_pairs["Ensemble", "Weighted Average"] = actual, np.average(
                predictions, axis=1, weights=weights
            )
            eval_pairs["Ensemble", "Stacking"] = actual, brute_force.ridge_blend(
                predictions.to_numpy(), actual
            )
        metrics = result[result.series_id == series_id].set_index(
            ["model_type", "model_name"]
        )
        assert set(metrics.index) == set(eval_pairs)
        for key, row in metrics.iterrows():
            expected = [
                len(eval_pairs[key][0]),
                *brute_force.error_metrics(*eval_pairs[key]),
            ]
            assert [row.n_days, row.mae, row.rmse, row.mape] == pytest.approx(
                expected, abs=1e-9, nan_ok=True
            )
            assert row.is_best == (row.rmse - metrics.rmse.min() <= 1e-9)

    written = [
        (int(line["series_id"]), float(line["rmse"]))
        for line in read_report(tmp_path, "ensemble_comparison")
    ]
    assert written == sorted(written) and len(written) == len(result)


def test_saved_weights_sum_to_one_per_series(spark, awkward_dir, tmp_path):
    evaluation.ensemble_averages(spark, awkward_dir, tmp_path)
    weights = to_pandas(
        OutputFolder(spark, tmp_path).load_parameters("ensemble_weights")
    )
    assert weights.groupby("series_id").weight.sum().to_dict() == pytest.approx(
        {1: 1, 3: 1, 4: 1}
    )
