"""Tests for models trained across all stations and their explanations. Most use only 40 trees for speed."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.kernels.boosting import BoostingSettings
from skyledger.operators.features import FORECAST_FEATURES
from skyledger.plans import explanations, station_forecasts
from skyledger.plans.features import sequence_windows
from skyledger.sources.outputs import OutputFolder
from tests import brute_force
from tests.support import (
    day,
    read_input,
    read_report,
    read_output_table,
    make_station_rows,
    table,
    to_pandas,
    write_tables,
)

KEY_COLUMNS = ["station_id", "obs_date"]
SMALL_BOOSTING_SETTINGS = BoostingSettings(trees=40)
SHORT_TERM_FEATURES = {"lag_1", "rolling_mean_7"}


@pytest.fixture(scope="module")
def held_out(data_dir) -> pd.DataFrame:
    """Return the test set, with the mean of the previous 30 temperatures as the baseline forecast."""
    test_frames = []
    for station_id, series in brute_force.non_null_series(
        read_input(data_dir, "station_days")
    ).items():
        station_days = pd.DataFrame(
            {"station_id": station_id, "obs_date": series.index.date, "actual": series}
        )
        first_test_row = 30 + max(len(series) - 30, 0) * 4 // 5
        test_frames.append(
            station_days.assign(baseline=series.shift().rolling(30).mean()).iloc[
                first_test_row:
            ]
        )
    return pd.concat(test_frames, ignore_index=True)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("network"))


@pytest.fixture(scope="module")
def boosted(spark, data_dir, model_dir) -> pd.DataFrame:
    """Return the boosted tree forecasts and save the model under ``model_dir``."""
    return to_pandas(
        station_forecasts.boosted_tree_forecast(
            spark, data_dir, model_dir, SMALL_BOOSTING_SETTINGS
        ),
        *KEY_COLUMNS
    )


def assert_beats_baseline(forecasts: pd.DataFrame, held_out: pd.DataFrame) -> None:
    assert forecasts[[*KEY_COLUMNS, "actual"]].equals(
        held_out[[*KEY_COLUMNS, "actual"]]
    )
    baseline_rmse = brute_force.rmse(held_out.actual, held_out.baseline)
    assert brute_force.rmse(forecasts.actual, forecasts.predicted) < baseline_rmse


def test_boosted_forecasts_beat_baseline_and_are_deterministic(
    spark, data_dir, boosted, held_out
):
    assert_beats_baseline(boosted, held_out)
    assert to_pandas(
        station_forecasts.boosted_tree_forecast(
            spark, data_dir, settings=SMALL_BOOSTING_SETTINGS
        ),
        *KEY_COLUMNS
    ).equals(boosted)


def test_per_station_boosted_forecasts_beat_baseline_on_same_test_set(
    spark, data_dir, held_out
):
    assert_beats_baseline(
        to_pandas(
            station_forecasts.station_boosted_forecast(spark, data_dir), *KEY_COLUMNS
        ),
        held_out,
    )


def test_saved_model_has_expected_features_and_default_hyperparameters(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data", station_days=make_station_rows(1, [4.0] * 40)
    )
    station_forecasts.boosted_tree_forecast(spark, input_dir, tmp_path)
    assembler, gbt_model = (
        OutputFolder(spark, tmp_path).load_model(station_forecasts.BOOSTED_MODEL).stages
    )
    assert (
        tuple(assembler.getInputCols()) == FORECAST_FEATURES
        and gbt_model.numFeatures == 20
    )
    assert gbt_model.getNumTrees == 300 and gbt_model.treeWeights[1:] == [0.05] * 299
    param_names = [
        "lossType",
        "maxDepth",
        "subsamplingRate",
        "featureSubsetStrategy",
        "minInstancesPerNode",
        "seed",
    ]
    assert [gbt_model.getOrDefault(name) for name in param_names] == [
        "squared",
        6,
        0.8,
        "0.8",
        3,
        42,
    ]


def test_gain_importance(spark, data_dir, boosted, model_dir, tmp_path):
    ranked_df = explanations.network_gain_importance(
        spark, data_dir, tmp_path, model_dir=model_dir
    )
    result = to_pandas(ranked_df, "importance_rank")
    assert (
        sorted(result.feature_name) == sorted(FORECAST_FEATURES)
        and result.feature_name[0] == "lag_1"
    )
    assert [result.gain_share.sum(), result.importance.sum()] == pytest.approx([1, 1])
    report = read_report(tmp_path, "network_gain_importance")
    assert [row["feature_name"] for row in report] == list(result.feature_name)


def test_boosted_interval_has_about_80_percent_coverage(spark, data_dir, held_out):
    intervals = to_pandas(
        station_forecasts.boosted_quantile_band(
            spark, data_dir, SMALL_BOOSTING_SETTINGS
        ),
        *KEY_COLUMNS
    )
    assert_beats_baseline(intervals, held_out)
    assert 0.05 <= (intervals.actual < intervals.band_low).mean() <= 0.2
    assert 0.05 <= (intervals.actual > intervals.band_high).mean() <= 0.2


def test_reloaded_model_reproduces_next_day_predictions(spark, awkward_dir, tmp_path):
    scored = to_pandas(
        station_forecasts.saved_model_scoring(
            spark, awkward_dir, tmp_path, SMALL_BOOSTING_SETTINGS
        ),
        "station_id",
    )
    assert list(scored.station_id) == [4, 6, 7, 8]
    assert list(scored.target_date) == [day(70), day(32), day(33), day(420)]
    assert scored.predicted.notna().all() and scored.predicted.equals(
        scored.predicted_before_saving
    )
    rescored = to_pandas(
        station_forecasts.predict_tomorrow(spark, awkward_dir, tmp_path), "station_id"
    )
    assert rescored.equals(scored[rescored.columns])

    short_series_dir = write_tables(
        tmp_path / "data", station_days=make_station_rows(1, [1.0, 2.0] * 15)
    )
    assert station_forecasts.saved_model_scoring(
        spark, short_series_dir, tmp_path
    ).collect() == [(1, day(30), None, None)]
    assert station_forecasts.predict_tomorrow(
        spark, short_series_dir, tmp_path
    ).collect() == [(1, day(30), None)]


def test_sequence_forecasts(spark, data_dir, held_out, tmp_path):
    assert_beats_baseline(
        to_pandas(
            station_forecasts.sequence_forecast(spark, data_dir, tmp_path), *KEY_COLUMNS
        ),
        held_out,
    )
    assert (
        OutputFolder(spark, tmp_path)
        .load_model("network_sequence")
        .stages[0]
        .numFeatures
        == 150
    )
    station_forecasts.sequence_forecast(
        spark, write_tables(tmp_path / "empty"), tmp_path
    )
    assert OutputFolder(spark, tmp_path).load_model("network_sequence") is None


def test_saved_ranges_invert_min_max_target_scaling(spark, awkward_dir, tmp_path):
    windows = to_pandas(sequence_windows(spark, awkward_dir, tmp_path))
    ranges = to_pandas(OutputFolder(spark, tmp_path).load_parameters("sequence_ranges"))
    joined = windows.merge(ranges).merge(read_input(awkward_dir, "station_days"))
    min_temp = joined.temperature_celsius_min
    max_temp = joined.temperature_celsius_max
    unscaled = min_temp + joined.target * (max_temp - min_temp)
    assert len(joined) == len(windows) and unscaled.to_numpy() == pytest.approx(
        joined.temperature_celsius
    )


def test_model_selection_metrics_match_written_forecasts(
    spark, data_dir, boosted, model_dir, tmp_path
):
    metrics = to_pandas(
        station_forecasts.station_model_selection(
            spark, data_dir, tmp_path, model_dir=model_dir
        )
    )
    written = read_output_table(tmp_path, "station_forecasts").to_pandas()
    assert (
        set(metrics.groupby("station_id").size()) == {6}
        and metrics.groupby("station_id").is_best.any().all()
    )
    for row in metrics[metrics.model_type == "Individual"].itertuples():
        forecasts = written[
            (written.station_id == row.station_id)
            & (written.model_name == row.model_name)
        ]
        assert row.n_days == len(forecasts)
        assert [row.mae, row.rmse, row.mape] == pytest.approx(
            brute_force.error_metrics(forecasts.actual, forecasts.predicted)
        )


def test_permutation_importance(spark, data_dir, boosted, model_dir):
    result = to_pandas(
        explanations.permutation_importance(spark, data_dir, model_dir=model_dir),
        "importance_rank",
    )
    baseline_r2 = 1 - np.square(
        boosted.actual - boosted.predicted
    ).mean() / boosted.actual.var(ddof=0)
    assert list(result.baseline_r2.unique()) == pytest.approx([baseline_r2])
    assert (
        sorted(result.feature_name) == sorted(FORECAST_FEATURES)
        and set(result.feature_name[:2]) == SHORT_TERM_FEATURES
    )
    assert (
        list(result.importance_rank) == list(range(1, 21))
        and result.importance.is_monotonic_decreasing
    )


def test_shapley_attributions(spark, data_dir, boosted, model_dir, tmp_path):
    attributions = to_pandas(
        explanations.shapley_attributions(
            spark, data_dir, tmp_path, model_dir=model_dir
        )
    )
    by_station_day = attributions.groupby(KEY_COLUMNS)
    (base_value,) = attributions.base_value.unique()
    network_model = station_forecasts.train_or_load_network_model(
        spark, data_dir, SMALL_BOOSTING_SETTINGS, model_dir
    )
    assert base_value == pytest.approx(
        to_pandas(network_model.predict(network_model.training)).predicted.mean()
    )
    assert set(by_station_day.size()) == {20} and list(
        by_station_day.predicted.max()
    ) == list(boosted.predicted)
    assert list(by_station_day.contribution.sum()) == pytest.approx(
        list(boosted.predicted - base_value), abs=1e-9
    )
    assert {
        row["feature_name"] for row in read_report(tmp_path, "shapley_ranking")[:2]
    } == SHORT_TERM_FEATURES
    assert len(read_output_table(tmp_path, "top_feature_dependence")) == len(boosted)


def test_shapley_interactions(spark, data_dir, boosted, model_dir, tmp_path):
    result = to_pandas(
        explanations.shapley_interactions(
            spark, data_dir, tmp_path, model_dir=model_dir
        ),
        "pair_rank",
    )
    joint, main = (result[result.effect == effect] for effect in ("joint", "main"))
    assert (
        list(joint.pair_rank) == list(range(1, 191))
        and joint.strength.is_monotonic_decreasing
    )
    assert (
        sorted(main.feature_a) == sorted(FORECAST_FEATURES)
        and set(main.feature_a[:2]) == SHORT_TERM_FEATURES
    )
    assert (
        result.share.sum() == pytest.approx(1)
        and len(read_report(tmp_path, "shapley_interactions")) == 210
    )
    dependence = read_output_table(tmp_path, "top_pair_dependence").to_pandas()
    top_pair = joint.iloc[0]
    assert (set(dependence.feature_a), set(dependence.feature_b)) == (
        {top_pair.feature_a},
        {top_pair.feature_b},
    )
    assert len(dependence) == len(
        boosted
    ) and dependence.interaction.abs().mean() == pytest.approx(top_pair.strength)


def test_partial_dependence_matches_rescored_predictions(
    spark, data_dir, boosted, model_dir, tmp_path
):
    curves = to_pandas(
        explanations.network_dependence_curves(
            spark, data_dir, tmp_path, model_dir=model_dir
        ),
        "step",
    )
    assert curves.groupby("feature_name").n_rows.sum().to_dict() == dict.fromkeys(
        FORECAST_FEATURES, len(boosted)
    )
    lag_1_curve = curves.query("feature_name == 'lag_1'")
    network_model = station_forecasts.train_or_load_network_model(
        spark, data_dir, SMALL_BOOSTING_SETTINGS, model_dir
    )
    grid_df = network_model.tests.withColumn(
        "lag_1", F.explode(F.lit(list(lag_1_curve.high.fillna(99.0))))
    )
    rescored = to_pandas(
        network_model.predict(grid_df)
        .groupBy("lag_1")
        .agg(F.avg("predicted").alias("output")),
        "lag_1",
    )
    np.testing.assert_allclose(
        lag_1_curve.partial_dependence, rescored.output, atol=1e-9
    )
    assert lag_1_curve.local_effect.iloc[0] < 0 < lag_1_curve.local_effect.iloc[-1]
    assert len(read_report(tmp_path, "network_dependence_curves")) == len(curves)


def test_sampled_permutation_importance_approximates_exact(
    spark, data_dir, boosted, model_dir
):
    jobs = (
        explanations.exact_permutation_importance,
        explanations.permutation_importance,
    )
    exact, sampled = (
        to_pandas(job(spark, data_dir, model_dir=model_dir), "feature_name")
        for job in jobs
    )
    assert list(exact.baseline_mse) == pytest.approx(
        [brute_force.rmse(boosted.actual, boosted.predicted) ** 2] * 20
    )
    np.testing.assert_allclose(
        exact.added_mse / boosted.actual.var(ddof=0),
        sampled.importance,
        rtol=0.05,
        atol=1e-3,
    )


def test_sensitivity_ranges_contain_next_day_forecast(
    spark, data_dir, boosted, model_dir
):
    ranges = to_pandas(
        explanations.forecast_sensitivity(spark, data_dir, model_dir=model_dir),
        "station_id",
    )
    forecasts = to_pandas(
        station_forecasts.predict_tomorrow(spark, data_dir, model_dir), "station_id"
    )
    assert list(ranges.predicted) == pytest.approx(list(forecasts.predicted.repeat(10)))
    assert (
        ranges.predicted.between(ranges.lowest, ranges.highest).all()
        and (ranges.highest > ranges.lowest).any()
    )


def test_explains_next_day_forecasts_using_only_saved_model(
    spark, awkward_dir, boosted, model_dir
):
    attributions = to_pandas(
        explanations.explain_saved_forecasts(spark, awkward_dir, model_dir=model_dir)
    )
    forecasts = to_pandas(
        station_forecasts.predict_tomorrow(spark, awkward_dir, model_dir), "station_id"
    )
    by_station = attributions.groupby("station_id")
    (base_value,) = attributions.base_value.unique()
    assert (
        by_station[["target_date", "predicted"]].max().reset_index().equals(forecasts)
    )
    assert list(by_station.contribution.sum()) == pytest.approx(
        list(forecasts.predicted - base_value), abs=1e-9
    )
    assert all(
        sorted(ranks) == list(range(1, 21)) for _, ranks in by_station.contribution_rank
    )
    assert set(
        attributions.query("station_id == 4 and feature_name == 'lag_1'").feature_value
    ) == {0.1}


def test_jobs_return_empty_results_without_training_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, station_days=make_station_rows(1, [1.0, 2.0] * 15)
    )
    for job in (
        station_forecasts.boosted_tree_forecast,
        station_forecasts.boosted_quantile_band,
        station_forecasts.sequence_forecast,
        station_forecasts.station_model_selection,
        explanations.network_gain_importance,
        explanations.permutation_importance,
        explanations.shapley_attributions,
        explanations.shapley_interactions,
        explanations.explain_saved_forecasts,
        explanations.network_dependence_curves,
        explanations.exact_permutation_importance,
        explanations.forecast_sensitivity,
    ):
        assert job(spark, input_dir).isEmpty(), job.__name__
