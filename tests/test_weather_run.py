"""End-to-end CLI tests for the weather pipeline and its global forecasting jobs."""

import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.plans import cleaning_sql, exploration_sql, regional_sql
from skyledger.plans.cleaning import load_world_series
from skyledger.plans.explanations import feature_importance_report, run_importance
from skyledger.plans.global_forecasts import (
    forecast_model_suite,
    prediction_interval_report,
    walk_forward_backtest,
)
from skyledger.plans.saved_forecasts import GLOBAL_MODELS, forecast_from_saved_models
from skyledger.plans.weather_run import analysis_only_run, full_weather_run
from skyledger.sources.outputs import OutputFolder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    read_input,
    read_report,
    read_output_table,
    run_sql,
    list_staged_tables,
    write_tables,
)


@pytest.fixture(scope="module")
def run_dir(spark, small_dir, tmp_path_factory):
    """Run the pipeline over partial output from an interrupted run and return the output directory."""
    output_dir = tmp_path_factory.mktemp("run")
    for stale_dir in (
        "tables/clean_observations/obs_year=1999",
        "reports/model_metrics",
    ):
        (output_dir / stale_dir).mkdir(parents=True)
        (output_dir / stale_dir / "part-0.csv").write_text("model_name\nhalf written")
    staged_before = list_staged_tables(spark)
    main(["--data-dir", small_dir, "--output-dir", str(output_dir)])
    assert list_staged_tables(spark) == staged_before
    return output_dir


@pytest.fixture(scope="module")
def daily(small_dir) -> pd.DataFrame:
    return (
        run_sql(cleaning_sql.DAILY_GLOBAL_MEANS, small_dir)
        .sort_by("obs_date")
        .to_pandas()
    )


def test_summary_row_counts_match_output_tables(run_dir):
    summary = {
        row["job_name"]: int(row["n_rows"])
        for row in read_report(run_dir, "run_summary")
    }
    assert len(summary) == 17
    assert summary == {name: len(read_output_table(run_dir, name)) for name in summary}
    assert (summary["ensemble_comparison"], summary["feature_importance_report"]) == (
        8,
        60,
    )


def test_saved_global_models_reproduce_fitted_model_forecasts(spark, run_dir):
    loaded = forecast_from_saved_models(
        spark, run_dir, horizon=5, band_percents=[50], models=GLOBAL_MODELS
    ).collect()
    expected = {
        (row["model_name"], row["obs_date"]): row
        for row in read_report(run_dir, "test_forecasts")
    }
    assert len(loaded) == 2 * 5
    for row in loaded:
        assert row.predicted == pytest.approx(
            float(expected[row.model_name, str(row.target_date)]["predicted"])
        )


def test_chart_reports_are_consistent_with_output_tables(run_dir, small_dir):
    fastest = (
        run_sql(regional_sql.FASTEST_WARMING_COUNTRIES, small_dir)
        .sort_by("warming_rank")["country"]
        .to_pylist()
    )
    assert [
        row["country"] for row in read_report(run_dir, "fastest_warming_countries")
    ] == fastest
    assert {
        row["country"] for row in read_report(run_dir, "warming_trend_lines")
    } == set(fastest[:12])
    assert len(read_report(run_dir, "warming_against_mean")) == len(
        read_output_table(run_dir, "country_warming_rates")
    )
    assert len(read_report(run_dir, "temperature_map")) == len(
        read_output_table(run_dir, "location_climate_means")
    )
    assert len(read_report(run_dir, "recent_forecasts")) == 5 * 90
    assert sum(
        float(row["weight"]) for row in read_report(run_dir, "ensemble_weights")
    ) == pytest.approx(1)


def test_model_suite_metrics_match_written_forecasts(spark, run_dir, daily):
    metrics = (
        read_output_table(run_dir, "forecast_model_suite")
        .to_pandas()
        .set_index("model_name")
    )
    span_days = (daily.obs_date.max() - daily.obs_date.min()).days + 1
    n_after_warm_up = len(daily) - 30
    assert metrics.n_test.to_dict() == {
        **dict.fromkeys(["arima", "additive"], span_days // 5),
        **dict.fromkeys(
            ["boosted", "boosted_large_leaf", "sequence"],
            n_after_warm_up - n_after_warm_up * 4 // 5,
        ),
    }
    for name, rows in pd.DataFrame(read_report(run_dir, "test_forecasts")).groupby(
        "model_name"
    ):
        expected = brute_force.error_metrics(rows.actual, rows.predicted)
        assert list(metrics.loc[name, ["mae", "rmse", "mape"]]) == pytest.approx(
            expected
        )
        assert str(metrics.first_test_date[name]) == rows.obs_date.min()
    reported_models = [
        row["model_name"] for row in read_report(run_dir, "model_metrics")
    ]
    assert reported_models == list(metrics.sort_values("rmse").index)
    output = OutputFolder(spark, run_dir)
    assert (
        output.load_parameters("global_forecasters")
        .where("parameters IS NOT NULL")
        .count()
        == 4
    )
    assert output.load_model("global_sequence").stages


def test_backtest_folds_are_contiguous(run_dir, daily):
    folds = (
        read_output_table(run_dir, "walk_forward_backtest").sort_by("fold").to_pandas()
    )
    assert len(folds) == 15 and (folds.mae <= folds.rmse).all()
    for name, rows in folds.groupby("model_name"):
        days = list(daily.obs_date[30 if name == "boosted" else 0 :])
        start = len(days) * 55 // 100
        assert list(rows.n_train) == list(
            start + np.arange(5) * ((len(days) - start) // 5)
        )
        assert list(rows.train_end_date) == [
            days[n_train - 1] for n_train in rows.n_train
        ]


def test_interval_report_matches_written_prediction_intervals(run_dir):
    summary = (
        read_output_table(run_dir, "prediction_interval_report")
        .to_pandas()
        .set_index("model_name")
    )
    assert summary.nominal_coverage.to_dict() == {
        "arima": 0.95,
        "additive": 0.8,
        "boosted": 0.8,
    }
    for name, group in pd.DataFrame(read_report(run_dir, "prediction_bands")).groupby(
        "model_name"
    ):
        rows = group[["actual", "band_low", "band_high"]].astype(float)
        assert summary.n_test_points[name] == len(rows)
        assert summary.mean_interval_width[name] == pytest.approx(
            (rows.band_high - rows.band_low).mean()
        )
        assert (
            rows.actual.between(rows.band_low, rows.band_high).mean()
            >= summary.nominal_coverage[name] - 0.15
        )


@pytest.mark.parametrize(
    "job",
    [
        forecast_model_suite,
        feature_importance_report,
        walk_forward_backtest,
        prediction_interval_report,
    ],
)
def test_standalone_model_job_matches_pipeline_output(spark, small_dir, run_dir, job):
    assert_same_rows(job(spark, small_dir), read_output_table(run_dir, job.__name__))


def test_feature_importance_falls_back_to_large_leaf_model(
    spark, small_dir, run_dir, tmp_path
):
    fits = (
        OutputFolder(spark, run_dir)
        .load_parameters("global_forecasters")
        .where("model_name != 'boosted'")
    )
    global_series = load_world_series(spark, small_dir, "temperature_celsius")
    scores = (
        run_importance(global_series, OutputFolder(spark, tmp_path), fits)
        .toArrow()
        .to_pandas()
    )
    assert len(scores) == 60 and scores[
        scores.method_name == "gain"
    ].score.sum() == pytest.approx(1)
    (top_feature,) = scores.query(
        "method_name == 'shapley' and importance_rank == 1"
    ).feature_name
    assert {
        row["feature_name"] for row in read_report(tmp_path, "top_feature_dependence")
    } == {top_feature}


def test_analysis_only_run_loads_csv_and_skips_model_training(
    spark, data_dir, tmp_path
):
    yearly_overview = analysis_only_run(spark, data_dir, tmp_path / "output")
    rules = {
        name: read_input(data_dir, name).to_dict("records")
        for name in ("country_aliases", "measure_bounds")
    }
    raw_observations = read_output_table(
        tmp_path / "output", "raw_observations"
    ).to_pylist()
    loaded_dir = write_tables(
        tmp_path / "loaded", observations=raw_observations, **rules
    )
    overview_sql = f"""
        WITH {cleaning_sql.CLEAN_CTES}, years AS ({exploration_sql.YEARLY_TEMPERATURE_TREND})
        SELECT year, count(*) AS n_rows, count(DISTINCT obs_date) AS n_days, count(DISTINCT country) AS n_countries,
            mean_temperature_celsius
        FROM clean JOIN years ON year = year(obs_date) GROUP BY ALL"""
    assert_same_rows(yearly_overview, run_sql(overview_sql, loaded_dir))
    assert [path.name for path in (tmp_path / "output" / "models").iterdir()] == [
        "daily_scaler"
    ]
    assert not list((tmp_path / "output" / "reports").glob("residual_*"))
    assert len(read_report(tmp_path / "output", "cleaning_ledger")) == 7


@pytest.mark.parametrize("n_days", [0, 12])
def test_run_with_short_history_and_missing_columns_clears_stale_output(
    spark, run_dir, tmp_path, caplog, n_days
):
    shutil.copytree(run_dir, tmp_path / "output")
    data_dir = write_tables(tmp_path / "data")
    timestamps = pa.array(
        [f"{day(offset)} 12:00" for offset in range(n_days)], pa.string()
    )
    minimal_table = pa.table(
        {"Last:Updated": timestamps, "temperature.celsius": np.arange(n_days) % 5}
    )
    pq.write_table(minimal_table, f"{data_dir}/observations.parquet")

    summary = dict(full_weather_run(spark, data_dir, tmp_path / "output").collect())
    assert len(summary) == 17
    assert summary["clean_observations"] == n_days
    assert (summary["forecast_model_suite"], summary["prediction_interval_report"]) == (
        5,
        3,
    )
    assert {
        summary[job]
        for job in (
            "feature_importance_report",
            "walk_forward_backtest",
            "series_diagnostics",
        )
    } == {0}
    scored_models = [
        row["model_name"]
        for row in read_report(tmp_path / "output", "model_metrics")
        if row["rmse"]
    ]
    assert scored_models == (["additive"] if n_days else [])
    assert "lack the required columns country" in caplog.text
    assert (
        OutputFolder(spark, tmp_path / "output").load_model("global_sequence") is None
    )
    for name in (
        "top_feature_dependence",
        "residual_histogram",
        "residual_quantiles",
        "residual_ljung_box",
    ):
        assert read_report(tmp_path / "output", name) == []
