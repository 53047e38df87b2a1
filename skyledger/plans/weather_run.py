"""End-to-end pipeline: audit, cleaning, analysis, modeling and diagnostics, written to one output folder.

Raw observations are cleaned once. Downstream jobs read the persisted clean table or the daily series, and
independent jobs run concurrently.
"""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import COUNTRY_COL, DATE_COL
from skyledger.functions.sql import aggregate
from skyledger.operators.audit import check_required_columns
from skyledger.operators.ensembles import compute_model_weights
from skyledger.operators.evaluation import get_latest_forecasts
from skyledger.panel import WORLD
from skyledger.plans import (
    anomalies,
    audit,
    cleaning,
    diagnostics,
    exploration,
    global_forecasts,
    regional,
)
from skyledger.plans.evaluation import run_ensembles
from skyledger.plans.explanations import run_importance
from skyledger.plans.features import build_global_features
from skyledger.plans.ingest import ingest_observation_files
from skyledger.runtime import run_in_parallel, releasing_stages
from skyledger.sources.literals import create_local_dataframe
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import (
    conform_to_schema,
    normalize_column_names,
    read_table,
)

log = logging.getLogger(__name__)

JobResults = dict[str, DataFrame]


@dataclass(frozen=True)
class SkipOptions:
    """Pipeline steps to skip. Skipping the models also skips every job that depends on them."""

    skip_models: bool = False
    skip_importance: bool = False
    skip_backtest: bool = False


@contextmanager
def _timed(job_name: str) -> Iterator[None]:
    start_time = time.monotonic()
    yield
    log.info("Job %s took %.1f s", job_name, time.monotonic() - start_time)


def _run_jobs_in_parallel(
    output: OutputFolder, **jobs: Callable[[], DataFrame]
) -> JobResults:
    """Run independent jobs concurrently and write each result to a table named after its job."""

    def run_job(name: str) -> DataFrame:
        with _timed(name):
            return output.write_table(name, jobs[name]())

    return dict(
        zip(
            jobs,
            run_in_parallel(output.spark, *(partial(run_job, name) for name in jobs)),
            strict=True,
        )
    )


def _run_global_analyses(
    clean: DataFrame, world: DataFrame, output: OutputFolder
) -> JobResults:
    """Run the analysis jobs on the global time series."""
    return _run_jobs_in_parallel(
        output,
        global_feature_table=lambda: build_global_features(world),
        global_exploration=lambda: exploration.run_exploration(clean, world, output),
        global_anomaly_detection=lambda: anomalies.run_anomaly_detection(world, output),
        yearly_temperature_trend=lambda: exploration.run_yearly_trend(world, output),
        air_quality_weather_correlation=lambda: exploration.run_environment(
            world, output
        ),
        series_diagnostics=lambda: diagnostics.run_series_checks(world, output),
    )


def _run_regional_analyses(clean: DataFrame, output: OutputFolder) -> JobResults:
    """Run the per-location and per-country analyses, then write the chart reports derived from them."""
    results = _run_jobs_in_parallel(
        output,
        location_climate_means=lambda: regional.compute_location_means(clean),
        regional_temperature_stats=lambda: regional.run_regional_stats(clean, output),
        country_warming_rates=lambda: regional.run_warming_rates(clean, output),
    )
    regional.run_regional_charts(
        clean,
        results["location_climate_means"],
        results["country_warming_rates"],
        output,
    )
    return results


def _run_forecast_jobs(
    world: DataFrame, output: OutputFolder, skip_options: SkipOptions
) -> JobResults:
    """Run the model suite, then the jobs that use its fitted models and forecasts."""
    with _timed("forecast_model_suite"):
        suite = global_forecasts.run_model_suite(world, output)
        metrics = output.write_table("forecast_model_suite", suite.metrics)
    forecasts = suite.forecasts.dropna()
    jobs = {"ensemble_comparison": lambda: run_ensembles(forecasts, WORLD, output)}
    if not skip_options.skip_importance:
        jobs["feature_importance_report"] = lambda: run_importance(
            world, output, suite.fits
        )
    charts = {
        "recent_forecasts": (
            get_latest_forecasts(forecasts, WORLD),
            ["model_name", DATE_COL],
        ),
        "ensemble_weights": (compute_model_weights(forecasts, WORLD), ["rmse"]),
    }
    results, *_ = run_in_parallel(
        output.spark,
        lambda: _run_jobs_in_parallel(output, **jobs),
        lambda: diagnostics.run_residual_checks(suite.fits, output),
        lambda: output.write_reports(charts),
    )
    return {"forecast_model_suite": metrics, **results}


def _run_validation_jobs(
    world: DataFrame, output: OutputFolder, skip_options: SkipOptions
) -> JobResults:
    """Run the jobs that fit their own models to estimate forecast uncertainty."""
    jobs = {
        "prediction_interval_report": lambda: global_forecasts.run_intervals(
            world, output
        )
    }
    if not skip_options.skip_backtest:
        jobs["walk_forward_backtest"] = lambda: global_forecasts.run_backtest(
            world, output
        )
    return _run_jobs_in_parallel(output, **jobs)


def run_weather_jobs(
    raw: DataFrame,
    data_dir: str,
    output: OutputFolder,
    skip_options: SkipOptions = SkipOptions(),
) -> JobResults:
    """Run all jobs on ``raw`` using the aliases and bounds in ``data_dir``, and return the persisted results.

    The last result is the ``run_summary`` report, which holds the row count of every other result. A summary and a
    profile of the raw observations and the cleaning ledger are always written, regardless of ``skip_options``.
    """
    aliases = read_table(output.spark, data_dir, "country_aliases")
    results = _run_jobs_in_parallel(
        output, data_audit=lambda: audit.run_audit(raw, aliases, output)
    )
    clean = results["clean_observations"] = cleaning.publish_with_ledger(
        raw, data_dir, output
    )[0]
    daily = results["daily_global_means"] = cleaning.publish_daily(clean, output)

    with releasing_stages(output.spark):
        world = cleaning.to_world_series(daily)
        branches = [
            partial(_run_global_analyses, clean, world, output),
            partial(_run_regional_analyses, clean, output),
        ]
        if not skip_options.skip_models:
            branches += [
                partial(_run_forecast_jobs, world, output, skip_options),
                partial(_run_validation_jobs, world, output, skip_options),
            ]
        for branch_results in run_in_parallel(output.spark, *branches):
            results |= branch_results

    row_counts = zip(
        results,
        run_in_parallel(output.spark, *(result.count for result in results.values())),
        strict=True,
    )
    summary = create_local_dataframe(
        output.spark, row_counts, "job_name string, n_rows bigint"
    )
    return results | {
        "run_summary": output.write_report(
            "run_summary", summary, order_by=["job_name"]
        )
    }


def loaded_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw observations in ``data_dir``, normalizing column names and types that other tools may have written.

    Missing required columns are logged as a warning and filled with nulls.
    """
    observations = normalize_column_names(
        spark.read.parquet(f"{data_dir}/observations.parquet")
    )
    check_required_columns(observations.columns)
    return conform_to_schema(observations, "observations")


def full_weather_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all seventeen jobs on the loaded observations and return each job's output row count."""
    raw = loaded_observations(spark, data_dir)
    return run_weather_jobs(raw, data_dir, OutputFolder(spark, output_dir))[
        "run_summary"
    ]


def analysis_only_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV exports, run all jobs that don't train a model, and return a yearly summary of the clean rows."""
    output = OutputFolder(spark, output_dir)
    raw = ingest_observation_files(spark, data_dir, output.path).drop("file_id")
    results = run_weather_jobs(raw, data_dir, output, SkipOptions(skip_models=True))
    country_days = aggregate(
        results["clean_observations"], [COUNTRY_COL, DATE_COL], {"n_rows": "count(*)"}
    )
    count_exprs = {
        "n_rows": "sum(n_rows)",
        "n_days": f"count(DISTINCT {DATE_COL})",
        "n_countries": f"count(DISTINCT {COUNTRY_COL})",
    }
    return aggregate(country_days, [f"year({DATE_COL}) AS year"], count_exprs).join(
        results["yearly_temperature_trend"], "year"
    )
