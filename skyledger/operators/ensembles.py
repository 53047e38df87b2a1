"""Per-series forecast ensembles. Model forecasts are aligned by date, never by row position."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.columns import EPSILON
from skyledger.functions.sql import aggregate, array, string, with_columns
from skyledger.functions.stats import error_metrics
from skyledger.operators.evaluation import compute_model_errors
from skyledger.operators.grouped import Columns, as_matrix, apply_per_series
from skyledger.operators.series import with_positions
from skyledger.panel import Panel
from skyledger.runtime import repartition_for_compute

RIDGE_PENALTY = 1.0
# The inverse is undefined for a model with zero RMSE, so its weight defaults to 1.
_INVERSE_RMSE_SQL = "coalesce(try_divide(1D, rmse), 1D)"
_STACKED_PREDICTION_SQL = "aggregate(zip_with(coefficients, members.predicted, (c, p) -> c * p), intercept, (sum, term) -> sum + term)"
_BLENDS = {
    "Simple Average": "simple_average",
    "Weighted Average": "weighted_average",
    "Stacking": _STACKED_PREDICTION_SQL,
}


def compute_model_weights(forecasts_df: DataFrame, panel: Panel) -> DataFrame:
    """Compute inverse-RMSE weights that sum to 1 for each series with at least two models."""
    errors_df = aggregate(
        forecasts_df, [*panel.keys, "model_name"], {"rmse": error_metrics()["rmse"]}
    )
    weight_exprs = {
        "weight": f"{_INVERSE_RMSE_SQL} / sum({_INVERSE_RMSE_SQL}) {panel.whole}",
        "n_models": f"count(*) {panel.whole}",
    }
    return (
        with_columns(errors_df, weight_exprs).filter("n_models >= 2").drop("n_models")
    )


def align_forecasts(forecasts_df: DataFrame, panel: Panel) -> DataFrame:
    """Return the days covered by all of a series' models (at least two), with simple and weighted average predictions.

    ``members`` holds the predictions sorted by model name. ``in_fit`` flags the first half of the days, which is
    used to train the stacking model. All steps share a single shuffle by series.
    """
    return (
        _group_forecasts_by_day(forecasts_df, panel)
        .filter("is_shared")
        .drop("is_shared")
    )


def _group_forecasts_by_day(forecasts_df: DataFrame, panel: Panel) -> DataFrame:
    weighted_df = with_columns(
        repartition_for_compute(forecasts_df, *panel.keys),
        {"model_no": f"dense_rank() {panel.ordered_by('model_name')}"},
        {"n_models": f"max(model_no) {panel.whole}"},
        {
            "rmse": f"sqrt(avg(pow(actual - predicted, 2)) {panel.split_by('model_name').whole})"
        },
        {"weight": _INVERSE_RMSE_SQL},
    )

    def clamp_to_range(mean_expr: str, column: str) -> str:
        return f"greatest(min({column}), least(max({column}), {mean_expr}))"

    agg_exprs = {
        "actual": clamp_to_range("avg(actual)", "actual"),
        "simple_average": clamp_to_range("avg(predicted)", "predicted"),
        "weighted_average": clamp_to_range(
            "sum(weight * predicted) / sum(weight)", "predicted"
        ),
        "members": "sort_array(collect_list((model_name, predicted, actual)))",
    }
    daily_df = aggregate(
        weighted_df.filter("n_models >= 2"), [*panel.row_key, "n_models"], agg_exprs
    )
    daily_df = with_columns(daily_df, {"is_shared": "size(members) = n_models"})
    numbered_df = with_positions(daily_df, panel.split_by("is_shared"))
    in_fit_expr = "is_shared AND position <= greatest(1, length DIV 2)"
    return with_columns(numbered_df, {"in_fit": in_fit_expr}).drop("position", "length")


def _fit_ridge(
    predictions: np.ndarray, actual: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    centred = predictions - predictions.mean(axis=0)
    gram = centred.T @ centred + penalty * np.eye(centred.shape[1])
    coefficients = np.linalg.solve(gram, centred.T @ (actual - actual.mean()))
    return actual.mean() - predictions.mean(axis=0) @ coefficients, coefficients


def fit_stacking(
    aligned_df: DataFrame, panel: Panel, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit a ridge regression per series of ``align_forecasts``: an unpenalized intercept and a coefficient per model."""

    def fit_series(series: Columns) -> dict[str, list]:
        intercept, coefficients = _fit_ridge(
            np.stack(series["predictions"]), series["actual"], penalty
        )
        return {
            "intercept": [intercept],
            "model_names": [series["model_names"][0]],
            "coefficients": [coefficients],
        }

    train_df = aligned_df.filter("in_fit").selectExpr(
        *panel.row_key,
        "actual",
        "members.predicted AS predictions",
        "members.model_name AS model_names",
    )
    output_schema = (
        "intercept double, model_names array<string>, coefficients array<double>"
    )
    return apply_per_series(
        train_df,
        panel,
        ["actual", "predictions", "model_names"],
        fit_series,
        output_schema,
    )


def add_stacked_prediction(
    aligned_df: DataFrame, stacking_models_df: DataFrame, panel: Panel
) -> DataFrame:
    """Add ``stacked``, the prediction of each series' ``fit_stacking`` model, to the output of ``align_forecasts``."""
    return aligned_df.join(stacking_models_df, list(panel.keys)).selectExpr(
        *aligned_df.columns, f"{_STACKED_PREDICTION_SQL} AS stacked"
    )


def compare_ensembles(
    forecasts_df: DataFrame, panel: Panel, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Compute error metrics for each series' models and their three ensembles; ``is_best`` flags the lowest RMSE.

    Each series is collected into one row for the ridge fit and then exploded, so forecasts are read and shuffled once.
    """

    @F.arrow_udf("intercept double, coefficients array<double>")
    def fit_ridge_udf(samples: pa.Array) -> pa.Array:
        matrices = (
            as_matrix(sample.values) if len(sample) else np.zeros((1, 1))
            for sample in samples
        )
        ridge_fits = [
            _fit_ridge(matrix[:, 1:], matrix[:, 0], penalty) for matrix in matrices
        ]
        return pa.array(
            ridge_fits,
            pa.struct(
                {"intercept": pa.float64(), "coefficients": pa.list_(pa.float64())}
            ),
        )

    agg_exprs = {
        "days": "collect_list((actual, simple_average, weighted_average, members, is_shared))",
        "sample": "collect_list(IF(in_fit, array_prepend(members.predicted, actual), NULL))",
    }
    fitted_df = aggregate(
        _group_forecasts_by_day(forecasts_df, panel), panel.keys, agg_exprs
    ).withColumn("blend", fit_ridge_udf("sample"))
    format_struct = "struct('{}' AS model_type, {} AS model_name, {} AS actual, {} AS predicted)".format
    individual_expr = f"transform(members, m -> {format_struct('Individual', 'm.model_name', 'm.actual', 'm.predicted')})"
    ensemble_expr = array(
        format_struct("Ensemble", string(name), "actual", expr)
        for name, expr in _BLENDS.items()
    )
    daily_df = fitted_df.selectExpr(*panel.keys, "blend.*", "inline(days)")
    predictions_df = daily_df.selectExpr(
        *panel.keys,
        f"inline({individual_expr} || IF(is_shared, {ensemble_expr}, array()))",
    )
    errors_df = compute_model_errors(predictions_df, panel.split_by("model_type"))
    return with_columns(
        errors_df, {"is_best": f"rmse - min(rmse) {panel.whole} <= {EPSILON}"}
    )
