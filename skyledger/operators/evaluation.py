"""Forecast evaluation. A forecast table has a panel's keys and date, ``model_name``, ``actual`` and ``predicted``."""

from dataclasses import replace

from pyspark.sql import DataFrame

from skyledger.columns import EPSILON
from skyledger.functions.distributions import chi_square_tail
from skyledger.functions.sql import aggregate, double, with_columns
from skyledger.functions.stats import error_metrics
from skyledger.panel import Panel
from skyledger.runtime import repartition_for_compute

# Decimal places for error metrics in reports.
ERROR_DECIMALS = dict.fromkeys(error_metrics(), 4)
# Forecast errors are autocorrelated, so errors up to a week apart are not treated as independent.
AUTOCORRELATION_LAGS = 7
MIN_COMPARED_DAYS = 30


def filter_scorable(forecasts_df: DataFrame, phase: str = "test") -> DataFrame:
    """Return the rows in ``phase`` where both ``actual`` and ``predicted`` are non-null."""
    return forecasts_df.filter(
        f"phase = '{phase}' AND actual IS NOT NULL AND predicted IS NOT NULL"
    )


def training_residuals(
    forecasts_df: DataFrame, panel: Panel
) -> tuple[DataFrame, Panel]:
    """Return each model's training residuals and a panel with one residual series per model."""
    model_panel = replace(panel.split_by("model_name"), value="residual")
    return (
        filter_scorable(forecasts_df, "train").selectExpr(
            *model_panel.row_key, "actual - predicted AS residual"
        ),
        model_panel,
    )


def compute_model_errors(forecasts_df: DataFrame, panel: Panel) -> DataFrame:
    """Compute ``n_days``, ``mae``, ``rmse`` and ``mape`` per series and model."""
    return aggregate(
        forecasts_df,
        [*panel.keys, "model_name"],
        {"n_days": "count(*)", **error_metrics()},
    )


def rank_by_rmse(errors_df: DataFrame, panel: Panel) -> DataFrame:
    """Add ``rmse_rank`` within each series. Models that differ only by floating-point noise share a rank."""
    tied_or_worse_window = panel.ordered_by(
        f"rmse RANGE BETWEEN {double(EPSILON)} PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return with_columns(
        errors_df,
        {
            "rmse_rank": f"int(1 + count(*) {panel.whole} - count(*) {tied_or_worse_window})"
        },
    )


def compare_with_best(
    forecasts_df: DataFrame, panel: Panel, max_lag: int = AUTOCORRELATION_LAGS
) -> DataFrame:
    """Run a Diebold-Mariano (1995) test between each series' lowest-RMSE ``best_model`` and every other model.

    ``added_loss`` is the mean squared-error differential over the ``n_days`` both models cover. Its variance estimate
    uses ``max_lag`` autocovariances with Bartlett weights. ``statistic`` and the two-sided ``p_value`` are null for
    fewer than 30 days or a constant differential. The best model is selected on the same data, so small p-values are
    optimistic.
    """
    model_panel = panel.split_by("model_name")
    date_panel = panel.split_by(panel.date)
    loss_diffs_df = with_columns(
        repartition_for_compute(
            forecasts_df.selectExpr(
                *model_panel.row_key, "pow(actual - predicted, 2) AS loss"
            ),
            *panel.keys,
        ),
        {"mean_loss": f"round(avg(loss) {model_panel.whole}, 9)"},
        {
            "best_model": f"min_by(model_name, struct(mean_loss, model_name)) {panel.whole}"
        },
        {
            "gap": f"loss - max(IF(model_name = best_model, loss, NULL)) {date_panel.whole}"
        },
    ).filter("model_name != best_model AND gap IS NOT NULL")
    weighted_lag_exprs = (
        f"{double(2 - 2 * k / (max_lag + 1))} * lag(rest, {k}, 0D) {model_panel.in_order}"
        for k in range(1, max_lag + 1)
    )
    variance_terms_df = with_columns(
        loss_diffs_df,
        {"rest": f"gap - avg(gap) {model_panel.whole}"},
        {"term": f"rest * ({' + '.join(['rest', *weighted_lag_exprs])})"},
    )
    agg_exprs = {
        "n_days": "count(*)",
        "added_loss": "avg(gap)",
        "variance": "avg(term)",
    }
    is_testable_expr = f"n_days >= {MIN_COMPARED_DAYS} AND variance > {EPSILON}"
    return with_columns(
        aggregate(variance_terms_df, [*model_panel.keys, "best_model"], agg_exprs),
        {
            "statistic": f"IF({is_testable_expr}, added_loss / sqrt(variance / n_days), NULL)"
        },
        {"p_value": chi_square_tail("statistic * statistic", "1")},
    ).drop("variance")


def get_latest_forecasts(
    forecasts_df: DataFrame, panel: Panel, rows: int = 90
) -> DataFrame:
    """Return the latest ``rows`` forecasts per series and model, with a zero-based ``step_no`` in date order."""
    model_panel = panel.split_by("model_name")
    ranked_df = with_columns(
        forecasts_df,
        {"age": f"row_number() {model_panel.ordered_by(f'{panel.date} DESC')}"},
    )
    return ranked_df.filter(f"age <= {rows}").selectExpr(
        *model_panel.row_key,
        f"max(age) {model_panel.whole} - age AS step_no",
        "actual",
        "predicted",
    )
