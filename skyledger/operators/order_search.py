"""Seasonal ARIMA order selection for each series using the Akaike information criterion (AIC)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from skyledger.functions.sql import with_columns
from skyledger.kernels import arima, arima_forms
from skyledger.operators.forecasting import prepare_forecast_series
from skyledger.operators.grouped import Columns, describe_failure, apply_per_series
from skyledger.panel import Panel

ORDERS = ("p", "q", "seasonal_p", "seasonal_q")

# A constant series has zero residual variance, so apply a floor to avoid log(0).
_MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class OrderGrid:
    """Candidate values for each order, plus the differencing and seasonal period shared by all candidates."""

    p: Sequence[int] = (0, 1, 2)
    q: Sequence[int] = (0, 1, 2)
    seasonal_p: Sequence[int] = (0, 1)
    seasonal_q: Sequence[int] = (0, 1)
    differences: int = 1
    seasonal_differences: int = 1
    period: int = arima.SEASONAL_PERIOD


def search_orders(
    daily_df: DataFrame, panel: Panel, grid: OrderGrid = OrderGrid()
) -> DataFrame:
    """Return coefficients, ``sigma2``, ``aic``, ``is_best`` and a nullable ``failure`` per gap-free series and order.

    Each series fits all orders in one call, lowest first, because each fit warm-starts from the best nested model.
    """
    orders = sorted(set(product(grid.p, grid.q, grid.seasonal_p, grid.seasonal_q)))
    lags = [1] * grid.differences + [grid.period] * grid.seasonal_differences
    period = grid.period
    value_col = panel.value
    column_types = {
        **dict.fromkeys(ORDERS, "int"),
        **dict.fromkeys(arima.COEFFICIENTS, "array<double>"),
        "sigma2": "double",
        "n_errors": "int",
        "failure": "string",
    }

    def fit_candidates(series: Columns) -> dict[str, tuple]:
        differenced = arima_forms.difference(series[value_col].astype(float), lags)
        fitted = {}
        rows = []
        for order in orders:
            try:
                if not len(differenced):
                    raise ValueError("differencing leaves no values")
                partials, sigma2 = fitted[order] = arima_forms.fit_order(
                    differenced, order, period, fitted
                )
                rows.append(
                    (
                        *order,
                        *arima_forms.coefficients(partials),
                        sigma2,
                        len(differenced),
                        None,
                    )
                )
            except Exception as error:
                rows.append(
                    (
                        *order,
                        *[None] * len(arima.COEFFICIENTS),
                        None,
                        None,
                        describe_failure(error),
                    )
                )
        return dict(zip(column_types, zip(*rows, strict=True), strict=True))

    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    aic_window = panel.ordered_by(f"aic NULLS LAST, {', '.join(ORDERS)}")
    n_parameters = " + ".join([*ORDERS, "1"])
    return with_columns(
        apply_per_series(
            prepare_forecast_series(daily_df, panel),
            panel,
            [value_col],
            fit_candidates,
            output_schema,
        ),
        {
            "aic": f"n_errors * (ln(2 * pi() * greatest(sigma2, {_MIN_VARIANCE})) + 1) + 2 * ({n_parameters})"
        },
        {"is_best": f"failure IS NULL AND row_number() {aic_window} = 1"},
    ).drop("n_errors")
