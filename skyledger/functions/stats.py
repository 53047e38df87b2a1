"""Statistical expressions shared across operators."""

from collections.abc import Sequence

from skyledger.columns import EPSILON, SEED
from skyledger.functions.sql import double


def nan_to_null(value: str) -> str:
    """Convert NaN to null so that aggregates skip it."""
    return f"nanvl({value}, NULL)"


def clip(value: str, lower: float, upper: float) -> str:
    """Clip ``value`` to the range [``lower``, ``upper``], preserving nulls."""
    lower, upper = double(lower), double(upper)
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def is_out_of_bounds(value: str, lower: str, upper: str) -> str:
    """Check whether ``value`` is outside the bounds by more than the floating-point tolerance."""
    return f"({value} < {lower} - {EPSILON} OR {value} > {upper} + {EPSILON})"


def bin_index(value: str, lower: str, bin_width: str, n_bins: int) -> str:
    """Return the equal-width bin index of ``value``. Bins are left-closed; the last also includes its right edge."""
    return f"CAST(least({n_bins - 1}, floor(({value} - {lower}) / {bin_width} + {EPSILON})) AS INT)"


def sorted_quantile(values: str, quantile: float) -> str:
    """Compute a quantile of a sorted, non-empty array using linear interpolation."""
    position = f"({double(quantile)} * (size({values}) - 1))"
    lower = f"{values}[int({position})]"
    upper = f"{values}[int(ceil({position}))]"
    return f"{lower} + ({upper} - {lower}) * ({position} % 1)"


def ticket(values: Sequence[str], seed: int = SEED) -> str:
    """Hash ``values`` to a uniform number in [0, 1) that is deterministic across task retries and reruns."""
    return f"(shiftrightunsigned(xxhash64({seed}, {', '.join(values)}), 11) / {double(2.0**53)})"


def error_metrics(
    actual: str = "actual", predicted: str = "predicted"
) -> dict[str, str]:
    """Return aggregate expressions for MAE, RMSE and MAPE. MAPE skips rows where the actual value is zero."""
    error = f"({actual} - {predicted})"
    return {
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt(avg({error} * {error}))",
        "mape": f"100 * avg(abs(try_divide({error}, {actual})))",
    }
