"""Prediction interval widths for forecasts with normally distributed errors."""

from statistics import NormalDist


def z_critical_value(coverage: float) -> float:
    """Return the two-sided z critical value for ``coverage``, rounded to six decimals to match statistical tables."""
    return round(NormalDist().inv_cdf((1 + coverage) / 2), 6)
