"""Densities, tail probabilities and quantiles that Spark lacks, evaluated in the JVM to double precision."""

import math

from skyledger.functions.sql import double, polynomial

# Numerator and denominator coefficients of the normal quantile, constant term first (Wichura 1988, AS 241).
_QUANTILE_CENTRAL_COEFFS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_QUANTILE_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)


def normal_density(x: str, mean: str, stddev: str) -> str:
    """Evaluate the normal probability density function at ``x``."""
    z = f"(({x} - {mean}) / {stddev})"
    return f"exp(-{z} * {z} / 2) / ({stddev} * {double(math.sqrt(2 * math.pi))})"


def normal_quantile(p: str) -> str:
    """Compute the standard normal quantile (inverse CDF). ``p`` must be at least 1e-11 away from 0 and 1."""
    central = " / ".join(
        polynomial(f"0.180625D - pow({p} - 0.5D, 2)", coeffs)
        for coeffs in _QUANTILE_CENTRAL_COEFFS
    )
    tail = " / ".join(
        polynomial(f"sqrt(-ln(least({p}, 1 - {p}))) - 1.6D", coeffs)
        for coeffs in _QUANTILE_TAIL_COEFFS
    )
    return f"IF(abs({p} - 0.5D) <= 0.425D, ({p} - 0.5D) * {central}, sign({p} - 0.5D) * {tail})"


def slope_p_value(r_squared: str, dof: str) -> str:
    """Compute the two-sided t-test p-value of a least-squares slope, for ``dof`` >= 1 degrees of freedom.

    Uses the finite series from Abramowitz and Stegun 26.7.3-4, where the sine of the angle is the correlation.
    """
    odd = f"({dof}) % 2"
    sine = f"sqrt({r_squared})"
    cosine_squared = f"(1 - {r_squared})"
    step = f"1 + total * {cosine_squared} * (2 * j - 1 + {odd}) / (2 * j + {odd})"
    series = f"IF({dof} < 2, 0D, aggregate(sequence(({dof}) DIV 2, 1, -1), 0D, (total, j) -> {step}))"
    mass = f"IF({odd} = 0, {sine} * {series}, 2 / pi() * (asin({sine}) + {sine} * sqrt({cosine_squared}) * {series}))"
    return f"greatest(0D, 1 - {mass})"


def chi_square_tail(statistic: str, dof: str) -> str:
    """Compute the chi-square upper tail probability using the power series of the incomplete gamma function."""
    x, k = f"({statistic})", f"({dof})"
    initial_value = f"exp(-{x} / 2) * IF({k} % 2 = 1, sqrt(2 / (pi() * {x})), 1D)"
    first_term = (
        f"aggregate(sequence({k}, 1, -2), {initial_value}, (term, j) -> term * {x} / j)"
    )
    series = f"aggregate(sequence(int({x}) + 60, 1, -1), 1D, (total, j) -> 1 + total * {x} / ({k} + 2 * j))"
    is_negligible = f"{x} > 3 * {k} + 100"
    return f"CASE WHEN {x} <= 0 THEN 1D WHEN {is_negligible} THEN 0D ELSE abs(1 - {first_term} * {series}) END"
