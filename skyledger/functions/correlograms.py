"""Autocorrelation expressions. ``acf`` is an array indexed by lag, with the value 1 at lag 0."""


def _sum(terms: str) -> str:
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def _dot(left: str, right: str) -> str:
    return _sum(f"zip_with({left}, {right}, (a, b) -> a * b)")


def lagged_products(values: str, max_lag: int) -> str:
    """Sum ``values[t] * values[t - lag]`` for each lag from 0 to ``max_lag``, capped at the array length minus one."""
    sum_expr = f"aggregate(sequence(lag, size({values}) - 1), 0D, (total, t) -> total + {values}[t] * {values}[t - lag])"
    return f"transform(sequence(0, least({max_lag}, size({values}) - 1)), lag -> {sum_expr})"


def bartlett_error(acf: str, n: str, lag: str) -> str:
    """Compute Bartlett's standard error at a positive ``lag``, assuming the true ACF is zero from that lag on."""
    sum_of_squares = _sum(f"transform(slice({acf}, 2, {lag} - 1), r -> r * r)")
    return f"sqrt((1 + 2 * {sum_of_squares}) / {n})"


def ljung_box_statistic(acf: str, n: str, max_lag: str) -> str:
    """Compute the Ljung-Box statistic for ``n`` observations over lags 1 to ``max_lag``."""
    terms = f"transform(slice({acf}, 2, {max_lag}), (r, before) -> r * r / ({n} - before - 1))"
    return f"{n} * ({n} + 2) * {_sum(terms)}"


def durbin_levinson(acf: str, max_lag: str) -> str:
    """Compute partial autocorrelations at lags 0 to ``max_lag`` by solving the Yule-Walker equations recursively."""
    prev_acf = f"slice({acf}, 2, size(fit.weights))"
    pacf = f"try_divide(r - {_dot('reverse(fit.weights)', prev_acf)}, 1 - {_dot('fit.weights', prev_acf)})"
    weights = "array_append(zip_with(fit.weights, reverse(fit.weights), (a, b) -> a - newest * b), newest)"
    next_state = f"named_struct('weights', {weights}, 'partials', array_append(fit.partials, newest))"
    initial_state = (
        "named_struct('weights', CAST(array() AS ARRAY<DOUBLE>), 'partials', array(1D))"
    )
    # Transforming a one-element array binds the new partial autocorrelation to a name, so it is computed once.
    step = f"transform(array({pacf}), newest -> {next_state})[0]"
    return f"aggregate(slice({acf}, 2, {max_lag}), {initial_state}, (fit, r) -> {step}, fit -> fit.partials)"
