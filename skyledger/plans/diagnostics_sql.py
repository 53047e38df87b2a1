"""DuckDB SQL equivalents of the correlogram and histogram jobs."""

from skyledger.plans.evaluation_sql import RESIDUALS_CTE


def _autocorrelation_sql(keys: str, order_by: str, max_lag: int) -> str:
    """Build the CTEs and final SELECT that compute the ACF of column ``v`` in a preceding ``series`` CTE."""
    return f"""
centred AS MATERIALIZED (
    SELECT {keys}, row_number() OVER (whole ORDER BY {order_by}) AS t, v - avg(v) OVER whole AS d, count(*) OVER whole AS n
    FROM series WINDOW whole AS (PARTITION BY {keys}) QUALIFY max(v) OVER whole - min(v) OVER whole >= 1e-9),
shifted AS (
    SELECT {keys}, lag_no, t + lag_no AS t, d AS earlier
    FROM (SELECT *, unnest(range({max_lag} + 1))::INT AS lag_no FROM centred)),
correlations AS (
    SELECT {keys}, lag_no, n,
        sum(d * earlier) / first(sum(d * earlier)) OVER (PARTITION BY {keys} ORDER BY lag_no) AS acf
    FROM centred JOIN shifted USING ({keys}, t) GROUP BY {keys}, lag_no, n)
SELECT {keys}, lag_no, acf, coalesce(1.959964 * sqrt((2 * sum(acf * acf) OVER lower_lags - 1) / n), 0) AS band
FROM correlations
WINDOW lower_lags AS (PARTITION BY {keys} ORDER BY lag_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


AUTOCORRELATION = f"""
WITH levels AS (SELECT station_id, obs_date, temperature_celsius AS v FROM station_days WHERE v IS NOT NULL),
series AS (
    SELECT *, 'level' AS series_kind FROM levels
    UNION ALL
    SELECT station_id, obs_date, v - lag(v) OVER (PARTITION BY station_id ORDER BY obs_date) AS change, 'difference'
    FROM levels QUALIFY change IS NOT NULL),
{_autocorrelation_sql("station_id, series_kind", "obs_date", 40)}"""

RESIDUAL_AUTOCORRELATION = f"""
WITH {RESIDUALS_CTE}, series AS (SELECT *, residual AS v FROM residuals),
{_autocorrelation_sql("series_id, model_name", "target_date", 30)}"""

RESIDUAL_HISTOGRAMS = f"""
WITH {RESIDUALS_CTE},
shapes AS (
    SELECT series_id, model_name, count(*) AS n, min(residual) AS lo, (max(residual) - lo) / 40 AS width,
        avg(residual) AS mean, stddev_samp(residual) AS deviation
    FROM residuals GROUP BY series_id, model_name HAVING max(residual) - lo >= 1e-9),
counts AS (
    SELECT series_id, model_name, least(39, floor((residual - lo) / width + 1e-9))::INT AS bin_no, count(*) AS hits
    FROM residuals JOIN shapes USING (series_id, model_name) GROUP BY ALL)
SELECT series_id, model_name, bin_no, lo + (bin_no + 0.5) * width AS bin_centre, coalesce(hits, 0) AS n_values,
    n_values / (n * width) AS density,
    exp(-pow((bin_centre - mean) / deviation, 2) / 2) / (deviation * sqrt(2 * pi())) AS normal_density
FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM shapes) LEFT JOIN counts USING (series_id, model_name, bin_no)"""
