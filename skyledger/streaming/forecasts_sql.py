"""DuckDB SQL that reproduces the final output of the forecast stream."""

from skyledger.plans.evaluation_sql import ERROR_COLUMNS, TEST_FORECASTS_CTE

STREAM_FORECAST_ERRORS = f"""
WITH {TEST_FORECASTS_CTE}
SELECT model_name, date_trunc('month', target_date)::DATE AS month_start, count(*) AS n_forecasts, {ERROR_COLUMNS}
FROM tests GROUP BY ALL"""
