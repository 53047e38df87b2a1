"""DuckDB SQL equivalents of the jobs that evaluate logged forecasts."""

TEST_FORECASTS_CTE = """
tests AS (SELECT *, actual - predicted AS miss FROM forecast_log WHERE phase = 'test' AND miss IS NOT NULL)"""

RESIDUALS_CTE = """
residuals AS (
    SELECT series_id, model_name, target_date, actual - predicted AS residual
    FROM forecast_log WHERE phase = 'train' AND residual IS NOT NULL)"""

ERROR_COLUMNS = """
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, 100 * avg(abs(miss / nullif(actual, 0))) AS mape"""

_ERROR_CTES = f"""{TEST_FORECASTS_CTE},
errors AS MATERIALIZED (SELECT series_id, model_name, count(*) AS n_days, {ERROR_COLUMNS} FROM tests GROUP BY ALL)"""

FORECAST_ERROR_METRICS = f"""
WITH {_ERROR_CTES}
SELECT *, (SELECT 1 + count(*) FROM errors o WHERE o.series_id = e.series_id AND e.rmse - o.rmse > 1e-9)::INT
    AS rmse_rank
FROM errors e"""

RECENT_FORECAST_VS_ACTUAL = f"""
WITH {TEST_FORECASTS_CTE}
SELECT series_id, model_name, target_date,
    (row_number() OVER (PARTITION BY series_id, model_name ORDER BY target_date) - 1)::INT AS step_no, actual, predicted
FROM (
    SELECT * FROM tests
    QUALIFY row_number() OVER (PARTITION BY series_id, model_name ORDER BY target_date DESC) <= 90)"""

ENSEMBLE_AVERAGES = f"""
WITH {_ERROR_CTES},
weights AS (
    SELECT series_id, model_name, if(rmse = 0, 1, 1 / rmse) AS weight,
        (count(*) OVER (PARTITION BY series_id))::INT AS n_models
    FROM errors)
SELECT series_id, target_date, n_models, avg(actual) AS actual, avg(predicted) AS simple_average,
    sum(weight * predicted) / sum(weight) AS weighted_average
FROM tests JOIN weights USING (series_id, model_name)
GROUP BY series_id, target_date, n_models HAVING count(*) = n_models AND n_models >= 2"""

RESIDUAL_SIGMA_BAND = f"""
WITH {RESIDUALS_CTE},
spreads AS (SELECT series_id, model_name, stddev_pop(residual) AS sigma FROM residuals GROUP BY ALL)
SELECT series_id, model_name, target_date, predicted, sigma,
    predicted - 1.645 * sigma AS band_low, predicted + 1.645 * sigma AS band_high
FROM forecast_log JOIN spreads USING (series_id, model_name) WHERE phase = 'test' AND predicted IS NOT NULL"""

INTERVAL_QUALITY_SUMMARY = """
SELECT series_id, model_name, count(*) AS n_test_points, avg(upper_bound - lower_bound) AS mean_interval_width,
    count(*) FILTER (actual BETWEEN lower_bound AND upper_bound) / nullif(count(actual), 0) AS coverage
FROM forecast_log WHERE phase = 'test' AND lower_bound IS NOT NULL AND upper_bound IS NOT NULL GROUP BY ALL"""

_RECALIBRATION_CTES = """
bands AS (
    SELECT *, lower_bound IS NOT NULL AND upper_bound IS NOT NULL AS has_band,
        if(has_band, least(lower_bound, upper_bound), predicted) AS low,
        if(has_band, greatest(lower_bound, upper_bound), predicted) AS high,
        row_number() OVER (PARTITION BY series_id, model_name, has_band ORDER BY target_date) AS place
    FROM forecast_log WHERE phase = 'test' AND low IS NOT NULL),
histories AS (
    SELECT *, (
        SELECT coalesce(list_sort(list(greatest(e.low - e.actual, e.actual - e.high))), [])
        FROM bands e
        WHERE e.series_id = b.series_id AND e.model_name = b.model_name AND e.has_band = b.has_band
            AND b.place - e.place BETWEEN 1 AND 60 AND e.actual IS NOT NULL) AS excesses
    FROM bands b),
recalibrated AS MATERIALIZED (
    SELECT *, len(excesses)::INT AS n_earlier, excesses[ceil((n_earlier + 1) * 0.8)::INT] AS margin,
        if(margin IS NULL, NULL, least(low - margin, (low + high) / 2)) AS calibrated_low,
        if(margin IS NULL, NULL, greatest(high + margin, (low + high) / 2)) AS calibrated_high
    FROM histories)"""

RECALIBRATED_BANDS = f"""
WITH {_RECALIBRATION_CTES}
SELECT series_id, model_name, target_date, actual, has_band, n_earlier, margin, calibrated_low, calibrated_high
FROM recalibrated"""

BAND_COVERAGE_AUDIT = f"""
WITH {_RECALIBRATION_CTES},
days AS (
    SELECT series_id, model_name, band, target_date, actual, if(band = 'logged', low, calibrated_low) AS bottom,
        if(band = 'logged', high, calibrated_high) AS top, greatest(bottom - actual, actual - top, 0) AS outside,
        outside > 1e-9 AS missed
    FROM (SELECT *, unnest(if(has_band, ['logged', 'recalibrated'], ['recalibrated'])) AS band FROM recalibrated)
    WHERE margin IS NOT NULL AND actual IS NOT NULL),
chances AS (
    SELECT today.*, yesterday.missed AS missed_before,
        count(*) OVER (PARTITION BY series_id, model_name, band, today.missed)
            / count(*) OVER (PARTITION BY series_id, model_name, band) AS overall,
        count(missed_before) OVER (PARTITION BY series_id, model_name, band, today.missed)
            / count(missed_before) OVER (PARTITION BY series_id, model_name, band) AS after_any_day,
        count(*) OVER (PARTITION BY series_id, model_name, band, missed_before, today.missed)
            / count(*) OVER (PARTITION BY series_id, model_name, band, missed_before) AS after_such_a_day
    FROM days today LEFT JOIN (SELECT * REPLACE (target_date + 1 AS target_date) FROM days) yesterday
        USING (series_id, model_name, band, target_date))
SELECT series_id, model_name, band, count(*) AS n_days, 1 - avg(missed::INT) AS coverage,
    avg(top - bottom) AS mean_width, avg(top - bottom + 10 * outside) AS interval_score,
    2 * sum(ln(overall / if(missed, 0.2, 0.8))) AS coverage_statistic,
    2 * sum(ln(if(missed_before IS NULL, 1, after_such_a_day / after_any_day))) AS spell_statistic,
    coverage_statistic > 3.8414588 AS is_miscalibrated,
    spell_statistic > 3.8414588
        AND avg(missed::INT) FILTER (missed_before) > avg(missed::INT) FILTER (NOT missed_before) AS misses_in_spells
FROM chances GROUP BY series_id, model_name, band"""
