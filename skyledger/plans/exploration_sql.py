"""DuckDB SQL reference queries for the exploration jobs."""

from itertools import combinations

from skyledger.columns import AIR_MEASURES, WEATHER_MEASURES
from skyledger.plans.cleaning_sql import (
    DAILY_CTES,
    GAPLESS_CTES,
    REPORTS_CTE,
    render_per_column,
)
from skyledger.plans.exploration import ENVIRONMENT_MEASURES
from skyledger.plans.regional_sql import T_TEST_P_VALUE

_ROLLING_30_WINDOW = "ORDER BY obs_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW"
_IS_COMPLETE = render_per_column("{0} IS NOT NULL", ENVIRONMENT_MEASURES, " AND ")
_RAW_VALUES = render_per_column(
    "SELECT '{0}' AS measure_name, {0} AS v FROM reports",
    WEATHER_MEASURES,
    " UNION ALL ",
)

GLOBAL_EXPLORATION = f"""
WITH {DAILY_CTES},
series AS (SELECT obs_date, temperature_celsius AS t, obs_date - DATE '2020-01-01' AS x FROM daily WHERE t IS NOT NULL)
SELECT obs_date, t AS temperature_celsius,
    avg(t) OVER ({_ROLLING_30_WINDOW}) AS rolling_mean, coalesce(stddev_samp(t) OVER ({_ROLLING_30_WINDOW}), 0) AS rolling_std,
    avg(t) OVER (PARTITION BY year(obs_date)) AS yearly_mean,
    if(count(*) OVER () > 1, regr_intercept(t, x) OVER () + regr_slope(t, x) OVER () * x, NULL) AS trend_value,
    if(count(*) OVER () > 1, regr_slope(t, x) OVER () * 365, NULL) AS slope_per_year,
    CASE WHEN min(t) OVER () < max(t) OVER () THEN regr_r2(t, x) OVER () WHEN count(*) OVER () > 1 THEN 0 END
        AS r_squared
FROM series"""

YEARLY_TEMPERATURE_TREND = f"""
WITH {DAILY_CTES}
SELECT year(obs_date)::INT AS year, avg(temperature_celsius) AS mean_temperature_celsius FROM daily GROUP BY ALL"""

AIR_QUALITY_WEATHER_CORRELATION = f"""
WITH {DAILY_CTES},
names AS (SELECT [{render_per_column("'{0}'", ENVIRONMENT_MEASURES)}] AS measures, unnest(measures) AS measure_a),
cells AS (
    SELECT obs_date, unnest([{render_per_column("'{0}'", ENVIRONMENT_MEASURES)}]) AS name, unnest([{render_per_column("{0}", ENVIRONMENT_MEASURES)}]) AS v
    FROM daily WHERE {_IS_COMPLETE}),
found AS (
    SELECT a.name AS measure_a, b.name AS measure_b,
        CASE WHEN least(max(a.v) - min(a.v), max(b.v) - min(b.v)) >= 1e-9 THEN corr(a.v, b.v) END AS r
    FROM cells a JOIN cells b USING (obs_date) GROUP BY ALL)
SELECT * FROM (SELECT measure_a, unnest(measures) AS measure_b FROM names)
LEFT JOIN found USING (measure_a, measure_b)"""

_PROFILE_TEMPLATE = """
SELECT '{0}' AS measure_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q1, median(v) AS median_value, quantile_cont(v, 0.75) AS q3,
    max(v) AS max_value
FROM (SELECT {0} AS v FROM reports)"""

NUMERIC_PROFILE = f"WITH {REPORTS_CTE} {render_per_column(_PROFILE_TEMPLATE, WEATHER_MEASURES, ' UNION ALL ')}"

MEASURE_HISTOGRAMS = f"""
WITH {REPORTS_CTE},
known AS (SELECT * FROM ({_RAW_VALUES}) WHERE v IS NOT NULL),
ranges AS (
    SELECT measure_name, count(*) AS n, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
        if(min(v) = max(v), 1, max(v) - min(v)) / 50 AS width
    FROM known GROUP BY measure_name),
counts AS (
    SELECT measure_name, least(49, floor((v - lo) / width + 1e-9))::INT AS bin_no, count(*) AS hits
    FROM known JOIN ranges USING (measure_name) GROUP BY ALL)
SELECT measure_name, bin_no, lo + bin_no * width AS bin_left, bin_left + width AS bin_right,
    coalesce(hits, 0) AS n_values, n_values / (n * width) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (measure_name, bin_no)"""

_PAIR_CORRELATION_TEMPLATE = """
SELECT '{0}' AS measure_a, '{1}' AS measure_b, count(*) AS n_pairs,
    CASE WHEN min({0}) < max({0}) AND min({1}) < max({1}) THEN corr({0}, {1}) END AS r
FROM reports WHERE {0} IS NOT NULL AND {1} IS NOT NULL"""

MEASURE_CORRELATION_MATRIX = f"WITH {REPORTS_CTE}" + " UNION ALL ".join(
    _PAIR_CORRELATION_TEMPLATE.format(*pair)
    for pair in combinations(sorted(WEATHER_MEASURES), 2)
)

ROLLING_TEMPERATURE_BAND = f"""
SELECT station_id, obs_date, avg(temperature_celsius) OVER recent AS rolling_mean,
    coalesce(stddev_samp(temperature_celsius) OVER recent, 0) AS rolling_std,
    rolling_mean - rolling_std AS band_low, rolling_mean + rolling_std AS band_high
FROM station_days WINDOW recent AS (PARTITION BY station_id {_ROLLING_30_WINDOW})"""

MONTHLY_BOX_STATS = """
WITH judged AS (
    SELECT station_id, month(obs_date)::INT AS month, temperature_celsius AS t,
        quantile_cont(temperature_celsius, 0.25) OVER months AS q1,
        quantile_cont(temperature_celsius, 0.75) OVER months AS q3,
        t NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM station_days WHERE temperature_celsius IS NOT NULL
    WINDOW months AS (PARTITION BY station_id, month(obs_date)))
SELECT station_id, month, count(*) AS n_days, q1, median(t) AS median_value, q3,
    least(q1, min(t) FILTER (NOT is_outlier)) AS whisker_low,
    greatest(q3, max(t) FILTER (NOT is_outlier)) AS whisker_high,
    coalesce(list(t ORDER BY t) FILTER (is_outlier), []) AS outliers
FROM judged GROUP BY station_id, month, q1, q3"""

CLASSICAL_DECOMPOSITION = f"""
WITH {GAPLESS_CTES},
trended AS (
    SELECT station_id, obs_date, isodow(obs_date) AS weekday, temperature_celsius AS observed,
        CASE WHEN count(*) OVER centred = 7 THEN avg(temperature_celsius) OVER centred END AS trend
    FROM gapless
    WINDOW centred AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY station_id) >= 14),
effects AS (
    SELECT station_id, weekday,
        avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY station_id) AS seasonal
    FROM trended GROUP BY station_id, weekday)
SELECT station_id, obs_date, observed, trend, seasonal, observed - trend - seasonal AS remainder
FROM trended JOIN effects USING (station_id, weekday)"""

STATION_TEMPERATURE_TRENDS = f"""
WITH lines AS (
    SELECT station_id, count(*) AS n_days, count(*) - 2 AS freedom, min(t) = max(t) AS is_flat,
        if(is_flat, 0, regr_slope(t, x)) AS slope, if(is_flat, 0, least(1, regr_r2(t, x))) AS r_squared,
        avg(t) + slope * (min(x) - avg(x)) AS trend_first, avg(t) + slope * (max(x) - avg(x)) AS trend_last
    FROM (SELECT station_id, temperature_celsius AS t, obs_date - DATE '2020-01-01' AS x FROM station_days)
    WHERE t IS NOT NULL GROUP BY station_id HAVING n_days >= 3)
SELECT station_id, n_days, slope * 365 AS slope_per_year, trend_first, trend_last, r_squared,
    if(is_flat, 1, round({T_TEST_P_VALUE}, 4)) AS p_value
FROM lines"""

AIR_QUALITY_TEMPERATURE_RANKING = f"""
SELECT station_id, measure_name, count(*) AS n_days,
    CASE WHEN min(v) < max(v) AND min(t) < max(t) THEN corr(v, t) END AS r,
    (row_number() OVER (PARTITION BY station_id ORDER BY round(r, 9) NULLS LAST, measure_name))::INT AS r_rank
FROM (
    SELECT station_id, temperature_celsius AS t,
        unnest([{render_per_column("'{0}'", AIR_MEASURES)}]) AS measure_name, unnest([{render_per_column("{0}", AIR_MEASURES)}]) AS v
    FROM station_days WHERE {_IS_COMPLETE})
GROUP BY station_id, measure_name HAVING n_days >= 2"""
