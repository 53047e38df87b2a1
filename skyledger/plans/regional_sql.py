"""DuckDB reference queries for the regional jobs."""

from skyledger.columns import AUXILIARY_READINGS, MEASURES
from skyledger.plans.cleaning_sql import (
    CLEAN_CTES,
    CLIPPED_VALUE,
    REPORTS_CTE,
    render_per_column,
)

# Two-sided t-test p-value for ``r_squared`` with ``freedom`` degrees of freedom, computed by integrating the density
# with the midpoint rule.
T_TEST_P_VALUE = """
    2 * exp(lgamma((freedom + 1) / 2) - lgamma(freedom / 2)) / sqrt(pi()) * acos(sqrt(r_squared))
    * list_avg([pow(sin((i + 0.5) / 200000 * acos(sqrt(r_squared))), freedom - 1) FOR i IN range(200000)])"""

_WARMING_RATE_CTES = f"""{CLEAN_CTES},
years AS (
    SELECT country, year(obs_date)::INT AS year, avg(temperature_celsius) AS annual_mean, count(*) AS n
    FROM clean WHERE temperature_celsius IS NOT NULL GROUP BY ALL),
lines AS (
    SELECT country, max(annual_mean) - min(annual_mean) <= 1e-9 AS is_flat,
        if(is_flat, 0, regr_slope(annual_mean, year)) AS slope_c_per_year,
        if(is_flat, 0, least(1, regr_r2(annual_mean, year))) AS r_squared,
        count(*)::INT AS n_years, count(*) - 2 AS freedom, sum(n)::BIGINT AS n_obs,
        avg(annual_mean) AS mean_temp_c, avg(year) AS mean_year
    FROM years GROUP BY country HAVING n_obs >= 30 AND n_years >= 2),
rates AS (
    SELECT *, CASE WHEN is_flat THEN 1 WHEN freedom = 0 THEN 0 ELSE {T_TEST_P_VALUE} END AS p,
        (row_number() OVER (ORDER BY round(slope_c_per_year, 5) DESC, country))::INT AS warming_rank
    FROM lines)"""

_RATE_COLUMNS = "country, slope_c_per_year, r_squared, round(p, 4) AS p_value, n_years, n_obs, mean_temp_c"

LOCATION_CLIMATE_MEANS = f"""
WITH {CLEAN_CTES}
SELECT location_name, latitude, longitude, {render_per_column("avg({0}) AS {0}", [*MEASURES, *AUXILIARY_READINGS])}
FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""

REGIONAL_TEMPERATURE_STATS = f"""
WITH {CLEAN_CTES}
SELECT country, avg(temperature_celsius) AS mean_temp, stddev_samp(temperature_celsius) AS std_temp,
    count(temperature_celsius) AS n_obs, 200 * n_obs / nullif(max(n_obs) OVER (), 0) + 10 AS marker_size
FROM clean GROUP BY country"""

WARMEST_COUNTRIES = f"""
WITH {CLEAN_CTES},
top AS (
    SELECT country, avg(temperature_celsius) AS mean_temp,
        (row_number() OVER (ORDER BY round(mean_temp, 9) DESC, country))::INT AS warmth_rank
    FROM clean WHERE temperature_celsius IS NOT NULL GROUP BY country QUALIFY warmth_rank <= 20)
SELECT warmth_rank, country, mean_temp,
    (mean_temp - min(mean_temp) OVER ()) / (max(mean_temp) OVER () - min(mean_temp) OVER () + 1e-9) AS relative_warmth
FROM top"""

COUNTRY_WARMING_RATES = f"WITH {_WARMING_RATE_CTES} SELECT {_RATE_COLUMNS}, p < 0.05 AS statistically_significant FROM rates"

SIGNIFICANT_WARMING_COUNTRIES = f"WITH {_WARMING_RATE_CTES} SELECT {_RATE_COLUMNS} FROM rates WHERE p < 0.05 AND n_years > 2"

FASTEST_WARMING_COUNTRIES = f"""
WITH {_WARMING_RATE_CTES}
SELECT warming_rank, country, slope_c_per_year, mean_temp_c, p < 0.05 AS statistically_significant,
    200 * n_obs / max(n_obs) OVER () + 20 AS marker_size
FROM rates QUALIFY warming_rank <= 20"""

WARMING_TREND_LINES = f"""
WITH {_WARMING_RATE_CTES}
SELECT country, year, annual_mean, mean_temp_c + slope_c_per_year * (year - mean_year) AS trend_value, slope_c_per_year
FROM years JOIN rates USING (country) WHERE warming_rank <= 12"""

PRECIPITATION_MAP_POINTS = f"""
WITH {REPORTS_CTE}
SELECT location_name, latitude, longitude, avg({CLIPPED_VALUE.format("precip_mm")}) AS mean_precip,
    coalesce(200 * mean_precip / nullif(max(mean_precip) OVER (), 0), 0) AS marker_size
FROM reports
WHERE location_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND precip_mm IS NOT NULL
GROUP BY location_name, latitude, longitude"""

# Labels are omitted because the engines round halfway values differently when formatting a mean.
UNLABELLED_MAP_POINTS = f"""
WITH {REPORTS_CTE}
SELECT location_name, latitude, longitude, avg(temperature_celsius) AS mean_temp, avg(precip_mm) AS mean_precip,
    CASE WHEN mean_temp < quantile_cont(mean_temp, 0.25) OVER () - 1e-9 THEN 'blue'
        WHEN mean_temp < quantile_cont(mean_temp, 0.75) OVER () - 1e-9 THEN 'orange' ELSE 'red' END AS colour
FROM reports WHERE location_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY location_name, latitude, longitude HAVING mean_temp IS NOT NULL"""
