"""DuckDB SQL reference queries for the feature jobs."""

from skyledger.columns import CORE_MEASURES, MEASURES, WEATHER_MEASURES
from skyledger.plans.cleaning_sql import DAILY_CTES, render_per_column

_BY_DATE_WINDOW = "WINDOW by_date AS (PARTITION BY station_id ORDER BY obs_date)"
_PRECEDING_ROWS_WINDOW = "OVER (by_date ROWS BETWEEN {0} PRECEDING AND 1 PRECEDING)"
_WARM_UP_FILTER = "QUALIFY row_number() OVER by_date > 30"

_CALENDAR_COLUMNS = """
    year(obs_date)::INT AS year, month(obs_date)::INT AS month, (isodow(obs_date) - 1)::INT AS day_of_week,
    dayofyear(obs_date)::INT AS day_of_year, weekofyear(obs_date)::INT AS week_of_year,
    quarter(obs_date)::INT AS quarter, ['Winter', 'Spring', 'Summer', 'Autumn'][quarter(obs_date)] AS season,
    (quarter(obs_date) - 1)::INT AS season_code,
    sin(2 * pi() * month(obs_date) / 12) AS month_sin, cos(2 * pi() * month(obs_date) / 12) AS month_cos,
    sin(2 * pi() * dayofyear(obs_date) / 365) AS doy_sin, cos(2 * pi() * dayofyear(obs_date) / 365) AS doy_cos"""

LAG_ROLLING_COLUMNS = f"""
    {render_per_column("lag(temperature_celsius, {0}) OVER by_date AS lag_{0}", [1, 7, 14, 30])},
    {render_per_column("avg(temperature_celsius) " + _PRECEDING_ROWS_WINDOW + " AS rolling_mean_{0}", [7, 14, 30])},
    {render_per_column("coalesce(stddev_samp(temperature_celsius) " + _PRECEDING_ROWS_WINDOW + ", 0) AS rolling_std_{0}", [7, 14, 30])}"""

_SELECT_WITH_ALIASES = """
    SELECT *, temperature_celsius AS t, humidity AS h,
        17.27 * t / nullif(237.7 + t, 0) + ln(CASE WHEN h < 1 THEN 1 WHEN h > 100 THEN 100 ELSE h END / 100) AS a"""

_DERIVED_WEATHER_COLUMNS = """
    coalesce(t - lag(t) OVER by_date, 0) AS temp_change_rate, abs(temp_change_rate) AS temp_change_rate_abs,
    coalesce(pressure_mb - lag(pressure_mb) OVER by_date, 0) AS pressure_tendency,
    237.7 * a / nullif(17.27 - a, 0) AS dew_point,
    -8.78469475556 + 1.61139411 * t + 2.33854883889 * h - 0.14611605 * t * h - 0.012308094 * t * t
        - 0.0164248277778 * h * h + 0.002211732 * t * t * h + 0.00072546 * t * h * h
        - 0.000003582 * t * t * h * h AS heat_index"""

_WIND_COLUMNS = "-wind_kph * sin(radians(wind_degree)) AS wind_u, -wind_kph * cos(radians(wind_degree)) AS wind_v"
_RAIN_FLAG = "CASE WHEN precip_mm > 0.1 THEN 1 ELSE 0 END AS is_rainy"
_MEAN_RAIN_FLAG = "CASE WHEN precip_mm > 0.1 + 1e-9 THEN 1 ELSE 0 END AS is_rainy"

_CLIMATOLOGY_COLUMNS = """
    avg(temperature_celsius) OVER (PARTITION BY station_id, month(obs_date)) AS monthly_mean,
    stddev_samp(temperature_celsius) OVER (PARTITION BY station_id, month(obs_date)) AS monthly_std,
    temperature_celsius - monthly_mean AS temp_deviation_from_monthly,
    temperature_celsius - avg(temperature_celsius) OVER (PARTITION BY station_id) AS climate_anomaly"""

CALENDAR_FEATURES = (
    f"SELECT station_id, obs_date, {_CALENDAR_COLUMNS} FROM station_days"
)

LAG_ROLLING_FEATURES = f"""
SELECT station_id, obs_date, temperature_celsius, {LAG_ROLLING_COLUMNS} FROM station_days {_BY_DATE_WINDOW}"""

_TRAILING_MEANS = ", ".join(
    f"avg({name}) {_PRECEDING_ROWS_WINDOW.format(window_size)} AS {name}_roll{window_size}"
    for name in WEATHER_MEASURES
    for window_size in (7, 14, 30)
)

ROLLING_MEANS_MANY_MEASURES = f"SELECT station_id, obs_date, {_TRAILING_MEANS} FROM station_days {_BY_DATE_WINDOW}"

DERIVED_WEATHER_FEATURES = f"""
SELECT station_id, obs_date, {_DERIVED_WEATHER_COLUMNS}, {_WIND_COLUMNS}, {_RAIN_FLAG} FROM ({_SELECT_WITH_ALIASES} FROM station_days) {_BY_DATE_WINDOW}"""

MONTHLY_CLIMATOLOGY = (
    f"SELECT station_id, obs_date, {_CLIMATOLOGY_COLUMNS} FROM station_days"
)

STATION_FEATURE_TABLE = f"""
SELECT station_id, obs_date, temperature_celsius,
    {_CALENDAR_COLUMNS}, {LAG_ROLLING_COLUMNS}, {_DERIVED_WEATHER_COLUMNS}, {_WIND_COLUMNS}, {_RAIN_FLAG}, {_CLIMATOLOGY_COLUMNS}
FROM ({_SELECT_WITH_ALIASES} FROM station_days) {_BY_DATE_WINDOW} {_WARM_UP_FILTER}"""

GLOBAL_FEATURE_TABLE = f"""
WITH {DAILY_CTES}
SELECT obs_date, {render_per_column("{0}", MEASURES)}, {_CALENDAR_COLUMNS}, {LAG_ROLLING_COLUMNS}, {_DERIVED_WEATHER_COLUMNS}, {_MEAN_RAIN_FLAG}, {_CLIMATOLOGY_COLUMNS}
FROM ({_SELECT_WITH_ALIASES}, 0 AS station_id FROM daily) {_BY_DATE_WINDOW} {_WARM_UP_FILTER}"""

_STANDARDIZE_TEMPLATE = "({0} - avg({0}) OVER ()) / if(min({0}) OVER () = max({0}) OVER (), 1, stddev_pop({0}) OVER ()) AS {0}"

STANDARD_SCALING = f"SELECT station_id, obs_date, {render_per_column(_STANDARDIZE_TEMPLATE, WEATHER_MEASURES)} FROM station_days"

SEQUENCE_WINDOWS = f"""
WITH numbered AS (
    SELECT station_id, obs_date, {render_per_column("coalesce({0}, 0) AS {0}", CORE_MEASURES)},
        row_number() OVER by_date - 30 AS step, count(*) OVER (PARTITION BY station_id) - 30 AS m,
        if(step <= floor(0.8 * m), 'train', 'test') AS phase
    FROM station_days WHERE station_days.temperature_celsius IS NOT NULL {_BY_DATE_WINDOW}),
ranges AS (
    SELECT station_id, {render_per_column("min({0}) AS {0}_min, nullif(max({0}) - min({0}), 0) AS {0}_span", CORE_MEASURES)}
    FROM numbered WHERE phase = 'train' AND m >= 2 GROUP BY station_id),
scaled AS (
    SELECT *, [{render_per_column("({0} - {0}_min) / coalesce({0}_span, 1)", CORE_MEASURES)}] AS point
    FROM numbered JOIN ranges USING (station_id))
SELECT station_id, obs_date, phase, flatten(list(point) {_PRECEDING_ROWS_WINDOW.format(30)}) AS inputs, point[1] AS target
FROM scaled {_BY_DATE_WINDOW} QUALIFY step > 0"""

BACKTEST_FOLDS = """
WITH series AS (
    SELECT station_id, list(obs_date ORDER BY obs_date) AS days, count(*) AS n,
        greatest(30, floor(0.55 * n))::BIGINT AS start, greatest(1, (n - start) // 5) AS step
    FROM station_days WHERE temperature_celsius IS NOT NULL GROUP BY station_id)
SELECT station_id, fold, start + (fold - 1) * step AS n_train, least(step, n - n_train) AS n_test,
    days[n_train] AS train_end_date, days[n_train + 1] AS test_start_date, days[n_train + n_test] AS test_end_date
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM series)
WHERE n_train < n"""
