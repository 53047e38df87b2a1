"""DuckDB reference queries for the heat wave, stuck sensor and level shift jobs."""

_STATION_MONTH_WINDOW = "OVER (PARTITION BY station_id, month(obs_date))"
_NON_NULL_TEMPERATURES = "(SELECT station_id, obs_date, temperature_celsius AS t FROM station_days WHERE t IS NOT NULL)"

STATION_HEAT_WAVES = f"""
WITH hot AS (SELECT *, t - quantile_cont(t, 0.9) {_STATION_MONTH_WINDOW} AS excess FROM {_NON_NULL_TEMPERATURES} QUALIFY excess > 1e-9),
onsets AS (
    SELECT station_id, obs_date AS first_date FROM hot h
    WHERE NOT EXISTS (FROM hot e WHERE e.station_id = h.station_id AND e.obs_date = h.obs_date - 1))
SELECT h.station_id, first_date, max(obs_date) AS last_date, count(*) AS n_days, max(t) AS peak_value,
    sum(excess) AS degree_days
FROM hot h ASOF JOIN onsets o ON o.station_id = h.station_id AND first_date <= obs_date
GROUP BY ALL HAVING n_days >= 3"""

STUCK_INSTRUMENT_RUNS = """
WITH readings AS (
    UNPIVOT (SELECT station_id, obs_date, temperature_celsius, humidity, wind_kph, pressure_mb FROM station_days)
    ON COLUMNS(* EXCLUDE (station_id, obs_date)) INTO NAME measure_name VALUE stuck_value),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, measure_name ORDER BY obs_date)
        - row_number() OVER (PARTITION BY station_id, measure_name, stuck_value ORDER BY obs_date) AS run
    FROM readings)
SELECT station_id, measure_name, stuck_value, min(obs_date) AS first_date, max(obs_date) AS last_date,
    count(*) AS n_readings
FROM runs GROUP BY station_id, measure_name, stuck_value, run HAVING n_readings >= 7"""

STATION_LEVEL_SHIFTS = f"""
WITH deviations AS (SELECT station_id, obs_date, t - avg(t) {_STATION_MONTH_WINDOW} AS d FROM {_NON_NULL_TEMPERATURES}),
splits AS (
    SELECT station_id, obs_date, count(*) OVER earlier AS n1, avg(d) OVER earlier AS mean1,
        count(*) OVER later AS n2, avg(d) OVER later AS mean2, var_pop(d) OVER (PARTITION BY station_id) AS spread
    FROM deviations
    WINDOW earlier AS (PARTITION BY station_id ORDER BY obs_date),
        later AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT station_id, obs_date AS last_date_before, mean2 - mean1 AS shift,
    (n1 * mean1 * mean1 + n2 * mean2 * mean2) / spread AS statistic
FROM splits WHERE least(n1, n2) >= 60 AND spread > 1e-9
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(statistic, 6) DESC, obs_date) = 1"""
