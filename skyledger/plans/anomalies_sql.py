"""DuckDB reference queries for the z-score jobs."""

from skyledger.plans.cleaning_sql import normalize_country_sql

_SCORES = """
    temperature_celsius - avg(temperature_celsius) OVER peers AS deviation,
    CASE WHEN count(DISTINCT temperature_celsius) OVER peers > 1
        THEN deviation / stddev_samp(temperature_celsius) OVER peers END AS zscore"""

ZSCORE_ANOMALIES = f"""
SELECT station_id, obs_date, zscore, coalesce(abs(zscore) > 3, false) AS zscore_anomaly
FROM (SELECT *, {_SCORES} FROM station_days WINDOW peers AS (PARTITION BY station_id))"""

COUNTRY_EXTREME_DAYS = f"""
WITH scored AS (
    SELECT station_id, obs_date, {_SCORES} FROM station_days WHERE temperature_celsius IS NOT NULL
    WINDOW peers AS (PARTITION BY station_id, month(obs_date))),
register AS (SELECT station_id, {normalize_country_sql("s.country")} AS name FROM stations s)
SELECT coalesce(name, 'Unknown') AS country, year(obs_date)::INT AS year,
    count(DISTINCT station_id) AS n_stations, count(*) AS n_days,
    count(*) FILTER (zscore > 3) AS n_hot_days, count(*) FILTER (zscore < -3) AS n_cold_days,
    avg(deviation) AS mean_deviation
FROM scored LEFT JOIN register USING (station_id) GROUP BY ALL"""
