"""DuckDB SQL that reproduces the final output of the station streams."""

from skyledger.plans.updates_sql import IS_LATEST_MESSAGE

STREAM_TEMPERATURE_ALERTS = """
WITH normals AS (
    SELECT station_id, month(obs_date) AS month,
        avg(temperature_celsius) AS mean, stddev_samp(temperature_celsius) AS deviation
    FROM station_days GROUP BY ALL HAVING count(DISTINCT temperature_celsius) > 1)
SELECT DISTINCT update_id, station_id, obs_date, temperature_celsius,
    (temperature_celsius - mean) / deviation AS zscore, if(zscore > 0, 'Extreme High', 'Extreme Low') AS anomaly_type
FROM (SELECT *, month(obs_date) AS month FROM station_updates) JOIN normals USING (station_id, month)
WHERE abs(zscore) > 3"""

STREAM_ROLLING_TEMPERATURE = f"""
WITH days AS (
    SELECT station_id, obs_date, temperature_celsius AS t FROM station_updates
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND t IS NOT NULL QUALIFY {IS_LATEST_MESSAGE})
SELECT station_id, count(*)::INT AS n_days, max(obs_date) AS last_date, arg_max(t, obs_date) AS last_temperature,
    avg(t) AS rolling_mean, coalesce(stddev_samp(t), 0) AS rolling_std
FROM (SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC) <= 30)
GROUP BY station_id"""
