"""DuckDB reference queries for the spatial grid jobs, using pairwise station comparisons."""

_DEVIATIONS_CTE = """
deviations AS (
    SELECT station_id, obs_date, least(floor(latitude / 10) * 10, 80) + 5 AS centre_north,
        (floor(longitude / 10) * 10 + 365) % 360 AS centre_east,
        temperature_celsius - avg(temperature_celsius) OVER (PARTITION BY station_id, month(obs_date)) AS deviation
    FROM station_days JOIN stations USING (station_id)
    WHERE temperature_celsius IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""

STATION_BUDDY_CHECK = f"""
WITH {_DEVIATIONS_CTE}
SELECT a.station_id, a.obs_date, a.deviation, count(b.deviation) AS n_buddies, avg(b.deviation) AS buddy_deviation,
    n_buddies >= 3 AND abs(a.deviation - buddy_deviation) > 3 * greatest(stddev(b.deviation), 2) + 1e-9 AS is_suspect
FROM deviations a LEFT JOIN deviations b ON a.obs_date = b.obs_date AND a.station_id != b.station_id
    AND abs(a.centre_north - b.centre_north) <= 10 AND abs(a.centre_east - b.centre_east) IN (0, 10, 350)
GROUP BY a.station_id, a.obs_date, a.deviation"""

AREA_WEIGHTED_ANOMALIES = f"""
WITH {_DEVIATIONS_CTE},
months AS (
    SELECT station_id, centre_north, centre_east, date_trunc('month', obs_date)::DATE AS month_start,
        avg(deviation) AS anomaly
    FROM deviations GROUP BY ALL),
weighted AS (
    SELECT *, cos(radians(centre_north)) * sin(radians(5)) / 36
        / count(*) OVER (PARTITION BY month_start, centre_north, centre_east) AS weight
    FROM months)
SELECT month_start, count(*) AS n_series, count(DISTINCT (centre_north, centre_east)) AS n_cells,
    sum(weight) AS covered_share, avg(anomaly) AS plain_anomaly, sum(weight * anomaly) / sum(weight) AS weighted_anomaly
FROM weighted GROUP BY month_start"""
