"""DuckDB reference queries for the incremental update jobs, computed as full rebuilds."""

from skyledger.columns import CORE_MEASURES
from skyledger.plans.cleaning_sql import render_per_column
from skyledger.plans.features_sql import LAG_ROLLING_COLUMNS

IS_LATEST_MESSAGE = "row_number() OVER (PARTITION BY station_id, obs_date ORDER BY received_at DESC, update_id DESC) = 1"

_MERGE_CTES = f"""
winners AS (
    SELECT station_id, obs_date, {render_per_column("{0}", CORE_MEASURES)}, update_id
    FROM station_updates WHERE station_id IS NOT NULL AND obs_date IS NOT NULL QUALIFY {IS_LATEST_MESSAGE}),
merged AS (
    SELECT * FROM winners
    UNION ALL
    SELECT station_id, obs_date, {render_per_column("{0}", CORE_MEASURES)}, NULL
    FROM station_days ANTI JOIN winners USING (station_id, obs_date))"""

UPSERT_STATION_DAYS = f"WITH {_MERGE_CTES} SELECT * FROM merged"

INCREMENTAL_FEATURE_REFRESH = f"""
WITH {_MERGE_CTES}
SELECT station_id, obs_date, temperature_celsius, {LAG_ROLLING_COLUMNS}
FROM merged WINDOW by_date AS (PARTITION BY station_id ORDER BY obs_date)
QUALIFY count(update_id) OVER (by_date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) > 0"""
