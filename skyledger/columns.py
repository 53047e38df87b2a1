"""Column names for the weather tables and constants shared by all jobs."""

TIME_COL = "last_updated"
DATE_COL = "obs_date"
COUNTRY_COL = "country"
LOCATION_COL = "location_name"
STATION_COL = "station_id"
TEMPERATURE_COL = "temperature_celsius"

POSITION_COLUMNS = (LOCATION_COL, "latitude", "longitude")
CORE_MEASURES = (TEMPERATURE_COL, "humidity", "wind_kph", "pressure_mb", "precip_mm")
WEATHER_MEASURES = (
    *CORE_MEASURES,
    "cloud",
    "feels_like_celsius",
    "visibility_km",
    "uv_index",
    "gust_kph",
)
AIR_MEASURES = (
    "air_quality_carbon_monoxide",
    "air_quality_ozone",
    "air_quality_nitrogen_dioxide",
    "air_quality_sulphur_dioxide",
    "air_quality_pm2_5",
    "air_quality_pm10",
)
MEASURES = (*WEATHER_MEASURES, *AIR_MEASURES)
AUXILIARY_READINGS = ("wind_degree", "temperature_fahrenheit", "wind_mph", "gust_mph")
CATEGORICAL_COLUMNS = (COUNTRY_COL, "wind_dir", "moon_phase")
REQUIRED_COLUMNS = (COUNTRY_COL, *POSITION_COLUMNS, TIME_COL, *CORE_MEASURES)

# Random seed for all sampling, shuffling and randomized models.
SEED = 42
# Floating-point tolerance: smaller differences are ignored in tie-breaking and bounds checks.
EPSILON = 1e-9
