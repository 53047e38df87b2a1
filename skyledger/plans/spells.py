"""Jobs that detect multi-day weather events and sensor faults in station time series."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.columns import TEMPERATURE_COL
from skyledger.operators import spells
from skyledger.panel import STATIONS
from skyledger.sources.tables import read_station_series

# These measures stay constant for a week only if the sensor is stuck. Precipitation and visibility are excluded because
# they often stay constant under normal conditions.
_STUCK_CHECK_MEASURES = (TEMPERATURE_COL, "humidity", "wind_kph", "pressure_mb")


def station_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days above the 90th temperature percentile for their station and calendar month."""
    return spells.detect_heat_waves(read_station_series(spark, data_dir), STATIONS)


def stuck_instrument_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of seven or more identical temperature, humidity, wind or pressure readings, for sensor maintenance."""
    return spells.detect_stuck_readings(
        read_station_series(spark, data_dir), STATIONS, _STUCK_CHECK_MEASURES
    )


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the date and magnitude of each station's most likely temperature level shift.

    Typical causes are a station relocation or a thermometer replacement.
    """
    return spells.detect_level_shifts(read_station_series(spark, data_dir), STATIONS)
