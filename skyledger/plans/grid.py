"""Spatial grid jobs that compare and aggregate nearby stations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import grid
from skyledger.panel import STATIONS
from skyledger.sources.tables import read_station_series, read_table


def station_buddy_check(
    spark: SparkSession, data_dir: str, cell_degrees: int = grid.CELL_DEGREES
) -> DataFrame:
    """Compare each station's temperatures with nearby stations to distinguish faulty readings from extreme weather."""
    station_days = read_station_series(spark, data_dir)
    stations = read_table(spark, data_dir, "stations")
    return grid.buddy_check(station_days, stations, STATIONS, cell_degrees)


def area_weighted_anomalies(
    spark: SparkSession, data_dir: str, cell_degrees: int = grid.CELL_DEGREES
) -> DataFrame:
    """Compute the network's monthly temperature anomaly, weighted by area to avoid station density bias."""
    station_days = read_station_series(spark, data_dir)
    stations = read_table(spark, data_dir, "stations")
    return grid.area_weighted_anomalies(station_days, stations, STATIONS, cell_degrees)
