import pandas as pd
import pytest
from skyledger.plans.cleaning_sql import CLEAN_OBSERVATIONS
from skyledger.plans.places import place_weather_run
from tests.support import day, run_sql, table, to_pandas, write_tables

KEY_COLUMNS = ["location_name", "obs_date"]


def test_forecast_requires_history_spanning_sixty_days(spark, tmp_path):
    location_days = [("Short", 0), ("Short", 58), ("Long", 0), ("Long", 59)]
    observations = [
        {
            "location_name": name,
            "last_updated": f"{day(t)} 12:00",
            "temperature_celsius": 5.0,
        }
        for name, t in location_days
    ]
    result_df = place_weather_run(
        spark, write_tables(tmp_path, observations=observations)
    )
    forecasts = to_pandas(result_df.where("row_kind = 'outlook'"))
    assert list(forecasts.location_name) == ["Long"] * 30
    assert list(forecasts.predicted) == pytest.approx([5] * 30, abs=0.01)
