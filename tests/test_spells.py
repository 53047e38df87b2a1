import pytest

from skyledger.operators import spells
from skyledger.panel import STATIONS
from tests.support import day, make_station_rows, table


def test_heat_wave_requires_three_consecutive_days(spark):
    january = [0.0] * 20 + [5.0, 7.0, 6.0, 0.0, 9.0, 9.0, None, 9.0]
    waves = spells.detect_heat_waves(
        table(spark, "station_days", make_station_rows(1, january)), STATIONS, share=0.5
    )
    assert waves.collect() == [(1, day(20), day(22), 3, 7.0, 18.0)]


def test_null_does_not_break_run_of_stuck_readings(spark):
    days = table(
        spark,
        "station_days",
        make_station_rows(1, [1.0, 2.0, 2.0, None, 2.0, 1.0, 2.0, 2.0]),
    )
    runs = spells.detect_stuck_readings(
        days, STATIONS, ["temperature_celsius", "humidity"], min_readings=3
    )
    assert runs.collect() == [(1, "temperature_celsius", 2.0, day(1), day(4), 3)]


def test_detects_level_shift_date_in_seasonal_series(spark):
    baseline = [float(day(offset).month) for offset in range(365)]
    rows = make_station_rows(
        1, [*baseline, *(value + 1.5 for value in baseline)]
    ) + make_station_rows(2, [4.0] * 400)
    (shift,) = spells.detect_level_shifts(
        table(spark, "station_days", rows), STATIONS
    ).collect()
    assert shift == (1, day(364), pytest.approx(1.5), pytest.approx(730))
