"""Small input tables covering edge cases. All rows, including the corrupted ones, are synthetic test data."""

import datetime as dt

import numpy as np

from skyledger.columns import (
    AUXILIARY_READINGS,
    CORE_MEASURES,
    MEASURES,
    REQUIRED_COLUMNS,
)
from tests.support import day, make_seasonal_temperatures

COUNTRIES = [
    "Norland",
    "Norlande",
    " Norlande\u00a0",
    "NORLAND",
    "Süd, Upper",
    "Su\u0308d",
    '"Quoted"',
    "",
    "\t",
    "\U0001f30d",
    "\uff21",
    "back\\slash",
    "two\nlines",
    None,
]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2021-02-30 10:00",
    "2021-03-01 24:00",
    "2021-3-1 10:00",
    "2021-03-01 10:00:00",
    " 2021-03-01 10:00",
    "2021-03-01T10:00",
    "2021-03-01 10:00\n",
]


def _make_observations(rng: np.random.Generator) -> list[dict]:
    rows = []
    for index in range(900):
        is_hot_key = index % 3 == 0
        readings = {
            name: round(rng.normal(20, 6), 1)
            for name in (*MEASURES, *AUXILIARY_READINGS)
        }
        readings |= {
            "pressure_mb": rng.normal(1010, 9),
            "air_quality_carbon_monoxide": rng.lognormal(9, 1),
            "visibility_km": 10.0 if index % 9 else 2.0,
            "cloud": 0.1,
        }
        readings[rng.choice(CORE_MEASURES)] = [None, float("nan"), -500.0, 59.0, -0.0][
            index % 5
        ]
        rows.append(
            readings
            | {
                "country": (
                    "Norland" if is_hot_key else COUNTRIES[rng.integers(len(COUNTRIES))]
                ),
                "location_name": (
                    "Hub"
                    if is_hot_key
                    else ["Ash", "ash", "", "Élan", None][rng.integers(5)]
                ),
                "latitude": [10.25, -0.0, 0.0, -33.1, None, float("nan")][
                    rng.integers(6)
                ],
                "longitude": [5.5, 170.0][rng.integers(2)],
                "last_updated": f"{day(rng.integers(110) * 10)} {rng.integers(24):02d}:30",
                "uv_index": None,
                "wind_dir": ["N", "SW", None][index % 3],
                "condition_text": ["Clear", "x" * 5000, None][rng.integers(3)],
            }
        )
    duplicates = rows[:40] + [
        rows[0] | {"country": "Norlande"},
        rows[3] | {"temperature_celsius": 1.0},
    ]
    return (
        rows
        + duplicates
        + [
            rows[1] | {"country": "Timeless", "last_updated": timestamp}
            for timestamp in BAD_TIMES
        ]
    )


def _make_station_days(rng: np.random.Generator) -> list[dict]:
    temperatures_by_station = {
        1: [4.0],
        2: [4.0, 5.5],
        3: [None] * 20,
        4: [0.1] * 70,
        5: [0.5 * step for step in range(13)],
        6: [None, *make_seasonal_temperatures(31, 6).round(1), None],
        7: make_seasonal_temperatures(33, 7).round(1),
        8: make_seasonal_temperatures(420, 8).round(1),
        9: make_seasonal_temperatures(17, 9).round(1),
    }
    rows = []
    for station_id, series in temperatures_by_station.items():
        for offset, temperature in enumerate(series):
            row = {
                name: None if rng.random() < 0.03 else round(rng.normal(50, 30), 1)
                for name in MEASURES
            }
            row |= {
                "station_id": station_id,
                "obs_date": day(offset),
                "temperature_celsius": temperature,
            }
            row |= {
                "wind_degree": 10.0 * offset % 360,
                "visibility_km": 10.0,
                "uv_index": None,
            }
            if station_id == 8 and offset % 50 == 7:
                row["temperature_celsius"] = None if offset % 100 == 7 else 48.0
            if not (station_id == 8 and (200 <= offset < 225 or offset % 41 == 3)):
                rows.append(row)
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_station_updates(rng: np.random.Generator) -> list[dict]:
    base_offsets = [-3, 20, 210, 350, 440, 800]
    rows = [
        {
            "update_id": int(update_id),
            "station_id": [8, 8, 8, 4, 1, 99, None][rng.integers(7)],
            "obs_date": (
                None
                if update_id % 23 == 0
                else day(rng.choice(base_offsets) + rng.integers(9))
            ),
            "received_at": dt.datetime(2025, 1, 1 + rng.integers(4)),
            **{
                name: None if rng.random() < 0.1 else round(rng.normal(12, 15), 1)
                for name in CORE_MEASURES
            },
        }
        for update_id in rng.permutation(300)
    ]
    return rows + rows[:60]


def _make_forecast_log(rng: np.random.Generator) -> list[dict]:
    def make_forecasts(series_id, model_name, phase, offsets, actual_fn, noise_std):
        for offset in offsets:
            predicted = actual_fn(offset) + noise_std * rng.normal()
            bounds = [
                (predicted - 1, predicted + 1),
                (predicted + 1, predicted - 1),
                (None, predicted),
            ][offset % 3]
            yield {
                "series_id": series_id,
                "model_name": model_name,
                "target_date": day(offset),
                "phase": phase,
                "actual": None if offset % 31 == 30 else actual_fn(offset),
                "predicted": None if offset % 37 == 36 else predicted,
                "lower_bound": bounds[0],
                "upper_bound": bounds[1],
            }

    def sine_wave(offset):
        return round(5 * np.sin(offset / 9))

    return [
        *make_forecasts(1, "arima", "train", range(100), sine_wave, 1.0),
        *make_forecasts(1, "arima", "test", range(100, 220), sine_wave, 1.0),
        *make_forecasts(1, "Arima", "test", range(110, 230), sine_wave, 2.0),
        *make_forecasts(1, "exact", "train", range(40), sine_wave, 0.0),
        *make_forecasts(1, "exact", "test", range(100, 200), sine_wave, 0.0),
        *make_forecasts(1, "also exact", "test", range(100, 200), sine_wave, 0.0),
        *make_forecasts(2, "alone", "train", range(1), sine_wave, 1.0),
        *make_forecasts(2, "alone", "test", range(1, 9), sine_wave, 1.0),
        *make_forecasts(3, "early", "train", range(10), sine_wave, 1.0),
        *make_forecasts(3, "early", "test", range(10, 20), sine_wave, 1.0),
        *make_forecasts(3, "late", "train", range(11), sine_wave, 1.0),
        *make_forecasts(3, "late", "test", range(20, 29), sine_wave, 1.0),
        *make_forecasts(4, "a", "test", range(1), lambda offset: 0.0, 1.0),
        *make_forecasts(4, "b", "test", range(5), lambda offset: 0.0, 1.0),
    ]


def _make_observation_files() -> list[dict]:
    csv_texts = [
        'country,"Temperature_Celsius",condition:text,air_quality_PM2.5\n'
        'Norland,1.5,"Rain, ""heavy""",7\n\n" padded ",-.5e1,"",+3.\nShort,2\nLong,1,a,2,\n,,,\n'
        "Words,12 kph,x,NaN\nSuffix,1d,x,0x10\nHuge,1e999,x,Infinity\n",
        "LAST_UPDATED,extra,COUNTRY, humidity\r\n2021-01-01 10:00,?,Norlande,5\r\n\r\nsoon,?,Süd",
        'condition:text,latitude\n"' + 'ab,""' * 5000 + '",1\n',
        ",".join(REQUIRED_COLUMNS),
        "\ncountry\nNorland",
        "",
        None,
    ]
    return [
        {"file_id": index, "file_name": f"{index}.csv", "csv_text": text}
        for index, text in enumerate(csv_texts)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = np.random.default_rng(7)
    bounds = {
        "temperature_celsius": (-90, 60),
        "humidity": (0, 22),
        "pressure_mb": (870, 1085),
        "uv_index": (0, 20),
    }
    return {
        "observations": _make_observations(rng),
        "observation_files": _make_observation_files(),
        "country_aliases": [
            {"spelling": "Norlande", "country": "Norland"},
            {"spelling": "Su\u0308d", "country": "Süd"},
        ],
        "measure_bounds": [
            {"measure_name": name, "lower_bound": low, "upper_bound": high}
            for name, (low, high) in bounds.items()
        ],
        "stations": [
            {"station_id": station_id, "country": country}
            for station_id, country in {
                8: "\u2003Norlande",
                7: "Norland",
                4: None,
                5: "",
                77: "Idle",
            }.items()
        ],
        "station_days": _make_station_days(rng),
        "station_updates": _make_station_updates(rng),
        "forecast_log": _make_forecast_log(rng),
    }
