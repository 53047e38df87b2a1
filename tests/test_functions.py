import datetime as dt
from statistics import NormalDist

import pytest

from skyledger.functions import calendar, distributions, stats, text, weather
from skyledger.functions.sql import double, quote, string
from skyledger.plans.features import derived_weather_features
from skyledger.sources.literals import create_local_dataframe
from tests import brute_force
from tests.awkward_tables import BAD_TIMES
from tests.support import make_station_rows, to_pandas, write_tables


def evaluate_expression(spark, expression: str, schema: str, rows: list) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .selectExpr(expression)
        .collect()
    ]


def test_literals_and_identifiers_round_trip_through_sql(spark):
    unescaped = "it's a \\ `name`"
    literals = [
        f"{string(unescaped)} AS {quote(unescaped)}",
        double(-1e-300),
        double(0.1 + 0.2),
        double(float("-inf")),
    ]
    row = spark.range(1).selectExpr(*literals).first()
    assert tuple(row) == (unescaped, -1e-300, 0.1 + 0.2, float("-inf"))
    assert row[unescaped] == unescaped


def test_parses_only_valid_timestamps_in_exact_format(spark):
    raw_timestamps = [
        "2024-02-29 23:59",
        "2021-03-28 02:30",
        "0000-01-01 00:00",
        *BAD_TIMES,
    ]
    parsed = evaluate_expression(
        spark, calendar.parse_report_time("t"), "t string", raw_timestamps
    )
    assert parsed[:2] == [
        dt.datetime(2024, 2, 29, 23, 59),
        dt.datetime(2021, 3, 28, 2, 30),
    ]
    assert set(parsed[2:]) == {None}


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    padded = [f"{space}a{space}b{space}" for space in text.WHITESPACE] + ["\u200bkept"]
    assert evaluate_expression(
        spark, text.strip_whitespace("t"), "t string", padded
    ) == [value.strip() for value in padded]


def test_clip_preserves_nulls(spark):
    assert evaluate_expression(
        spark, stats.clip("x", -1, 1), "x double", [-5.0, 0.5, 5.0, None]
    ) == [-1, 0.5, 1, None]


def test_dew_point_equals_temperature_at_saturation(spark):
    rows = [(20.0, 100.0), (20.0, 140.0), (-237.7, 50.0), (20.0, None)]
    actual = evaluate_expression(
        spark, weather.dew_point("t", "h"), "t double, h double", rows
    )
    assert actual == [pytest.approx(20), pytest.approx(20), None, None]


def test_mean_at_rain_threshold_is_dry_despite_floating_point_error(spark):
    means = [(0.1 + 0.2) / 3, 0.3 / 3, 0.1001, None]
    assert evaluate_expression(
        spark, weather.is_rainy("mm", margin=1e-9), "mm double", means
    ) == [0, 0, 1, 0]


def test_stored_precipitation_uses_rain_threshold_without_tolerance(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        station_days=make_station_rows(
            1, [1.0] * 3, precip_mm=[0.1, 0.1000000005, None]
        ),
    )
    assert list(
        to_pandas(derived_weather_features(spark, input_dir), "obs_date").is_rainy
    ) == [0, 1, 0]


def test_normal_quantiles(spark):
    probabilities = [1e-10, 1e-4, 0.07, 0.075, 0.3, 0.5, 0.9, 0.999]
    actual = evaluate_expression(
        spark, distributions.normal_quantile("p"), "p double", probabilities
    )
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], abs=1e-13
    )


def test_chi_square_tails(spark):
    cases = [
        (x, dof)
        for x in (1e-6, 0.5, 3.84, 18.3, 60.0, 125.0, 5000.0)
        for dof in (1, 2, 3, 9, 10, 40)
    ]
    actual = evaluate_expression(
        spark,
        distributions.chi_square_tail("x", "k"),
        "x double, k int",
        [*cases, (0.0, 1), (None, 1)],
    )
    assert actual[:-2] == pytest.approx(
        [brute_force.chi_square_tail(*case) for case in cases], abs=1e-12
    )
    assert actual[-2:] == [1.0, None]


def test_slope_p_values_at_five_percent_critical_values(spark):
    critical_t = {
        1: 12.706205,
        2: 4.302653,
        3: 3.182446,
        10: 2.228139,
        29: 2.045230,
        1000: 1.962339,
    }
    rows = [(t * t / (t * t + dof), dof) for dof, t in critical_t.items()] + [
        (0.0, 5),
        (1.0, 5),
    ]
    actual = evaluate_expression(
        spark, distributions.slope_p_value("r2", "k"), "r2 double, k bigint", rows
    )
    assert actual == pytest.approx([0.05] * len(critical_t) + [1, 0], abs=1e-6)
