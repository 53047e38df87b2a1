"""Tests that jobs with a reference SQL query return the same rows as that query."""

import pytest

from skyledger.plans import (
    features,
    regional,
    regional_sql,
)
from skyledger.streaming import forecasts
from tests.support import assert_same_rows, run_sql


def test_map_points_match_sql_and_are_labelled(spark, any_dir):
    points = regional.location_map_points(spark, any_dir).toArrow()
    assert_same_rows(
        points.drop_columns("label"),
        run_sql(regional_sql.UNLABELLED_MAP_POINTS, any_dir),
    )
    for point in points.to_pylist():
        name, temp_text = point["label"].removesuffix("°C").split("<br>Avg Temp: ")
        assert name == point["location_name"]
        assert temp_text[-2] == "." and float(temp_text) == pytest.approx(
            point["mean_temp"], abs=0.05 + 1e-9
        )
