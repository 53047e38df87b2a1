"""Tests for the physical plan properties that determine job performance on large tables."""

import re

import pytest

from skyledger.operators import ensembles
from skyledger.panel import FORECASTS
from skyledger.plans import (
    cleaning,
    exploration,
    features,
)
from skyledger.sources.tables import read_table


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job) -> str:
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", [cleaning.daily_location_means])
def test_skewed_locations_are_partially_aggregated_before_shuffle(plan_of, job):
    nodes = steps(plan_of(job))
    assert nodes[nodes.index("Exchange") - 1] == "HashAggregate"


def test_ensemble_comparison_shuffles_forecasts_once_then_only_aggregated_errors(
    plan_of,
):
    nodes = steps(
        plan_of(
            lambda *args: ensembles.compare_ensembles(
                read_table(*args, "forecast_log"), FORECASTS
            )
        )
    )
    error_agg_index = nodes.index("HashAggregate", nodes.index("ArrowEvalPython"))
    assert (
        nodes.count("Scan"),
        nodes[:error_agg_index].count("Exchange"),
        nodes.count("Exchange"),
    ) == (1, 1, 3)


def test_correlation_matrix_aggregates_before_exploding_pairs(plan_of):
    nodes = steps(plan_of(exploration.measure_correlation_matrix))
    assert nodes.count("Scan") == 1 and nodes.index("Generate") > nodes.index(
        "Exchange"
    ) > nodes.index("HashAggregate")
