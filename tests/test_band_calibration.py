"""Calibration tests using bands with known defects on standard normal data, whose true 80% interval is +/-1.28."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from skyledger.operators.band_calibration import judge_coverage, recalibrate
from skyledger.panel import Panel
from skyledger.plans.evaluation import band_coverage_audit
from tests.support import day, to_pandas

BANDS = Panel(("name",), "date", "actual")
N_DAYS = 1500
NOISE = np.random.default_rng(5).normal(size=N_DAYS)


def compute_bands(spark, **series: tuple):
    """Build a DataFrame of zero-centered bands from one ``(actual, half_width)`` pair per series."""
    series_frames = [
        pd.DataFrame(
            {
                "name": name,
                "date": map(day, range(len(actual))),
                "actual": actual,
                "band_high": half_width,
            }
        )
        for name, (actual, half_width) in series.items()
    ]
    rows = pd.concat(series_frames, ignore_index=True)
    return spark.createDataFrame(pa.table(rows.assign(band_low=-rows.band_high)))


def test_recalibration_achieves_nominal_coverage(spark):
    drifting = NOISE * np.linspace(1, 9, N_DAYS)
    miscalibrated_df = compute_bands(
        spark,
        narrow=(NOISE, 0.3),
        wide=(NOISE, 5.0),
        point=(NOISE, 0.0),
        drifting=(drifting, 1.28),
    )
    rows = to_pandas(recalibrate(miscalibrated_df, BANDS)).dropna()
    assert rows.actual.between(rows.calibrated_low, rows.calibrated_high).groupby(
        rows.name
    ).mean().to_dict() == {
        name: pytest.approx(0.8, abs=0.02)
        for name in ("narrow", "wide", "point", "drifting")
    }
    assert (rows.calibrated_low <= rows.calibrated_high).all() and len(rows) == 4 * (
        N_DAYS - 4
    )


def test_margin_uses_prior_non_null_days_and_never_inverts_band(spark):
    bands_df = compute_bands(
        spark, one=([1.0, np.nan, 3.0, 99.0, 0.0], [10.0, 10.0, 10.0, 2.0, 10.0])
    )
    calibrated_df = recalibrate(bands_df, BANDS, percent=50, rows=2).orderBy("date")
    assert [
        tuple(row)
        for row in calibrated_df.select(
            "n_earlier", "margin", "calibrated_high"
        ).collect()
    ] == [
        (0, None, None),
        (1, -9, 1),
        (1, -9, 1),
        (1, -7, 0),
        (2, 97, 107),
    ]


def test_distinguishes_miscalibration_from_clustered_misses(spark):
    clustered, periodic = (
        np.resize(cycle, N_DAYS)
        for cycle in ([0.0] * 40 + [2.0] * 10, [0.0] * 4 + [2.0])
    )
    bands_df = compute_bands(
        spark,
        right=(NOISE, 1.28),
        narrow=(NOISE, 0.9),
        spells=(clustered, 1.0),
        turns=(periodic, 1.0),
    )
    result = to_pandas(judge_coverage(bands_df, BANDS)).set_index("name")
    assert list(result.index[result.is_miscalibrated]) == ["narrow"]
    assert list(result.index[result.misses_in_spells]) == ["spells"]
    assert result.interval_score["right"] < result.interval_score["narrow"]


def test_days_separated_by_gap_are_not_counted_as_consecutive(spark):
    (result,) = judge_coverage(
        compute_bands(spark, one=([0.0, 0.0, np.nan, 3.0, 3.0], 1.0)), BANDS, percent=50
    ).collect()
    assert result[1:7] == pytest.approx((4, 0.5, 2, 6, 0, 4 * math.log(2)))


@pytest.mark.parametrize("operator", [recalibrate, judge_coverage])
def test_rejects_100_percent_coverage(spark, operator):
    with pytest.raises(ValueError, match="percent"):
        operator(compute_bands(spark, one=([0.0], 1.0)), BANDS, percent=100)


def test_audit_shuffles_once_and_handles_empty_log(spark, empty_dir):
    audit = band_coverage_audit(spark, empty_dir)
    assert (
        audit._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        and audit.isEmpty()
    )
