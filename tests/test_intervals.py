import numpy as np
import pytest

from skyledger.kernels.boosting import BoostingSettings
from skyledger.plans import station_forecasts
from tests.support import day, make_station_rows, table, write_tables


def forecasts(spark, calibration_errors):
    """Build a forecast log that always predicts 10, with training errors of -1 and +1 and one test day."""
    actuals = [9.0, 11.0, *(10 + error for error in calibration_errors), 50.0]
    phases = ["train", "train", *["calibration"] * len(calibration_errors), "test"]
    base_row = {"series_id": 1, "model_name": "m", "predicted": 10.0}
    rows = [
        base_row | {"target_date": day(t), "phase": phases[t], "actual": actuals[t]}
        for t in range(len(phases))
    ]
    return table(spark, "forecast_log", rows)


def test_calibrated_boosted_interval_does_not_score_training_rows(
    spark, tmp_path, monkeypatch
):
    def fake_predict(_, df):
        return df.selectExpr(
            "*",
            "IF(phase = 'train', raise_error('a training row'), lag_1) AS predicted",
        )

    input_dir = write_tables(
        tmp_path, station_days=make_station_rows(1, np.sin(np.arange(230)).tolist())
    )
    monkeypatch.setattr(station_forecasts, "predict", fake_predict)
    intervals = station_forecasts.boosted_quantile_band(
        spark, input_dir, BoostingSettings(trees=1)
    ).collect()
    assert len(intervals) == 40 and all(
        row.band_low < row.predicted < row.band_high for row in intervals
    )
