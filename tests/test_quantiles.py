import numpy as np
import pyarrow as pa
import pytest

from skyledger.operators.cleaning import fit_numeric_rules
from skyledger.operators.quantiles import column_quantiles, exact_quantiles

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.95, 1]


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng, size = np.random.default_rng(1), 6000
    return {
        "readings": rng.normal(15, 8, size).round(1),
        "narrow": 1 + rng.random(size) * 1e-11,
        "huge range": rng.choice([-1, 1], size) * 10 ** rng.uniform(-30, 30, size),
        "one hot value": np.where(rng.random(size) < 0.4, 0.3, rng.random(size)),
        "with.nan": np.where(rng.random(size) < 0.5, np.nan, rng.lognormal(9, 2, size)),
        "integers": rng.integers(-(10**6), 10**6, size),
    }


def test_quantiles_are_exact_for_any_distribution(spark, columns):
    result = column_quantiles(
        spark.createDataFrame(pa.table(columns)), list(columns), PROBABILITIES
    )
    for name, values in columns.items():
        quantiles = [
            result[name].quantile(probability) for probability in PROBABILITIES
        ]
        assert quantiles == pytest.approx(
            np.nanquantile(values, PROBABILITIES), rel=1e-15, abs=0
        ), name


def test_approximate_quantiles_are_within_rank_tolerance(spark, columns):
    result = column_quantiles(
        spark.createDataFrame(pa.table(columns)),
        list(columns),
        PROBABILITIES,
        tolerance=0.02,
    )
    for name, values in columns.items():
        for probability in PROBABILITIES:
            low, high = np.nanquantile(
                values, np.clip([probability - 0.02, probability + 0.02], 0, 1)
            )
            assert low <= result[name].quantile(probability) <= high, name


def test_quantiles_of_single_value_and_empty_columns(spark):
    df = spark.createDataFrame(
        pa.table({"one": [None, 2.5], "none": [None, float("nan")]})
    )
    assert exact_quantiles(df, "one", [0.25, 0.5]) == [2.5, 2.5]
    assert exact_quantiles(df, "none", [0.25, 0.5]) == [None, None]
    assert exact_quantiles(df.limit(0), "one", [0.5]) == [None]


def test_iqr_fences_fitted_on_raw_data_match_imputed_and_clipped_data(spark):
    rng, size = np.random.default_rng(2), 24
    columns = {
        f"with_{n_missing}_missing": np.where(
            np.arange(size) < n_missing, np.nan, rng.normal(0, 1, size)
        )
        for n_missing in range(size)
    }
    rules = fit_numeric_rules(
        spark.createDataFrame(pa.table(columns)),
        dict.fromkeys(columns, (-0.4, 2)),
        columns,
    )
    for name, values in columns.items():
        cleaned = np.clip(np.nan_to_num(values, nan=np.nanmedian(values)), -0.4, 2)
        q1, median, q3 = np.quantile(cleaned, [0.25, 0.5, 0.75])
        expected = [
            np.nanmedian(values),
            q1 - 3 * (q3 - q1),
            q3 + 3 * (q3 - q1),
            median,
        ]
        assert [
            rules[name].fill,
            *rules[name].fences,
            rules[name].replacement,
        ] == pytest.approx(expected), name
