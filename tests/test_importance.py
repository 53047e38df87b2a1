"""Tests for permutation importance and Shapley values, using models with known analytical results."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.functions.sql import with_columns
from skyledger.operators import importance
from skyledger.operators.importance import Background
from skyledger.operators.sampling import add_random_row_number
from tests.support import to_pandas

FEATURES = ["a", "b", "unused"]


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    return np.random.default_rng(5).normal(size=(25_000, 3))


def create_features_df(spark, points: np.ndarray):
    return spark.createDataFrame(
        pa.table(
            {"id": np.arange(len(points)), **dict(zip(FEATURES, points.T, strict=True))}
        )
    )


def model(formula: str):
    return lambda df: with_columns(df, {"predicted": formula})


def test_linear_model_permutation_importance_is_twice_variance_share(spark, points):
    df = with_columns(
        create_features_df(spark, points[points[:, 0].argsort()]), {"y": "3 * a + b"}
    )
    actual = to_pandas(
        importance.compute_permutation_importance(
            df, ["id"], FEATURES, "y", model("3 * a + b")
        ),
        "feature_name",
    )
    assert list(actual.baseline_r2) == [1, 1, 1]
    assert list(actual.importance) == [
        pytest.approx(1.8, abs=0.04),
        pytest.approx(0.2, abs=0.01),
        0,
    ]


def test_shapley_values_of_an_additive_model_are_exact(spark, points):
    background_points = points[:16]
    samples = points[16:60]
    predictions = 3 * background_points[:, 0] + background_points[:, 1] ** 2
    background = Background(background_points, predictions, predictions.mean())
    shapley_df = importance.shapley_values(
        create_features_df(spark, samples),
        ["id"],
        FEATURES,
        background,
        model("3 * a + b * b"),
    )
    actual = to_pandas(shapley_df).pivot(index="id", columns="feature_name")
    assert actual.feature_value.to_numpy() == pytest.approx(samples)
    assert actual.contribution.a.to_numpy() == pytest.approx(
        3 * (samples[:, 0] - background_points[:, 0].mean())
    )
    assert actual.contribution.b.to_numpy() == pytest.approx(
        samples[:, 1] ** 2 - (background_points[:, 1] ** 2).mean()
    )
    assert set(actual.contribution.unused) == {0}


def test_shapley_values_split_an_interaction_evenly(spark, points):
    df = create_features_df(spark, points[:40])
    background = Background(np.zeros((16, 3)), np.zeros(16), 0.0)
    shapley_df = importance.shapley_values(
        df, ["id"], FEATURES, background, model("a * b")
    )
    actual = to_pandas(shapley_df).pivot(
        index="id", columns="feature_name", values="contribution"
    )
    assert actual.a.to_numpy() == pytest.approx(points[:40, 0] * points[:40, 1] / 2)
    assert actual.b.to_numpy() == pytest.approx(actual.a.to_numpy())


def test_shapley_values_with_per_row_backgrounds_sum_to_prediction_minus_base_value(
    spark, points
):
    predict = model("exp(a) + b")
    background = importance.sample_background(
        create_features_df(spark, points), ["id"], FEATURES, predict, size=4000
    )
    shapley_df = importance.shapley_values(
        create_features_df(spark, np.ones((300, 3))),
        ["id"],
        FEATURES,
        background,
        predict,
    )
    actual = to_pandas(shapley_df).pivot(
        index="id", columns="feature_name", values="contribution"
    )
    assert background.base_value == pytest.approx(
        np.mean(np.exp(points[:, 0]) + points[:, 1])
    )
    assert actual.sum(axis=1).to_numpy() == pytest.approx(
        np.e + 1 - background.base_value, abs=1e-9
    )
    assert (
        actual.b.nunique() > 100
        and actual.b.mean() == pytest.approx(1, abs=0.06)
        and set(actual.unused) == {0}
    )


def test_random_row_numbers_form_same_permutation_regardless_of_bucket_count(spark):
    df = spark.range(6000).selectExpr("id DIV 2 AS id", "id % 2 AS shuffle_no")
    single_bucket, multi_bucket = (
        to_pandas(
            add_random_row_number(df, ["id"], n, ["shuffle_no"]), "shuffle_no", "id"
        )
        for n in (1, 10**7)
    )
    first, second = multi_bucket.place.to_numpy().reshape(2, -1)
    assert single_bucket.equals(multi_bucket) and sorted(first) == sorted(
        second
    ) == list(range(3000))
    assert (
        np.abs(np.corrcoef([first, second, np.arange(3000)]) - np.eye(3)).max() < 0.06
    )
