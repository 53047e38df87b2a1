"""Model-agnostic explanations: permutation importance and Shapley values.

Both methods generate perturbed copies of each row, score them in one pass and aggregate. The copies exist only
inside the task that scores them; they are never shuffled or persisted.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.columns import EPSILON, SEED
from skyledger.functions.sql import aggregate, array, double, string, with_columns
from skyledger.operators.sampling import add_random_row_number, deterministic_sample
from skyledger.runtime import checkpoint, repartition_for_compute
from skyledger.sources.literals import create_local_dataframe

# Adds a ``predicted`` column to a DataFrame that has the model's feature columns.
Predictor = Callable[[DataFrame], DataFrame]

SHUFFLES = 10
BACKGROUND_ROWS, WALKS = 8192, 16


class Background(NamedTuple):
    """A sample of training rows with their predictions, and the mean prediction of all training rows."""

    points: np.ndarray
    predictions: np.ndarray
    base_value: float


class FeatureSwapper(NamedTuple):
    """Model-specific hooks for scoring a row with one feature replaced by a donor row's value.

    ``lend(point)`` extracts the data needed from a donor row. ``changes(point, donors)`` returns the prediction delta
    of each swap, ordered by entry of the ``donors`` array and then by feature.
    """

    lend: Callable[[str], Column]
    changes: Callable[[str, str], Column]


def _feature_array_sql(features: Sequence[str]) -> str:
    return array(f"double({name})" for name in features)


def rank_features(
    scores_df: DataFrame, score_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``importance_rank`` by descending score, breaking ties by name. Each window holds one row per feature."""
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    rank_expr = f"row_number() OVER ({partition_clause} ORDER BY {score_col} DESC, feature_name)"
    return with_columns(scores_df, {"importance_rank": rank_expr})


def compute_permutation_importance(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label_col: str,
    predict: Predictor,
    n_repeats: int = SHUFFLES,
    swaps: FeatureSwapper | None = None,
) -> DataFrame:
    """Compute each feature's ``importance`` as the drop in R squared from ``baseline_r2`` when it is permuted.

    Each repeat is a uniform permutation of the whole table: rows are numbered in two random orders and joined on row
    number to pair each with a donor row. If the model provides ``swaps``, all perturbed copies of a row are
    scored together.
    """
    scored_df = predict(repartition_for_compute(rows, *keys)).selectExpr(
        *keys,
        label_col,
        "predicted",
        f"{_feature_array_sql(features)} AS own",
        f"pow({label_col} - predicted, 2) AS own_loss",
    )
    scored_df = checkpoint(scored_df)
    n_rows, variance = rows.selectExpr(
        "count(*)", f"IF(min({label_col}) < max({label_col}), var_pop({label_col}), 0D)"
    ).first()
    donor_values_df = scored_df.select(
        *keys, (swaps.lend("own") if swaps else F.col("own")).alias("other")
    )
    donors_df = with_columns(
        donor_values_df, {"shuffle_no": f"explode(sequence(1, {n_repeats}))"}
    )
    donors_df = repartition_for_compute(
        add_random_row_number(donors_df, keys, n_rows, within=["shuffle_no"]).select(
            "place", "other"
        ),
        "place",
    )
    recipients_df = repartition_for_compute(
        add_random_row_number(scored_df, keys, n_rows), "place"
    )
    if swaps:
        paired_df = recipients_df.join(
            aggregate(donors_df, ["place"], {"others": "collect_list(other)"}), "place"
        )
        perturbed_df = with_columns(
            paired_df.select(
                label_col,
                "predicted",
                "own_loss",
                F.posexplode(swaps.changes("own", "others")),
            ),
            {"slot": f"pos % {len(features)}", "predicted": "predicted + col"},
        )
    else:
        perturbed_df = predict(
            with_columns(
                recipients_df.drop("predicted").join(donors_df, "place"),
                {"slot": f"explode(sequence(0, {len(features) - 1}))"},
                {
                    name: f"IF(slot = {i}, other[{i}], own[{i}])"
                    for i, name in enumerate(features)
                },
            )
        )
    loss_exprs = {
        "own_loss": "avg(own_loss)",
        "added_loss": f"avg(pow({label_col} - predicted, 2) - own_loss)",
    }
    return aggregate(perturbed_df, ["slot"], loss_exprs).selectExpr(
        f"{array(map(string, features))}[slot] AS feature_name",
        f"1 - try_divide(max(own_loss) OVER (), {double(variance)}) AS baseline_r2",
        f"coalesce(try_divide(added_loss, {double(variance)}), 0D) AS importance",
    )


def sample_background(
    train_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    predict: Predictor,
    size: int = BACKGROUND_ROWS,
) -> Background:
    """Sample up to ``size`` training rows as the Shapley background dataset, or return zeros if there are none."""
    sample_df = deterministic_sample(train_df.select(*keys, *features), size, keys)
    scored = predict(sample_df).selectExpr("predicted", *features).toArrow()
    if not len(scored):
        return Background(np.zeros((1, len(features))), np.zeros(1), 0.0)
    matrix = np.column_stack(
        scored.sort_by([(name, "ascending") for name in scored.column_names]).columns
    )
    # Round so that the result does not depend on floating-point summation order.
    mean = round(predict(train_df).agg(F.avg("predicted")).first()[0], 9)
    return Background(
        matrix[:, 1:], matrix[:, 0], float(np.clip(mean, matrix[0, 0], matrix[-1, 0]))
    )


def _draw_stratified_samples(
    background: Background, sample_size: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Draw samples of background row indices, with weights that make each sample's mean prediction equal the base value.

    Each sample has one row per prediction stratum, and at least one from each side of the base value.
    """
    predictions = background.predictions
    base_value = background.base_value
    n_samples = max(1, len(predictions) // sample_size)
    sorted_indices = predictions.argsort(kind="stable")

    def sample_strata(indices: np.ndarray, n_strata: int) -> np.ndarray:
        within = rng.permuted(np.tile(np.arange(n_samples)[:, None], n_strata), axis=0)
        return indices[
            (
                (np.arange(n_strata) + (within + 0.5) / n_samples)
                / n_strata
                * len(indices)
            ).astype(int)
        ]

    low, high = np.split(
        sorted_indices, [np.count_nonzero(predictions <= base_value + EPSILON)]
    )
    if not (len(low) and len(high)):
        return sample_strata(sorted_indices, sample_size), np.full(
            (n_samples, sample_size), 1 / sample_size
        )
    n_low = int(
        np.clip(round(sample_size * len(low) / len(sorted_indices)), 1, sample_size - 1)
    )
    low, high = sample_strata(low, n_low), sample_strata(high, sample_size - n_low)
    low_mean, high_mean = (
        predictions[side].mean(axis=1, keepdims=True) for side in (low, high)
    )
    high_weight = (base_value - low_mean) / (high_mean - low_mean)
    weights = np.where(
        np.arange(sample_size) < n_low,
        (1 - high_weight) / n_low,
        high_weight / (sample_size - n_low),
    )
    return np.hstack([low, high]), weights


def _sample_permutations(background: Background, n_permutations: int) -> list[tuple]:
    """Return each permutation's sample ID, weight and background row, and the step at which each feature is swapped in.

    Every second permutation reverses the previous one (antithetic sampling), which cancels much of the sampling error.
    """
    rng = np.random.default_rng(SEED)
    n_features = background.points.shape[1]
    row_indices, weights = _draw_stratified_samples(background, n_permutations, rng)
    permutations, swap_steps = [], None
    for sample_id, i in np.ndindex(row_indices.shape):
        swap_steps = (
            n_features - 1 - swap_steps if i % 2 else rng.permutation(n_features)
        )
        permutations.append(
            (
                sample_id,
                weights[sample_id, i],
                background.points[row_indices[sample_id, i]],
                swap_steps,
            )
        )
    return permutations


def shapley_values(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    background: Background,
    predict: Predictor,
    n_permutations: int = WALKS,
) -> DataFrame:
    """Estimate each feature's ``contribution`` to each prediction by permutation sampling (Strumbelj and Kononenko 2014).

    Each row draws ``n_permutations`` background rows (at least two) and swaps its values into each, one feature at a time.
    The marginal contributions telescope, so a row's contributions sum exactly to ``predicted - base_value``.
    """
    n_features = len(features)
    permutations = _sample_permutations(background, n_permutations)
    permutations_df = create_local_dataframe(
        rows.sparkSession,
        permutations,
        "team long, weight double, borrowed array<double>, turns array<long>",
    )
    sample_id_expr = f"pmod(xxhash64({SEED}, {', '.join(keys)}), {len(permutations) // n_permutations}) AS team"
    features_df = repartition_for_compute(
        rows.selectExpr(
            *keys, f"{_feature_array_sql(features)} AS own", sample_id_expr
        ),
        *keys,
    )
    perturbed_df = with_columns(
        features_df.join(F.broadcast(permutations_df), "team"),
        {"stop": f"explode(sequence(0, {n_features}))"},
        {
            name: f"IF(turns[{i}] < stop, own[{i}], borrowed[{i}])"
            for i, name in enumerate(features)
        },
    )
    contribution_template = "sum(CASE stop - turns[{0}] WHEN 1 THEN 1 WHEN 0 THEN -1 END * weight * predicted)"
    agg_exprs = {
        "prediction": f"max(IF(stop = {n_features}, predicted, NULL))",
        "contributions": array(map(contribution_template.format, range(n_features))),
    }
    contributions_df = aggregate(
        predict(perturbed_df), [*keys, "own"], agg_exprs
    ).selectExpr("*", "posexplode(own) AS (slot, value)")
    return contributions_df.selectExpr(
        *keys,
        f"{array(map(string, features))}[slot] AS feature_name",
        "value AS feature_value",
        "prediction AS predicted",
        f"{double(background.base_value)} AS base_value",
        "contributions[slot] AS contribution",
    )


def mean_absolute_contributions(shapley_df: DataFrame) -> DataFrame:
    """Compute each feature's ``score`` as its mean absolute contribution in the output of ``shapley_values``."""
    return aggregate(shapley_df, ["feature_name"], {"score": "avg(abs(contribution))"})


def top_feature_dependence(
    shapley_df: DataFrame, ranking_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the top-ranked feature's value and contribution for every row."""
    top_feature = (
        ranking_df.filter("importance_rank = 1")
        .selectExpr("max(feature_name)")
        .scalar()
    )
    return shapley_df.filter(shapley_df.feature_name == top_feature).select(
        *keys, "feature_name", "feature_value", "contribution"
    )
