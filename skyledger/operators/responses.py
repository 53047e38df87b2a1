"""Exact single-feature sensitivity analysis for boosted tree models, computed over all rows.

A tree's output changes only at split thresholds, so it is enough to evaluate each interval (*step*) between them.
One pass over the leaves yields a row's response at every step. Input rows are never duplicated or shuffled: each task
emits one row of partial sums per step, so the input to the window functions below is bounded by the model size.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql import aggregate, array, double, string, with_columns
from skyledger.kernels.tree_responses import (
    TreeResponses,
    Steps,
    min_max_changes,
    compute_responses,
)
from skyledger.kernels.tree_shapley import Boxes
from skyledger.operators.grouped import as_lists, as_matrix
from skyledger.operators.importance import FeatureSwapper
from skyledger.operators.tree_explainer import TreeExplainer

_STEP_FIELDS = {
    "feature_name": "string",
    "step": "bigint",
    "low": "double",
    "high": "double",
}
_SUM_COLUMNS = (
    "n_all",
    "n_rows",
    "output",
    "loss",
    "change",
    "added_loss",
    "jump",
    "squared_jump",
    "local_jump",
)
STEP_TOTALS_SCHEMA = ", ".join(
    map(" ".join, (_STEP_FIELDS | dict.fromkeys(_SUM_COLUMNS, "double")).items())
)
RANGE_SCHEMA = "feature_name string, feature_value double, tolerance double, predicted double, lowest double, highest double"

# Maximum cells (rows x steps) a task holds in memory at once: 8 MB per array.
_MAX_CELLS_PER_CHUNK = 2**20


def _build_response_evaluator(
    model: TreeExplainer, rows: DataFrame
) -> tuple[Steps, Callable]:
    """Return the model's steps and an executor-side function that computes responses for points in chunks."""
    steps = Steps.of(model.boxes, len(model.features))
    intercept = model.intercept
    broadcast_model = rows.sparkSession.sparkContext.broadcast(
        (tuple(model.boxes), model.values)
    )
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(steps.feature))

    def evaluate_chunks(points: np.ndarray) -> Iterator[tuple[slice, TreeResponses]]:
        boxes, values = broadcast_model.value
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(points), chunk_size)
        ):
            responses = compute_responses(Boxes(*boxes), values, steps, points[chunk])
            yield chunk, responses._replace(outputs=responses.outputs + intercept)

    return steps, evaluate_chunks


def build_feature_swapper(model: TreeExplainer, rows: DataFrame) -> FeatureSwapper:
    """Build the model's ``FeatureSwapper``. Donor rows are encoded as step indices, one or two bytes per feature."""
    steps, evaluate_chunks = _build_response_evaluator(model, rows)
    features = np.arange(len(model.features))
    offsets = steps.feature.searchsorted(features)
    index_dtype = np.min_scalar_type(np.bincount(steps.feature).max())

    @F.arrow_udf("binary")
    def encode_steps(points: pa.Array) -> pa.Array:
        local_indices = (steps.holding(features, as_matrix(points)) - offsets).astype(
            index_dtype
        )
        return pa.array([row.tobytes() for row in local_indices], pa.binary())

    @F.arrow_udf("array<double>")
    def compute_changes(points: pa.Array, donors: pa.Array) -> pa.Array:
        local_indices = np.frombuffer(
            b"".join(donors.flatten().to_numpy(zero_copy_only=False)), index_dtype
        )
        donor_steps = (local_indices.reshape(-1, len(features)) + offsets).reshape(
            len(points), -1
        )
        deltas = [
            np.take_along_axis(responses.changes, donor_steps[chunk], 1)
            for chunk, responses in evaluate_chunks(as_matrix(points))
        ]
        return as_lists(np.vstack(deltas))

    return FeatureSwapper(encode_steps, compute_changes)


def compute_step_totals(
    model: TreeExplainer, rows: DataFrame, label_col: str
) -> DataFrame:
    """Compute the sums per feature and step for ``dependence_curves`` and ``compute_exact_permutation_importance``.

    Rows with a null ``label_col`` are ignored, and empty input gives an empty result. Totals of disjoint inputs are
    additive, so stored totals can be updated incrementally. Call ``runtime.repartition_for_compute`` first if the
    input has few partitions.
    """
    steps, evaluate_chunks = _build_response_evaluator(model, rows)
    step_ids = np.arange(len(steps.feature))
    local_indices = step_ids - steps.feature.searchsorted(steps.feature)
    feature_names = [model.features[feature] for feature in steps.feature]

    def sum_chunk(responses: TreeResponses, actual: np.ndarray) -> np.ndarray:
        row_steps = responses.own_steps[:, steps.feature]
        errors = (responses.outputs - actual)[:, None]
        jumps = np.diff(responses.changes, prepend=0) * (local_indices > 0)
        terms = {
            "n_all": np.ones_like(errors),
            "n_rows": row_steps == step_ids,
            "output": responses.outputs[:, None],
            "loss": errors**2,
            "change": responses.changes,
            "added_loss": responses.changes * (responses.changes + 2 * errors),
            "jump": jumps,
            "squared_jump": jumps**2,
            "local_jump": jumps
            * ((row_steps == step_ids) | (row_steps == step_ids - 1)),
        }
        return np.array(
            [
                np.broadcast_to(terms[name].sum(axis=0), len(step_ids))
                for name in _SUM_COLUMNS
            ]
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUM_COLUMNS), len(step_ids)))
        for batch in batches:
            for chunk, responses in evaluate_chunks(as_matrix(batch["point"])):
                sums += sum_chunk(responses, batch["actual"].to_numpy()[chunk])
        if sums.any():
            yield pa.record_batch(
                [feature_names, local_indices, steps.low, steps.high, *sums],
                [*_STEP_FIELDS, *_SUM_COLUMNS],
            )

    points_df = rows.selectExpr(
        f"{model.point} AS point", f"double({label_col}) AS actual"
    ).dropna(subset="actual")
    return aggregate(
        points_df.mapInArrow(sum_partition, STEP_TOTALS_SCHEMA),
        list(_STEP_FIELDS),
        {name: f"sum({name})" for name in _SUM_COLUMNS},
    )


def dependence_curves(totals_df: DataFrame) -> DataFrame:
    """Compute partial dependence and accumulated local effects (ALE) from ``compute_step_totals``.

    Returns one row per feature and zero-based ``step``. ``n_rows`` counts the rows in the interval
    (``low``, ``high``], where a null bound means unbounded.

    ``partial_dependence`` is the mean prediction with the feature set to the step's value in every row (Friedman
    2001). With correlated features, this evaluates the model on impossible inputs. ``local_effect`` avoids that by
    accumulating the mean prediction change of the rows on either side of each threshold, centred on 0 (Apley and Zhu
    2020). ``jump_deviation`` is the standard deviation, over all rows, of the prediction change from the previous
    step. It is 0 unless the feature interacts with others.
    """
    feature_window = "OVER (PARTITION BY feature_name)"
    ordered_window = "OVER (PARTITION BY feature_name ORDER BY step)"
    return with_columns(
        totals_df,
        {
            "local_jump": f"coalesce(try_divide(local_jump, n_rows + lag(n_rows) {ordered_window}), 0)"
        },
        {"accumulated": f"sum(local_jump) {ordered_window}"},
    ).selectExpr(
        "feature_name",
        "int(step) AS step",
        "nullif(low, double('-inf')) AS low",
        "nullif(high, double('inf')) AS high",
        "bigint(n_rows) AS n_rows",
        "(output + change) / n_all AS partial_dependence",
        f"accumulated - sum(accumulated * n_rows) {feature_window} / n_all AS local_effect",
        "sqrt(greatest(squared_jump / n_all - pow(jump / n_all, 2), 0)) AS jump_deviation",
    )


def compute_exact_permutation_importance(totals_df: DataFrame) -> DataFrame:
    """Compute ``baseline_mse`` and each feature's ``added_mse`` and ``error_ratio`` from ``compute_step_totals``.

    ``added_mse`` is the mean over all permutations of the feature, so it has no sampling error: each row is assigned
    each step in proportion to the step's frequency (Fisher et al. 2019). The ratio is permuted MSE over baseline MSE.
    It is 1 for an irrelevant feature and null if the baseline MSE is 0.
    """
    loss_exprs = {
        "baseline_mse": "max(loss / n_all)",
        "added_mse": "sum(n_rows / n_all * added_loss / n_all)",
    }
    ratio_expr = "1 + try_divide(added_mse, baseline_mse) AS error_ratio"
    return aggregate(totals_df, ["feature_name"], loss_exprs).selectExpr(
        "*", ratio_expr
    )


def compute_output_ranges(
    model: TreeExplainer,
    rows: DataFrame,
    passthrough_cols: Sequence[str],
    tolerances: Mapping[str, float],
) -> DataFrame:
    """Compute prediction bounds for each row and each feature in ``tolerances``.

    Returns ``passthrough_cols`` followed by the ``RANGE_SCHEMA`` columns. ``lowest`` and ``highest`` are the exact
    minimum and maximum prediction when only that feature varies within plus or minus its tolerance. Trees aren't
    monotonic, so evaluating only the endpoints could miss the extremes. A null feature value has no range.
    """
    if not tolerances or not all(tolerance >= 0 for tolerance in tolerances.values()):
        raise ValueError(
            "Name at least one feature, each with a tolerance of 0 or more."
        )
    steps, evaluate_chunks = _build_response_evaluator(model, rows)
    tolerance_by_index = {
        model.features.index(name): tolerance for name, tolerance in tolerances.items()
    }

    @F.arrow_udf("predicted double, lowest array<double>, highest array<double>")
    def compute_bounds(feature_vectors: pa.Array) -> pa.Array:
        points = as_matrix(feature_vectors)
        outputs = np.zeros(len(points))
        bounds = np.zeros((2, len(points), len(tolerance_by_index)))
        for chunk, responses in evaluate_chunks(points):
            outputs[chunk] = responses.outputs
            for i, (feature, tolerance) in enumerate(tolerance_by_index.items()):
                step_range = steps.holding(
                    feature, points[chunk, feature] + [[-tolerance], [tolerance]]
                )
                bounds[:, chunk, i] = responses.outputs + min_max_changes(
                    responses.changes, *step_range
                )
        return pa.StructArray.from_arrays(
            [outputs, *map(as_lists, bounds)], ["predicted", "lowest", "highest"]
        )

    bounds_df = rows.selectExpr(
        *passthrough_cols, f"{model.point} AS _point"
    ).withColumn("_found", compute_bounds("_point"))
    range_structs = (
        f"""struct({string(model.features[feature])} AS feature_name, _point[{feature}] AS feature_value,
            {double(tolerance)} AS tolerance, _found.predicted AS predicted,
            _found.lowest[{i}] AS lowest, _found.highest[{i}] AS highest)"""
        for i, (feature, tolerance) in enumerate(tolerance_by_index.items())
    )
    return bounds_df.selectExpr(*passthrough_cols, f"inline({array(range_structs)})")
