"""Global anomaly detection across all series in a table."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.columns import EPSILON, SEED
from skyledger.functions.sql import aggregate, array, double, quote, with_columns
from skyledger.functions.stats import ticket
from skyledger.kernels import isolation
from skyledger.kernels.neighbours import DENSITY_GUARD, NEIGHBOURS
from skyledger.kernels.trees import Trees
from skyledger.operators.anomalies import CONTAMINATION
from skyledger.operators.frames import fingerprint_exprs
from skyledger.operators.grouped import as_lists, as_matrix
from skyledger.operators.neighbour_search import (
    SearchSettings,
    approximate_neighbours,
    recall_trials,
)
from skyledger.operators.quantiles import exact_quantiles
from skyledger.operators.sampling import add_random_row_number
from skyledger.operators.scaling import fill_with_medians, fit_scaler, standardize
from skyledger.runtime import (
    checkpoint,
    create_child_session,
    releasing_stages,
    repartition_for_compute,
    stage,
)

# Oversample by this factor so that random sampling does not leave a tree with too few points.
_OVERSAMPLING_FACTOR = 2
# The neighbour search materializes each step, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _assemble_points(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.selectExpr(*keys, f"{array(map(quote, measures))} AS point")


def _flag_highest(
    scored_df: DataFrame,
    score_col: str,
    flag_col: str,
    contamination: float,
    margin: float = 0.0,
) -> DataFrame:
    scored_df = checkpoint(scored_df)
    (cutoff,) = exact_quantiles(scored_df, score_col, [1 - contamination])
    return with_columns(
        scored_df, {flag_col: f"{score_col} > {double(cutoff)} + {double(margin)}"}
    )


def _fit_forest(points_df: DataFrame, keys: Sequence[str], n_rows: int) -> Trees | None:
    """Fit each tree in its own group on a uniform sample. Only the forest (about 1 MB) is collected to the driver."""
    pool_size = min(
        n_rows, _OVERSAMPLING_FACTOR * isolation.N_TREES * isolation.SAMPLE_SIZE
    )
    if pool_size == 0:
        return None
    pool_df = points_df.filter(f"{ticket(keys)} < {double(pool_size / n_rows)}")
    candidates_df = with_columns(
        pool_df,
        {"tree": f"explode(sequence(1, {isolation.N_TREES}))"},
        {"ticket": ticket([*keys, "tree"])},
    ).filter(
        f"ticket < {double(_OVERSAMPLING_FACTOR * isolation.SAMPLE_SIZE / pool_size)}"
    )

    def fit_tree(group: pa.Table) -> pa.Table:
        sample = as_matrix(group.sort_by("ticket")["point"])[: isolation.SAMPLE_SIZE]
        tree = isolation.build_forest(
            sample[None], np.random.default_rng([SEED, group["tree"][0].as_py()])
        )
        return pa.table(
            {
                "tree": group["tree"][:1],
                **{name: as_lists(values) for name, values in tree._asdict().items()},
            }
        )

    output_schema = (
        "tree int, feature array<bigint>, threshold array<double>, leaf array<double>"
    )
    trees_df = (
        repartition_for_compute(candidates_df.select("tree", "ticket", "point"), "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, output_schema)
    )
    forest = trees_df.toArrow().sort_by("tree")
    return Trees(*(as_matrix(forest[name]) for name in Trees._fields))


def isolation_forest(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Compute ``if_score`` and ``if_anomaly`` for every row using one forest. ``keys`` must uniquely identify rows.

    Scoring is map-side and needs no shuffle. Splits are uniform within a measure's range, so standardizing
    would not change the scores and is skipped to save a pass over the data.
    """
    points_df = _assemble_points(fill_with_medians(df, measures), keys, measures)
    n_rows = df.count()
    forest = _fit_forest(points_df, keys, n_rows)

    @F.arrow_udf("double")
    def score_points(points: pa.Array) -> pa.Array:
        return pa.array(
            isolation.scores(
                forest, as_matrix(points), min(isolation.SAMPLE_SIZE, n_rows)
            )
        )

    scored_df = points_df.select(*keys, score_points("point").alias("if_score"))
    return _flag_highest(scored_df, "if_score", "if_anomaly", contamination)


def compute_lof_scores(neighbourhoods_df: DataFrame) -> DataFrame:
    """Compute ``lof_score`` for each point returned by ``approximate_neighbours``, using two joins on the edge list."""
    edges_df = neighbourhoods_df.selectExpr("point_id", "inline(neighbours)")
    k_distances_df = neighbourhoods_df.selectExpr(
        "point_id AS neighbour_id", "array_max(neighbours.distance) AS radius"
    )
    density_agg = {
        "density": f"1 / ({DENSITY_GUARD} + avg(greatest(distance, radius)))"
    }
    densities_df = stage(
        aggregate(
            edges_df.join(k_distances_df, "neighbour_id"), ["point_id"], density_agg
        )
    )
    neighbour_densities_df = edges_df.join(
        densities_df.withColumnRenamed("point_id", "neighbour_id"), "neighbour_id"
    )
    joined_df = aggregate(
        neighbour_densities_df, ["point_id"], {"density_around": "avg(density)"}
    ).join(densities_df, "point_id")
    return joined_df.selectExpr("point_id", "density_around / density AS lof_score")


def approximate_local_outliers(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    contamination: float = CONTAMINATION,
    search_settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Estimate ``lof_score`` and ``lof_anomaly`` for every row. The result is empty for fewer than two input rows.

    Identical rows are deduplicated into one point with a count before the search, so they cannot skew a cell.
    """
    with releasing_stages(df.sparkSession):
        fingerprinted_df, point_ids_df, points_df = _deduplicate_points(df, measures)
        point_scores_df = stage(
            compute_lof_scores(
                approximate_neighbours(points_df, NEIGHBOURS, search_settings)
            )
        ).join(point_ids_df, "point_id")
        scored_df = fingerprinted_df.join(
            point_scores_df, point_ids_df.drop("point_id").columns
        ).select(*keys, "lof_score")
        return _flag_highest(
            scored_df, "lof_score", "lof_anomaly", contamination, margin=EPSILON
        )


def local_outlier_recall(
    df: DataFrame,
    measures: Sequence[str],
    search_settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Measure the recall of the neighbour search in ``approximate_local_outliers``, as reported by ``recall_trials``."""
    with releasing_stages(df.sparkSession):
        return recall_trials(
            _deduplicate_points(df, measures)[2], NEIGHBOURS, search_settings
        )


def _deduplicate_points(
    df: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the imputed rows with fingerprints, a fingerprint-to-``point_id`` mapping, and the standardized points."""
    # Fingerprint the unscaled values because, unlike the fitted scaler, they don't depend on summation order.
    imputed_df = fill_with_medians(df, measures)
    fingerprint_cols = fingerprint_exprs(imputed_df, measures)
    fingerprinted_df = with_columns(imputed_df, fingerprint_cols)
    session = create_child_session(df.sparkSession, _SHUFFLE_CLEANUP_CONF)
    distinct_df = stage(
        aggregate(
            fingerprinted_df,
            [*fingerprint_cols, *map(quote, measures)],
            {"copies": "count(*)"},
        ),
        session,
    )
    numbered_df = add_random_row_number(
        distinct_df, list(fingerprint_cols), distinct_df.count()
    )
    numbered_df = stage(numbered_df.withColumnRenamed("place", "point_id"))
    points_df = _assemble_points(
        standardize(numbered_df, fit_scaler(fingerprinted_df, measures)),
        ["point_id", "copies"],
        measures,
    )
    return (
        fingerprinted_df,
        numbered_df.select("point_id", *fingerprint_cols),
        points_df,
    )
