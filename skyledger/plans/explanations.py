"""Feature importance and explainability jobs for the boosted models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.columns import DATE_COL, STATION_COL, TEMPERATURE_COL
from skyledger.kernels.boosting import BoostingSettings
from skyledger.kernels.tree_shapley import MAX_SLOTS
from skyledger.operators import boosted, forecasting, importance, responses
from skyledger.operators.features import FORECAST_FEATURES, build_supervised_dataset
from skyledger.operators.frames import create_empty_frame, union_all
from skyledger.operators.tree_explainer import (
    INTERACTION_COLUMNS,
    TreeExplainer,
    leaf_paths,
    rank_interactions,
)
from skyledger.panel import STATIONS, WORLD
from skyledger.plans.cleaning import load_world_series
from skyledger.plans.global_forecasts import (
    BOOSTED,
    BOOSTED_LARGE_LEAF,
    fit_on_training_split,
)
from skyledger.plans.station_forecasts import (
    BOOSTED_MODEL,
    NetworkModel,
    train_or_load_network_model,
)
from skyledger.runtime import checkpoint, run_in_parallel, repartition_for_compute
from skyledger.sources.literals import create_local_dataframe
from skyledger.sources.outputs import OutputFolder
from skyledger.sources.tables import read_table

_IMPORTANCE_SCHEMA = "method_name string, feature_name string, score double"
_DEPENDENCE_SCHEMA = (
    f"{DATE_COL} date, feature_name string, feature_value double, contribution double"
)
_EXPLANATION_SCHEMA = (
    "feature_name string, feature_value double, predicted double, base_value double, contribution double, "
    "contribution_rank int"
)
_LAG_ROLLING_FEATURES = [
    name for name in FORECAST_FEATURES if name.startswith(("lag_", "rolling_"))
]


def _get_first_boosted_parameters(
    world_df: DataFrame, fits: DataFrame | None
) -> dict[str, list[float]] | None:
    """Return the parameters of the first successfully fitted boosted model, fitting on demand if ``fits`` is None."""
    for model in (BOOSTED, BOOSTED_LARGE_LEAF):
        candidates = fit_on_training_split(world_df, model) if fits is None else fits
        successful_fits = (
            candidates.filter(f"model_name = '{model.name}' AND failure IS NULL")
            .select("parameters")
            .collect()
        )
        if successful_fits:
            return successful_fits[0].parameters
    return None


def run_importance(
    world_df: DataFrame, output: OutputFolder, fits: DataFrame | None = None
) -> DataFrame:
    """Write and return three feature importance rankings for the global boosted model; empty if there is no model."""
    parameters = _get_first_boosted_parameters(world_df, fits)
    if parameters is None:
        output.write_report(
            "top_feature_dependence",
            create_local_dataframe(output.spark, [], _DEPENDENCE_SCHEMA),
        )
        empty_df = create_local_dataframe(
            output.spark, [], f"{_IMPORTANCE_SCHEMA}, importance_rank int"
        )
        return output.write_report("feature_importance", empty_df)
    predict = partial(forecasting.score_rows, BOOSTED, parameters)
    dataset = checkpoint(build_supervised_dataset(world_df, WORLD))
    train_df = dataset.filter("phase = 'train'")
    test_df = dataset.filter("phase = 'test'")

    def compute_shapley_values() -> DataFrame:
        return checkpoint(
            TreeExplainer.from_parameters(
                parameters, FORECAST_FEATURES, train_df
            ).explain(test_df, [DATE_COL])
        )

    def compute_permutation_scores() -> DataFrame:
        return checkpoint(
            importance.compute_permutation_importance(
                test_df, [DATE_COL], FORECAST_FEATURES, TEMPERATURE_COL, predict
            )
        )

    shapley_values, permutation_scores = run_in_parallel(
        output.spark, compute_shapley_values, compute_permutation_scores
    )
    gains = dict(zip(FORECAST_FEATURES, parameters["gain"], strict=True))
    total_gain = sum(gains.values()) or 1.0
    scores = [
        create_local_dataframe(
            output.spark,
            [("gain", name, gain / total_gain) for name, gain in gains.items()],
            _IMPORTANCE_SCHEMA,
        ),
        permutation_scores.selectExpr(
            "'permutation' AS method_name", "feature_name", "importance AS score"
        ),
        importance.mean_absolute_contributions(shapley_values).selectExpr(
            "'shapley' AS method_name", "*"
        ),
    ]
    ranked_df = importance.rank_features(
        union_all(scores), "score", within=["method_name"]
    )
    rankings = output.write_report(
        "feature_importance", ranked_df, ["method_name", "importance_rank"]
    )
    dependence = importance.top_feature_dependence(
        shapley_values, rankings.filter("method_name = 'shapley'"), [DATE_COL]
    )
    output.write_report("top_feature_dependence", dependence, [DATE_COL])
    return rankings


def feature_importance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the global boosted model's features by split gain, permutation importance and exact Shapley values."""
    return run_importance(
        load_world_series(spark, data_dir, TEMPERATURE_COL),
        OutputFolder(spark, output_dir),
    )


def _save_network_model(network: NetworkModel, output: OutputFolder) -> str:
    output.save_model(BOOSTED_MODEL, network.model)
    return output.path


def network_gain_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the all-station boosted model's features by split gain (reduction in squared error)."""
    output = OutputFolder(spark, output_dir)
    model_dir = model_dir or _save_network_model(
        train_or_load_network_model(spark, data_dir, settings), output
    )
    model_path = OutputFolder(spark, model_dir).model_path(BOOSTED_MODEL)
    ranked_df = importance.rank_features(
        boosted.split_gains(spark, model_path, FORECAST_FEATURES), "importance"
    )
    return output.write_report(
        "network_gain_importance", ranked_df, ["importance_rank"]
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the all-station boosted model's features by the drop in test R squared when each is permuted."""
    network = train_or_load_network_model(spark, data_dir, settings, model_dir)
    feature_swapper = None
    if (
        network.model is not None
        and network.model.stages[-1].getMaxDepth() <= MAX_SLOTS
    ):
        model_folder = OutputFolder(
            spark, model_dir or _save_network_model(network, OutputFolder(spark))
        )
        feature_swapper = responses.build_feature_swapper(
            _load_explainer(model_folder, FORECAST_FEATURES), network.tests
        )
    permutation_scores = importance.compute_permutation_importance(
        network.tests,
        STATIONS.row_key,
        FORECAST_FEATURES,
        TEMPERATURE_COL,
        network.predict,
        swaps=feature_swapper,
    )
    return importance.rank_features(permutation_scores, "importance")


def _load_explainer(
    model_folder: OutputFolder, features: Sequence[str]
) -> TreeExplainer:
    nodes = boosted.saved_nodes(
        model_folder.spark, model_folder.model_path(BOOSTED_MODEL)
    )
    return TreeExplainer.from_paths(leaf_paths(nodes), features)


def explain_with_saved_model(
    rows: DataFrame,
    keys: Sequence[str],
    model_dir: str,
    background: DataFrame | None = None,
) -> DataFrame:
    """Compute exact Shapley values for ``rows`` using the boosted model saved under ``model_dir``.

    ``rows`` must contain the model's feature columns. The baseline is the full ``background`` dataset or, if omitted,
    the training row counts saved with each node. Returns an empty DataFrame if the saved model has no trees.
    """
    model_folder = OutputFolder(rows.sparkSession, model_dir)
    model = model_folder.load_model(BOOSTED_MODEL)
    if model is None:
        return create_empty_frame(rows.select(*keys), _EXPLANATION_SCHEMA)
    explainer = _load_explainer(model_folder, model.stages[0].getInputCols())
    if background is not None:
        explainer = explainer.against(repartition_for_compute(background, *keys))
    shapley_values = explainer.explain(
        boosted.predict(model, repartition_for_compute(rows, *keys)),
        [*keys, "predicted"],
    )
    return shapley_values.select(*keys, *StructType.fromDDL(_EXPLANATION_SCHEMA).names)


def explain_saved_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Return each feature's exact Shapley value and rank for every station's next-day forecast.

    Trains and saves the model first unless ``model_dir`` is given. The explanation itself needs no training data.
    """
    model_dir = model_dir or _save_network_model(
        train_or_load_network_model(spark, data_dir, settings),
        OutputFolder(spark, output_dir),
    )
    next_day_df = boosted.next_day_rows(
        read_table(spark, data_dir, "station_days"), STATIONS
    )
    shapley_values = explain_with_saved_model(next_day_df, STATIONS.row_key, model_dir)
    return shapley_values.selectExpr(
        STATION_COL,
        "feature_name",
        f"{DATE_COL} AS target_date",
        *shapley_values.columns[3:],
    )


def shapley_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Write and return exact Shapley values for every holdout prediction of the all-station boosted model.

    The full training set is the background dataset, so the base value is the model's mean training prediction.
    """
    output = OutputFolder(spark, output_dir)
    network = train_or_load_network_model(spark, data_dir, settings, model_dir)
    keys = STATIONS.row_key
    shapley_values = explain_with_saved_model(
        network.tests,
        keys,
        model_dir or _save_network_model(network, output),
        network.training,
    )
    attributions = output.write_table(
        "shapley_attributions", shapley_values.drop("contribution_rank")
    )
    ranked_df = importance.rank_features(
        importance.mean_absolute_contributions(attributions), "score"
    )
    ranking = output.write_report("shapley_ranking", ranked_df, ["importance_rank"])
    output.write_table(
        "top_feature_dependence",
        importance.top_feature_dependence(attributions, ranking, keys),
    )
    return attributions


def shapley_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Rank all feature pairs of the all-station boosted model by Shapley interaction over the full holdout set.

    Interactions appear as scatter in a single-feature dependence table, so ``top_pair_dependence`` stores both feature
    values and the exact interaction of the top pair for each day. Returns an empty DataFrame if there is no model.
    """
    output = OutputFolder(spark, output_dir)
    network = train_or_load_network_model(spark, data_dir, settings, model_dir)
    keys, test_df, explainer = (
        STATIONS.row_key,
        repartition_for_compute(network.tests, *STATIONS.row_key),
        None,
    )
    if network.model is not None:
        model_folder = OutputFolder(
            spark, model_dir or _save_network_model(network, output)
        )
        explainer = _load_explainer(model_folder, FORECAST_FEATURES).against(
            repartition_for_compute(network.training, *keys)
        )

    def compute_interactions(pairs: Sequence[Sequence[str]] = ()) -> DataFrame:
        if explainer is None:
            return create_empty_frame(test_df.select(*keys), INTERACTION_COLUMNS)
        return explainer.interactions(test_df, keys, pairs)

    ranking = output.write_report(
        "shapley_interactions",
        rank_interactions(compute_interactions()),
        ["effect", "pair_rank"],
    )
    top_pairs = (
        ranking.filter("effect = 'joint' AND pair_rank = 1")
        .select("feature_a", "feature_b")
        .collect()
    )
    output.write_table("top_pair_dependence", compute_interactions(top_pairs))
    return ranking


def _compute_holdout_step_totals(
    network: NetworkModel, output: OutputFolder, model_dir: str | None
) -> DataFrame:
    if network.model is None:
        return create_local_dataframe(output.spark, [], responses.STEP_TOTALS_SCHEMA)
    explainer = _load_explainer(
        OutputFolder(output.spark, model_dir or _save_network_model(network, output)),
        FORECAST_FEATURES,
    )
    return responses.compute_step_totals(
        explainer,
        repartition_for_compute(network.tests, *STATIONS.row_key),
        TEMPERATURE_COL,
    )


def network_dependence_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the all-station boosted model's dependence curves at every split threshold over the full holdout set.

    Unlike the dependence table of ``shapley_attributions``, the output covers every feature and does not grow with
    the number of days. Lags and rolling means are highly correlated, so use ``local_effect`` for those features.
    Returns an empty DataFrame if there is no model.
    """
    output = OutputFolder(spark, output_dir)
    network = train_or_load_network_model(spark, data_dir, settings, model_dir)
    curves = responses.dependence_curves(
        _compute_holdout_step_totals(network, output, model_dir)
    )
    return output.write_report(
        "network_dependence_curves", curves, ["feature_name", "step"]
    )


def exact_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the all-station boosted model's features by the increase in holdout MSE when each is permuted.

    ``permutation_importance`` samples ten permutations. This averages over all possible permutations in a single pass,
    so sampling noise does not affect the ranking of weak features. Returns an empty DataFrame if there is no model.
    """
    output = OutputFolder(spark, output_dir)
    network = train_or_load_network_model(spark, data_dir, settings, model_dir)
    permutation_scores = responses.compute_exact_permutation_importance(
        _compute_holdout_step_totals(network, output, model_dir)
    )
    ranked_df = importance.rank_features(permutation_scores, "added_mse")
    return output.write_report(
        "exact_permutation_importance", ranked_df, ["importance_rank"]
    )


def forecast_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    model_dir: str | None = None,
    degrees: float = 1.0,
) -> DataFrame:
    """Return each station's next-day forecast range when one lag or rolling feature is perturbed by up to ``degrees``.

    Trains and saves the model first unless ``model_dir`` is given. Returns an empty DataFrame if there is no model.
    """
    model_dir = model_dir or _save_network_model(
        train_or_load_network_model(spark, data_dir, settings),
        OutputFolder(spark, output_dir),
    )
    model_folder = OutputFolder(spark, model_dir)
    keys = STATIONS.row_key
    next_day_df = boosted.next_day_rows(
        read_table(spark, data_dir, "station_days"), STATIONS
    )
    if model_folder.load_model(BOOSTED_MODEL) is None:
        ranges = create_empty_frame(next_day_df.select(*keys), responses.RANGE_SCHEMA)
    else:
        explainer = _load_explainer(model_folder, FORECAST_FEATURES)
        tolerances = dict.fromkeys(_LAG_ROLLING_FEATURES, degrees)
        ranges = responses.compute_output_ranges(
            explainer, repartition_for_compute(next_day_df, *keys), keys, tolerances
        )
    return ranges.withColumnRenamed(DATE_COL, "target_date")
