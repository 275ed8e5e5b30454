"""Experiments for choosing the forecaster's training configuration. Validation labels are never used for fitting.

Each fit is a sequence of Spark jobs, so an experiment's runs are fitted concurrently.
"""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, month, struct

from dockcast.checks.tables import require_safe_targets
from dockcast.errors import DataError
from dockcast.frames import join_large, create_small_df, union_all
from dockcast.functions.keys import city_key
from dockcast.functions.numbers import repeatable_mean
from dockcast.functions.times import weekly_slot
from dockcast.models.artifacts import load_model
from dockcast.models.baseline import BaselineModel
from dockcast.models.boosting import TreeSettings
from dockcast.models.feature_grid import TiledGrid
from dockcast.models.forecaster import Forecaster
from dockcast.models.training_data import TrainingData
from dockcast.models.trees import TREE_PREDICTION, BoostedTrees
from dockcast.operators.blending import compute_blend_errors
from dockcast.operators.features import (
    BASELINE_FEATURE,
    FEATURES,
    build_inference_features,
    get_tree_input_columns,
)
from dockcast.operators.history import with_trend
from dockcast.operators.keys import resolve_target_time
from dockcast.operators.numbering import with_random_position
from dockcast.operators.sampling import balanced_sample, latest_rows
from dockcast.operators.scoring import absolute_error, aggregate_per_city_and_overall
from dockcast.schema import HOUR_START_COLUMN, STATION_HOUR_KEYS
from dockcast.session import run_concurrently
from dockcast.sources.scratch import materialize
from dockcast.sources.tables import write_report
from dockcast.sources.versions import VersionedFolder

TRAINING_SAMPLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "balanced_100k": partial(balanced_sample, n_each=50_000),
    "latest_300k": partial(latest_rows, n_rows=300_000),
    "latest_900k": partial(latest_rows, n_rows=900_000),
    "all": lambda df: df,
}
FEATURE_SETS = {
    "standard": FEATURES,
    "no_baseline": [name for name in FEATURES if name != BASELINE_FEATURE],
    "plus_month": [*FEATURES, "month"],
    "plus_trend": [*FEATURES, "trend_pred"],
}
# Leaf penalties, ordered from strongest to weakest regularisation.
REGULARISATIONS = {"strong": 100, "light": 1}


def build_validation_set(
    baseline: BaselineModel,
    targets: DataFrame,
    labels: DataFrame,
    trees: BoostedTrees | None = None,
) -> DataFrame:
    """Build features for the labelled targets, joined with each label's ``demand`` and ``label_city``.

    If ``trees`` is provided, only ``tree_prediction`` and the baseline feature are shuffled in the join and stored.
    """
    require_safe_targets(targets)
    ground_truth = labels.select(
        "id", city_key(col("city")).alias("label_city"), "demand"
    )
    features = build_inference_features(
        targets.withColumn(HOUR_START_COLUMN, resolve_target_time(targets)),
        baseline.lookup,
    )
    if trees is None:
        projected_df = features.select(
            "id",
            *STATION_HOUR_KEYS,
            "hour",
            "weekday",
            *get_tree_input_columns(FEATURES),
        )
    else:
        projected_df = trees.predict(features).select(
            "id", BASELINE_FEATURE, TREE_PREDICTION
        )
    validation_df = materialize(join_large(projected_df, ground_truth, "id"))
    if validation_df.isEmpty():
        raise DataError("No target has a label to validate against")
    return validation_df


def compute_mae(trees: BoostedTrees, df: DataFrame) -> float:
    return (
        trees.predict(df)
        .agg(repeatable_mean(absolute_error(TREE_PREDICTION)))
        .first()[0]
    )


def compute_errors_per_city(trees: BoostedTrees, validation_df: DataFrame) -> DataFrame:
    """Compute the trees' validation MAE per label city and overall, alongside the MAE of always predicting 0."""
    return aggregate_per_city_and_overall(
        trees.predict(validation_df).withColumn("city_key", col("label_city")),
        [],
        count("*").alias("n_rows"),
        avg(F.abs("demand")).alias("zero_mae"),
        avg(absolute_error(TREE_PREDICTION)).alias("mae"),
    ).withColumns(
        {
            "n_train": lit(trees.n_train).cast("long"),
            "n_features": lit(len(trees.features)),
        }
    )


def compare_training_samples(
    data: TrainingData,
    validation_df: DataFrame,
    samplers: Mapping[str, Callable[[DataFrame], DataFrame]] = TRAINING_SAMPLES,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit trees on each sample of the grid and return errors per ``run_name``. The baseline uses the full grid.

    A sampler returns the grid itself when its sample covers the whole grid, and those runs share a single fit.
    """
    spark = validation_df.sparkSession
    grid = data.grid.rows
    samples = run_concurrently(
        spark, [partial(sampler, grid) for sampler in samplers.values()]
    )
    unique_samples = list(dict.fromkeys(samples))
    fit_tasks = [
        partial(BoostedTrees.fit, data.tiles if df is grid else df, settings)
        for df in unique_samples
    ]
    models = run_concurrently(spark, fit_tasks)
    return union_all(
        compute_errors_per_city(
            models[unique_samples.index(df)], validation_df
        ).withColumn("run_name", lit(name))
        for name, df in zip(samplers, samples, strict=True)
    )


def compare_feature_sets(
    data: TrainingData,
    validation_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return errors per ``feature_set``. A set may use the standard features, ``month`` and ``trend_pred``."""
    spark = validation_df.sparkSession

    def with_month(df: DataFrame) -> DataFrame:
        return df.withColumn("month", month(HOUR_START_COLUMN))

    def build_training_tiles() -> TiledGrid:
        trend_df = with_trend(
            data.grid.cells.withColumns(weekly_slot(col(HOUR_START_COLUMN))),
            data.demand,
        )
        cells = materialize(trend_df.select(*data.grid.cells.columns, "trend_pred"))
        return replace(
            data.grid, hours=with_month(data.grid.hours), cells=cells
        ).tiled()

    enriched_df = with_month(with_trend(validation_df, data.demand))
    training_tiles, validation_df = run_concurrently(
        spark, [build_training_tiles, partial(materialize, enriched_df)]
    )
    fit_tasks = [
        partial(BoostedTrees.fit, training_tiles, settings, features)
        for features in feature_sets.values()
    ]
    models = run_concurrently(spark, fit_tasks)
    return union_all(
        compute_errors_per_city(trees, validation_df).withColumn(
            "feature_set", lit(name)
        )
        for name, trees in zip(feature_sets, models, strict=True)
    )


def search_tree_parameters(
    data: TrainingData,
    validation_df: DataFrame,
    artifact: str,
    depths: Sequence[int] = (4, 6),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Grid-search depth and regularisation, save the best model, and return training and validation MAE per run.

    Ties go to the simplest model.
    """
    spark = validation_df.sparkSession
    grid = data.tiles
    param_grid = list(itertools.product(sorted(depths), REGULARISATIONS))

    def fit_and_evaluate(
        depth: int, regularisation: str
    ) -> tuple[BoostedTrees, float, float]:
        trees = BoostedTrees.fit(
            grid,
            replace(
                settings, depth=depth, leaf_penalty=REGULARISATIONS[regularisation]
            ),
        )
        return trees, trees.error_curve(grid)[-1], compute_mae(trees, validation_df)

    runs = run_concurrently(
        spark, [partial(fit_and_evaluate, *params) for params in param_grid]
    )
    best_trees, _, best_mae = min(runs, key=lambda run: run[2])
    Forecaster(best_trees, data.baseline, data.stations).save(
        spark, artifact, validation_mae=best_mae
    )
    n_rows = validation_df.count()
    return create_small_df(
        spark,
        [
            (
                *params,
                trees.n_train,
                n_rows,
                train_mae,
                validation_mae,
                trees is best_trees,
            )
            for params, (trees, train_mae, validation_mae) in zip(
                param_grid, runs, strict=True
            )
        ],
        "tree_depth int, regularisation string, n_train long, n_rows long, "
        "train_mae double, validation_mae double, is_best boolean",
    )


def tune_blend(
    artifact: str, targets: DataFrame, labels: DataFrame, n_steps: int = 21
) -> DataFrame:
    """Return the saved forecaster's error at each blend weight, and re-save it with the best weight."""
    spark = targets.sparkSession
    forecaster = load_model(spark, artifact)
    predictions = build_validation_set(
        forecaster.baseline, targets, labels, forecaster.trees
    )
    errors = materialize(compute_blend_errors(predictions, TREE_PREDICTION, n_steps))
    best = errors.filter("is_best").first()
    counts = VersionedFolder(spark, artifact).current().details.get("counts", {})
    forecaster.with_alpha(best["alpha"]).save(
        spark, artifact, counts=counts, validation_mae=best["mae"]
    )
    return errors


def write_error_curve(
    artifact: str, data: TrainingData, validation_df: DataFrame
) -> DataFrame:
    """Publish the saved forecaster's training and validation MAE after each tree to ``<artifact>/error_curve``."""
    spark = validation_df.sparkSession
    trees = load_model(spark, artifact).trees
    train_errors = trees.error_curve(data.tiles)
    validation_errors = trees.error_curve(validation_df)
    best_index = validation_errors.index(min(validation_errors))
    row_counts = data.tiles.n_rows, validation_df.count()
    curve = create_small_df(
        spark,
        [
            (index + 1, *row_counts, *errors, index == best_index)
            for index, errors in enumerate(
                zip(train_errors, validation_errors, strict=True)
            )
        ],
        "n_trees int, n_train long, n_rows long, train_mae double, validation_mae double, is_best boolean",
    )
    with VersionedFolder(spark, f"{artifact}/error_curve").publish() as version:
        written_df = write_report(curve, version.path("curve.csv"), "n_trees")
    return written_df


def compute_permutation_importance(
    trees: BoostedTrees, validation_df: DataFrame, seed: int = 42
) -> DataFrame:
    """Rank features by the increase in validation MAE when each one is permuted.

    Each row is joined to one random donor row. It is then scored unchanged, and once per feature with the
    donor's value substituted for that feature, so all features are measured in a single pass.
    """
    feature_names = [None, *trees.features]
    columns = get_tree_input_columns(trees.features)
    donors = with_random_position(validation_df, seed + 1, "place").select(
        "place", struct(*columns).alias("donor")
    )
    predictions = trees.predict_swapped(
        join_large(with_random_position(validation_df, seed, "place"), donors, "place"),
        "donor",
    )
    mae = repeatable_mean(absolute_error(TREE_PREDICTION))
    errors = {
        feature_names[index]: error
        for index, error in predictions.groupBy("swapped").agg(mae).collect()
    }
    base_mae = errors.pop(None)
    n_rows = validation_df.count()
    ranked = sorted((base_mae - error, name) for name, error in errors.items())
    return create_small_df(
        validation_df.sparkSession,
        [
            (name, n_rows, base_mae, errors[name] - base_mae, rank)
            for rank, (_, name) in enumerate(ranked, start=1)
        ],
        "feature string, n_rows long, base_mae double, mae_increase double, importance_rank int",
    )
