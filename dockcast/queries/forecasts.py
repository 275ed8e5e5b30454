"""Queries for model training, persistence and inference, and for forecaster experiments."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockcast.models.artifacts import Predictor, load_model
from dockcast.models.base import DemandModel
from dockcast.models.boosting import TreeSettings
from dockcast.models.cold_start import ColdStartModel
from dockcast.models.constant import ConstantModel
from dockcast.models.example_plugins import LinearPlugin
from dockcast.models.plugin import PluginModel
from dockcast.models.training_data import TrainingData
from dockcast.models.trees import BoostedTrees
from dockcast.operators.features import BASELINE_FEATURE
from dockcast.plans import city_models, experiments, training, validation
from dockcast.plans.deliveries import upsert_rides
from dockcast.plans.prediction import (
    read_predictions,
    write_forecast,
    write_predictions,
)
from dockcast.plans.promotion import ModelRegistry
from dockcast.queries.inputs import table, tables
from dockcast.schema import STATION_HOUR_KEYS
from dockcast.session import run_concurrently
from dockcast.sources.scratch import scratch_path

# Used by queries that fit many models. At the default learning rate, 100 trees give nearly all of the improvement.
QUICK_TREES = TreeSettings(n_trees=100)
# Heuristic weights for the linear plugin: demand rises with temperature and transit stops, and falls with rain.
RULE_OF_THUMB = {
    "intercept": 0.5,
    "temperature_2m": 0.05,
    "precipitation": -0.4,
    "transit_stop_count_500m": 0.1,
}


def constant_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the constant model, then predict demand for every target."""
    rides, targets = tables(spark, data_dir, "rides", "eval_targets")
    return _save_and_predict(ConstantModel.fit(rides), targets).select(
        "id", "prediction"
    )


def custom_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict demand for every target using a plugin that loads its weights from its artifact."""
    model = PluginModel.of_class(LinearPlugin, json.dumps(RULE_OF_THUMB).encode())
    return _save_and_predict(model, table(spark, data_dir, "eval_targets")).select(
        "id", "prediction"
    )


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forecaster, then return the training grid with the saved model's in-sample predictions."""
    training_data, artifact_path = _trained_forecaster(spark, data_dir)
    predictions = load_model(spark, artifact_path).predict_features(
        training_data.grid.rows
    )
    return predictions.select(
        *STATION_HOUR_KEYS, "demand", BASELINE_FEATURE, "prediction"
    )


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict demand for every target using the saved forecaster."""
    _, artifact_path = _trained_forecaster(spark, data_dir)
    published = write_predictions(
        artifact_path,
        table(spark, data_dir, "eval_targets"),
        scratch_path(spark, "predictions"),
    )
    return read_predictions(spark, published).select(
        "id", BASELINE_FEATURE, "prediction"
    )


def forecast_coming_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved forecaster to predict each station's hourly demand for the week after its city's ride log ends."""
    _, artifact_path = _trained_forecaster(spark, data_dir)
    return write_forecast(
        artifact_path, table(spark, data_dir, "rides"), scratch_path(spark, "forecast")
    )


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict demand for every target using only site, weather and time features."""
    rides, targets = tables(spark, data_dir, "rides", "eval_targets")
    model = ColdStartModel.fit(TrainingData.from_rides(rides), QUICK_TREES)
    return model.transform(targets).select("id", "is_new_station", "prediction")


def per_city_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict demand for every target using its city's forecaster, falling back to the baseline."""
    rides, targets = tables(spark, data_dir, "rides", "eval_targets")
    models_dir = scratch_path(spark, "city-models")
    city_models.train_city_models(
        TrainingData.from_rides(rides), models_dir, QUICK_TREES
    )
    return city_models.predict_by_city(models_dir, targets)


def train_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate an all-zero prediction, the baseline and the forecaster on each city's held-out last week."""
    return validation.train_and_validate(
        table(spark, data_dir, "rides"), scratch_path(spark, "validation")
    )


def tune_forecaster_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error for 21 baseline/tree blend weights and save the best weight in the artifact."""
    _, artifact_path = _trained_forecaster(spark, data_dir)
    return experiments.tune_blend(
        artifact_path, *tables(spark, data_dir, "eval_targets", "eval_labels")
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecaster's training and validation error after each boosting iteration."""
    training_data, artifact_path = _trained_forecaster(spark, data_dir)
    validation_df = experiments.build_validation_set(
        training_data.baseline, *tables(spark, data_dir, "eval_targets", "eval_labels")
    )
    return experiments.write_error_curve(artifact_path, training_data, validation_df)


def training_sample_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation errors of trees fitted on a balanced sample, on the latest rows, and on all rows."""
    errors = experiments.compare_training_samples(
        *_load_training_and_validation(spark, data_dir), settings=QUICK_TREES
    )
    return errors.select("run_name", "city_key", "n_train", "n_rows", "mae")


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation errors with the baseline feature removed, or with a month or trend feature added."""
    errors = experiments.compare_feature_sets(
        *_load_training_and_validation(spark, data_dir), settings=QUICK_TREES
    )
    return errors.select(
        "feature_set", "city_key", "n_features", "n_rows", "zero_mae", "mae"
    )


def tree_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation errors for a grid search over two depths and two regularisation strengths."""
    training_data, validation_df = _load_training_and_validation(spark, data_dir)
    return experiments.search_tree_parameters(
        training_data,
        validation_df,
        scratch_path(spark, "forecaster"),
        settings=QUICK_TREES,
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 29 features by permutation importance on the validation set."""
    training_data, validation_df = _load_training_and_validation(spark, data_dir)
    return experiments.compute_permutation_importance(
        BoostedTrees.fit(training_data.features, QUICK_TREES), validation_df
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train forecasters with and without the new delivery, and report which one is promoted."""
    rides, delivery, targets, labels = tables(
        spark, data_dir, "rides", "new_rides", "eval_targets", "eval_labels"
    )
    registry = ModelRegistry(spark, scratch_path(spark, "registry"))
    ride_logs = [rides, upsert_rides(rides, delivery)]
    current, retrained = run_concurrently(
        spark,
        [partial(registry.train, ride_log, QUICK_TREES) for ride_log in ride_logs],
    )
    return registry.promote_best(
        {"current": current, "retrained": retrained}, targets, labels
    )


def _save_and_predict(model: DemandModel, targets: DataFrame) -> DataFrame:
    spark = targets.sparkSession
    artifact_path = scratch_path(spark, model.kind)
    model.save(spark, artifact_path)
    return Predictor(spark, artifact_path).load().predict(targets)


def _trained_forecaster(spark: SparkSession, data_dir: str) -> tuple[TrainingData, str]:
    training_data = TrainingData.from_rides(table(spark, data_dir, "rides"))
    artifact_path = scratch_path(spark, "forecaster")
    training.train_forecaster(training_data, artifact_path)
    return training_data, artifact_path


def _load_training_and_validation(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingData, DataFrame]:
    rides, targets, labels = tables(
        spark, data_dir, "rides", "eval_targets", "eval_labels"
    )
    training_data = TrainingData.from_rides(rides)
    return training_data, experiments.build_validation_set(
        training_data.baseline, targets, labels
    )
