"""Queries for the baseline model and its variants: lookup tables, forecasts, blends and backtests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.frames import join_large
from dockcast.models.artifacts import Predictor
from dockcast.models.baseline import BaselineModel
from dockcast.operators.blending import (
    blend,
    compute_blend_errors,
    filter_valid_predictions,
)
from dockcast.operators.demand import build_training_demand
from dockcast.operators.features import BASELINE_FEATURE
from dockcast.operators.history import with_trend
from dockcast.operators.keys import with_target_keys
from dockcast.operators.levels import build_median_lookup
from dockcast.plans.training import train_demand_factors
from dockcast.plans.validation import backtest_baseline
from dockcast.queries.inputs import table, tables
from dockcast.reports import backtests
from dockcast.schema import STATION_HOUR_KEYS
from dockcast.sources.scratch import scratch_path

# Default submission whose predictions are blended with the baseline.
BLENDED_MODEL = "cedar"


def baseline_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand per group at each of the seven fallback levels, including zero-demand hours."""
    return BaselineModel.fit(table(spark, data_dir, "rides")).levels


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the baseline, then return each target's prediction and the fallback level used."""
    rides, targets = tables(spark, data_dir, "rides", "eval_targets")
    artifact_path = scratch_path(spark, "baseline")
    BaselineModel.fit(rides).save(spark, artifact_path)
    return (
        Predictor(spark, artifact_path)
        .load()
        .predict(targets)
        .select("id", "baseline_level", "prediction")
    )


def median_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the baseline's fallback levels using exact medians, which minimize absolute error."""
    rides, targets = tables(spark, data_dir, "rides", "eval_targets")
    medians = build_median_lookup(build_training_demand(rides))
    return medians.most_specific(with_target_keys(targets), "prediction").select(
        "id", "baseline_level", "prediction"
    )


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the baseline plus a linear weekly trend per station, weekday and hour."""
    rides, targets = tables(spark, data_dir, "rides", "eval_targets")
    demand = build_training_demand(rides)
    baseline_df = BaselineModel.from_demand(demand).lookup.most_specific(
        with_target_keys(targets), BASELINE_FEATURE
    )
    return with_trend(baseline_df, demand).select(
        "id", "slope", "weeks_ahead", col("trend_pred").alias("prediction")
    )


def multiplicative_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit demand on the training grid as station share x weekly city seasonality x wet-weather effect."""
    fitted_df = train_demand_factors(
        table(spark, data_dir, "rides"), scratch_path(spark, "factors")
    )
    return fitted_df.select(*STATION_HOUR_KEYS, "is_wet", "demand", "fitted_demand")


def blend_forecast(
    spark: SparkSession, data_dir: str, model: str = BLENDED_MODEL
) -> DataFrame:
    """Blend a submission's predictions with the baseline using equal weights."""
    joined_df = _join_baseline_and_predictions(spark, data_dir, model)
    return joined_df.select(
        "id", BASELINE_FEATURE, blend(col("prediction"), 0.5).alias("prediction")
    )


def tune_blend_weight(
    spark: SparkSession, data_dir: str, model: str = BLENDED_MODEL
) -> DataFrame:
    """Compute the blend's MAE at 21 evenly spaced weights and flag the best one."""
    labels = table(spark, data_dir, "eval_labels").select("id", "demand")
    labeled_df = join_large(
        _join_baseline_and_predictions(spark, data_dir, model), labels, "id"
    )
    return compute_blend_errors(labeled_df, "prediction", decimals=9).select(
        "step", "alpha", "mae", "is_best"
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city baseline errors, holding out each city's last week and fitting on the earlier weeks."""
    return backtest_baseline(table(spark, data_dir, "rides"))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's MAE per week and city, refitting at the start of each week."""
    return backtests.compute_rolling_origin_errors(
        build_training_demand(table(spark, data_dir, "rides"))
    )


def baseline_level_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and MAE per fallback level, with and without the more specific levels."""
    rides, targets, labels = tables(
        spark, data_dir, "rides", "eval_targets", "eval_labels"
    )
    return backtests.compute_level_errors(
        BaselineModel.fit(rides).lookup, targets, labels
    )


def unseen_city_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city errors using leave-one-city-out cross-validation."""
    return backtests.compute_unseen_city_errors(
        build_training_demand(table(spark, data_dir, "rides"))
    )


def _join_baseline_and_predictions(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    rides, targets, predictions = tables(
        spark, data_dir, "rides", "eval_targets", "predictions"
    )
    baseline_df = BaselineModel.fit(rides).lookup.most_specific(
        with_target_keys(targets), BASELINE_FEATURE
    )
    return join_large(baseline_df, filter_valid_predictions(predictions, model), "id")
