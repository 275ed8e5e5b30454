"""Queries for model scoring and error analysis."""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from dockcast.models.base import DemandModel
from dockcast.models.baseline import BaselineModel
from dockcast.models.constant import ConstantModel
from dockcast.models.example_plugins import (
    CrashingPlugin,
    RushHourPlugin,
    ShortPlugin,
    UnclippedLinearPlugin,
)
from dockcast.models.plugin import PluginModel
from dockcast.operators.probes import build_all_probes
from dockcast.operators.scoring import METRICS
from dockcast.plans.evaluation import (
    ScreeningResult,
    evaluate_models,
    evaluate_predictions,
    score_finite_models,
    screen_and_score,
    write_scored_rows,
)
from dockcast.plans.model_checks import check_models
from dockcast.plans.validation import rank_on_later_rides
from dockcast.queries.forecasts import RULE_OF_THUMB
from dockcast.queries.inputs import table, tables
from dockcast.reports import error_analysis, model_comparison
from dockcast.session import run_concurrently
from dockcast.sources.scratch import scratch_path

RUSH_HOURS = {"hours": [7, 8, 16, 17], "busy": 2.0, "quiet": 0.5}


def evaluate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the submissions and read the leaderboard back from CSV. Raises if no submission can be scored."""
    inputs = tables(
        spark, data_dir, "predictions", "submissions", "eval_targets", "eval_labels"
    )
    return evaluate_predictions(*inputs, scratch_path(spark, "evaluation")).leaderboard


def submission_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure reason for each submission that could not be scored."""
    return screen_and_score(
        *tables(spark, data_dir, "predictions", "eval_labels", "submissions")
    ).failures


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and errors for each scored submission and label."""
    inputs = tables(spark, data_dir, "predictions", "submissions", "eval_labels")
    return write_scored_rows(*inputs, scratch_path(spark, "scored-rows")).drop(
        "city_key"
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for three saved models. A fourth model has no artifact and is skipped."""
    rides, targets, labels = tables(
        spark, data_dir, "rides", "eval_targets", "eval_labels"
    )
    artifact_paths = _save_models(
        spark,
        constant=ConstantModel(),
        zero=ConstantModel(0),
        baseline=BaselineModel.fit(rides),
    )
    artifact_paths["broken"] = scratch_path(spark, "broken")
    evaluation = evaluate_models(
        artifact_paths, targets, labels, scratch_path(spark, "evaluation")
    )
    return evaluation.leaderboard.select("model", "city", "n_rows", *METRICS)


def forecaster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forecaster, baseline and constant models on the later rides in the ``new_rides`` batch."""
    evaluation = rank_on_later_rides(
        *tables(spark, data_dir, "rides", "new_rides"), scratch_path(spark, "ranking")
    )
    baseline_mae = F.max(when(col("model") == "baseline", col("mae"))).over(
        Window.partitionBy("city")
    )
    return evaluation.leaderboard.select(
        "row_no", "model", "city", "n_rows", *METRICS
    ).withColumn("baseline_mae", baseline_mae)


def enter_plugin_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four saved plugins and read the scored rows back from CSV. Two fail and are recorded and skipped."""
    plugin_specs = {
        "linear": (UnclippedLinearPlugin, RULE_OF_THUMB),
        "rush, v2": (RushHourPlugin, RUSH_HOURS),
        "crash": (CrashingPlugin, RUSH_HOURS),
        "short": (ShortPlugin, RUSH_HOURS),
    }
    models = {
        name: PluginModel.of_class(plugin_cls, json.dumps(params).encode())
        for name, (plugin_cls, params) in plugin_specs.items()
    }
    targets, labels = tables(spark, data_dir, "eval_targets", "eval_labels")
    evaluation = evaluate_models(
        _save_models(spark, **models),
        targets,
        labels,
        scratch_path(spark, "evaluation"),
        "csv",
    )
    return evaluation.scored_rows.drop("city_key")


def check_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate three saved models. The baseline with a negative offset should fail for predicting below zero."""
    rides = table(spark, data_dir, "rides")
    baseline, probes = run_concurrently(
        spark, [lambda: BaselineModel.fit(rides), lambda: build_all_probes(rides)]
    )
    shifted_baseline = BaselineModel(baseline.totals, offset=-1.0)
    artifact_paths = _save_models(
        spark, constant=ConstantModel(), baseline=baseline, shifted=shifted_baseline
    )
    return check_models(artifact_paths, probes).drop("reason", "traceback")


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE and bias by hour of day, weekday and weather."""
    targets = table(spark, data_dir, "eval_targets")
    return error_analysis.compute_errors_by_segment(
        _load_and_score_finite_models(spark, data_dir).scored, targets
    )


def worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest total absolute error per model and city."""
    return error_analysis.find_worst_stations(
        _load_and_score_finite_models(spark, data_dir).scored
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual demand per model and prediction bucket."""
    return error_analysis.compute_calibration(
        _load_and_score_finite_models(spark, data_dir).scored
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each model's absolute error."""
    return error_analysis.compute_error_quantiles(
        _load_and_score_finite_models(spark, data_dir).scored
    )


def pairwise_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the same labels, to distinguish significant MAE differences from noise."""
    screening = _load_and_score_finite_models(spark, data_dir)
    return model_comparison.compute_pairwise_differences(
        screening.scored, screening.model_names()
    )


def greedy_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten rounds of greedy selection for an averaging ensemble, returning each round's model and ensemble MAE."""
    screening = _load_and_score_finite_models(spark, data_dir)
    return model_comparison.build_greedy_ensemble(
        screening.scored, screening.model_names()
    )


def bootstrap_mae_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for each model's MAE by resampling the evaluation city-hours."""
    return model_comparison.compute_bootstrap_intervals(
        _load_and_score_finite_models(spark, data_dir).scored
    )


def _load_and_score_finite_models(
    spark: SparkSession, data_dir: str
) -> ScreeningResult:
    return score_finite_models(*tables(spark, data_dir, "predictions", "eval_labels"))


def _save_models(spark: SparkSession, **models: DemandModel) -> dict[str, str]:
    artifact_paths = {
        name: scratch_path(spark, model.kind) for name, model in models.items()
    }
    for name, model in models.items():
        model.save(spark, artifact_paths[name])
    return artifact_paths
