"""Streaming queries. Each runs a job until all available input is processed and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.models.baseline import BaselineModel
from dockcast.operators.scoring import METRICS
from dockcast.queries.inputs import stream, table
from dockcast.sources.scratch import scratch_path
from dockcast.streaming.forecasts import start_forecast_monitor, start_request_forecasts
from dockcast.streaming.rides import (
    start_demand_counts,
    start_station_registry,
    start_zero_filled_panel,
)
from dockcast.streaming.scores import start_model_scores


def stream_station_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly demand per station from the new rides, which may include late or duplicate records."""
    job = start_demand_counts(
        stream(spark, data_dir, "new_rides"), scratch_path(spark, "demand")
    )
    return job.wait().read("demand")


def stream_zero_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled hourly time series for each station, from its first to its last ride."""
    job = start_zero_filled_panel(
        stream(spark, data_dir, "rides"), scratch_path(spark, "panel")
    )
    return job.wait().read("panel")


def stream_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed station with its activity statistics and first non-null site attributes."""
    job = start_station_registry(
        stream(spark, data_dir, "rides"), scratch_path(spark, "stations")
    )
    return job.wait().read("stations")


def stream_request_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved baseline's prediction for every forecast request with a valid timestamp."""
    requests = stream(spark, data_dir, "forecast_requests")
    job = start_request_forecasts(
        requests,
        _fit_and_save_baseline(spark, data_dir),
        scratch_path(spark, "answers"),
    )
    return job.wait().read("answers")


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for station-hours in the new rides whose demand far exceeds the saved baseline's prediction."""
    rides = stream(spark, data_dir, "new_rides")
    job = start_forecast_monitor(
        rides, _fit_and_save_baseline(spark, data_dir), scratch_path(spark, "alerts")
    )
    return job.wait().read("alerts")


def stream_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running error metrics per model and city for predictions whose label has arrived."""
    predictions = stream(spark, data_dir, "predictions")
    labels = stream(spark, data_dir, "eval_labels")
    job = start_model_scores(predictions, labels, scratch_path(spark, "scores"))
    return job.wait().read("scores").select("model", "city_key", "n_rows", *METRICS)


def _fit_and_save_baseline(spark: SparkSession, data_dir: str) -> str:
    artifact_path = scratch_path(spark, "baseline")
    BaselineModel.fit(table(spark, data_dir, "rides")).save(spark, artifact_path)
    return artifact_path
