"""Queries for feature tables and subsets of the training grid."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.models.baseline import BaselineModel
from dockcast.models.training_data import TrainingData
from dockcast.operators.demand import build_training_demand
from dockcast.operators.features import CATEGORY_ENCODINGS
from dockcast.operators.grids import build_training_panel
from dockcast.operators.history import with_leave_one_out_baseline, with_recent_mean
from dockcast.operators.levels import GridTotals
from dockcast.operators.sampling import balanced_sample, latest_rows
from dockcast.plans.prediction import build_request_features
from dockcast.queries.inputs import table, tables
from dockcast.sources.scratch import scratch_path


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 29 features and the demand label for each row of the training grid."""
    return (
        TrainingData.from_rides(table(spark, data_dir, "rides"))
        .build_features()
        .drop(*CATEGORY_ENCODINGS.values())
    )


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 29 features for each forecast request with a valid timestamp."""
    rides, requests = tables(spark, data_dir, "rides", "forecast_requests")
    return build_request_features(
        requests, BaselineModel.fit(rides), scratch_path(spark, "quarantine")
    )


def recent_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid row's rolling mean demand at the same hour over the previous seven days."""
    return with_recent_mean(
        build_training_panel(build_training_demand(table(spark, data_dir, "rides")))
    )


def leave_one_out_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid row's baseline prediction, excluding the row's own demand."""
    demand = build_training_demand(table(spark, data_dir, "rides"))
    return with_leave_one_out_baseline(
        build_training_panel(demand), GridTotals.from_demand(demand)
    )


def most_recent_rows(
    spark: SparkSession, data_dir: str, n_rows: int = 100_000
) -> DataFrame:
    """Return the latest ``n_rows`` rows of the training grid, which are closest to the forecast period."""
    return latest_rows(
        build_training_panel(build_training_demand(table(spark, data_dir, "rides"))),
        n_rows,
    )


def balanced_zero_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded sample of the training grid with equal numbers of zero and non-zero demand rows."""
    return balanced_sample(
        build_training_panel(build_training_demand(table(spark, data_dir, "rides")))
    )
