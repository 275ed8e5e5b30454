"""Batch inference jobs that apply a saved model to given targets or to future hours."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockcast.checks.predictions import require_valid_predictions
from dockcast.checks.tables import require_safe_targets
from dockcast.frames import available_columns
from dockcast.functions.times import weekend_flag
from dockcast.models.artifacts import Predictor, load_model
from dockcast.models.baseline import BaselineModel
from dockcast.models.forecaster import Forecaster
from dockcast.operators.attributes import training_station_table
from dockcast.operators.demand import aggregate_demand
from dockcast.operators.features import (
    BASELINE_FEATURE,
    FEATURES,
    build_inference_features,
)
from dockcast.operators.grids import (
    build_forecast_grid,
    join_station_attributes,
    build_zero_filled_panel,
)
from dockcast.operators.keys import (
    get_keyed_rides,
    get_latest_ride_keys,
    get_valid_time_requests,
    get_invalid_time_requests,
)
from dockcast.schema import HOUR_START_COLUMN, STATION_HOUR_KEYS
from dockcast.sources.scratch import materialize
from dockcast.sources.versions import Version, VersionedFolder

PREDICTIONS_TABLE = "predictions"
FORECAST_TABLE = "forecast"
HOURS_PER_WEEK = 7 * 24


def write_predictions(
    artifact: str, targets: DataFrame, output: str, model_name: str | None = None
) -> Version:
    """Predict every target, publishing the result only if each has exactly one numeric prediction.

    The output has a ``model`` column, defaulting to the artifact's folder name, so it can be evaluated directly.
    """
    spark = targets.sparkSession
    require_safe_targets(targets)
    predictions = Predictor(spark, artifact).load().predict(targets)
    predictions = predictions.withColumn(
        "model", lit(model_name or posixpath.basename(artifact.rstrip("/")))
    )
    output_columns = available_columns(
        predictions, ["id", "model", "baseline_level", BASELINE_FEATURE, "prediction"]
    )
    with VersionedFolder(spark, output).publish(artifact=artifact) as version:
        predictions.select(output_columns).write.parquet(
            version.path(PREDICTIONS_TABLE)
        )
        require_valid_predictions(read_predictions(spark, version), targets)
    return version


def read_predictions(spark: SparkSession, version: Version) -> DataFrame:
    return spark.read.parquet(version.path(PREDICTIONS_TABLE))


def write_forecast(
    artifact: str, rides: DataFrame, output: str, n_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Publish a forecast for every station in the log for the hours after its city's last ride, and read it back.

    Only weekly calendar features are known for those hours. Station attributes come from the forecaster's own
    station table, or from the ride log for other model types.
    """
    spark = rides.sparkSession
    model = load_model(spark, artifact)
    latest_demand = materialize(aggregate_demand(get_latest_ride_keys(rides)))
    stations = (
        model.stations
        if isinstance(model, Forecaster)
        else materialize(training_station_table(get_keyed_rides(rides)))
    )
    station_hours = build_zero_filled_panel(
        build_forecast_grid(latest_demand, n_hours), latest_demand.limit(0)
    ).select(STATION_HOUR_KEYS)
    targets = join_station_attributes(
        station_hours, stations.drop("ride_seq")
    ).withColumn("weekend", weekend_flag(col(HOUR_START_COLUMN)))
    predictions = model.transform(targets)
    forecast = predictions.select(
        available_columns(
            predictions, [*STATION_HOUR_KEYS, BASELINE_FEATURE, "prediction"]
        )
    )
    with VersionedFolder(spark, output).publish(
        artifact=artifact, n_hours=n_hours
    ) as version:
        forecast.write.parquet(version.path(FORECAST_TABLE))
    return spark.read.schema(forecast.schema).parquet(version.path(FORECAST_TABLE))


def build_request_features(
    requests: DataFrame, baseline: BaselineModel, output: str
) -> DataFrame:
    """Build features for deduplicated requests, publishing those without a valid timestamp to ``quarantine``."""
    with VersionedFolder(requests.sparkSession, output).publish() as version:
        get_invalid_time_requests(requests).write.parquet(version.path("quarantine"))
    return build_inference_features(
        get_valid_time_requests(requests).distinct(), baseline.lookup
    ).select("id", *FEATURES)
