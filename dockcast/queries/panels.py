"""Queries that derive keys, hourly demand, attribute tables and grids from the ride log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.functions.times import calendar_parts
from dockcast.operators import attributes, grids
from dockcast.operators.demand import (
    aggregate_demand,
    build_demand_table,
    build_training_demand,
)
from dockcast.operators.keys import get_keyed_rides
from dockcast.plans.ingest import quarantine_untimed_rides
from dockcast.queries.inputs import table
from dockcast.schema import HOUR_START_COLUMN, STATION_HOUR_KEYS
from dockcast.sources.scratch import scratch_path


def key_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's normalised keys and calendar columns, quarantining rides with no hour timestamp."""
    rides = table(spark, data_dir, "rides")
    quarantine_untimed_rides(rides, scratch_path(spark, "quarantine"))
    return (
        get_keyed_rides(rides)
        .select("ride_seq", *STATION_HOUR_KEYS)
        .withColumns(calendar_parts(col(HOUR_START_COLUMN)))
    )


def station_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per station and hour, omitting station-hours with no rides."""
    return aggregate_demand(get_keyed_rides(table(spark, data_dir, "rides")))


def station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null raw identifiers and site attributes for each station."""
    return attributes.station_metadata(get_keyed_rides(table(spark, data_dir, "rides")))


def city_hour_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null weather and calendar values per city and ride hour."""
    return attributes.city_hour_metadata(
        get_keyed_rides(table(spark, data_dir, "rides"))
    )


def training_station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site attributes from each station's first ride, as stored in the forecaster's artifact."""
    return attributes.training_station_table(
        get_keyed_rides(table(spark, data_dir, "rides"))
    )


def station_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features, without labels, per raw city, raw station id and hour."""
    return attributes.station_hour_features(
        get_keyed_rides(table(spark, data_dir, "rides"))
    )


def station_active_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's activity statistics and active window, with a one-day buffer on both sides."""
    return grids.compute_active_windows(
        build_demand_table(table(spark, data_dir, "rides"))
    )


def active_window_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's zero-filled hourly demand over its buffered active window."""
    demand = build_demand_table(table(spark, data_dir, "rides"))
    return grids.build_zero_filled_panel(grids.build_active_window_grid(demand), demand)


def training_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's demand for every hour in which its city had a ride."""
    return grids.build_training_panel(
        build_training_demand(table(spark, data_dir, "rides"))
    )
