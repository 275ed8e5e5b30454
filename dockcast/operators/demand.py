"""Aggregate rides into hourly demand and compute summary statistics.

A *demand table* has one row per station and hour with at least one ride. Only the initial count processes
individual rides, and it uses partial aggregation before the shuffle. Downstream steps see at most one row
per station-hour, which limits skew from busy stations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from dockcast.operators.keys import get_keyed_rides, filter_training_rides
from dockcast.schema import (
    CITY_HOUR_KEYS,
    HOUR_START_COLUMN,
    STATION_KEYS,
    STATION_HOUR_KEYS,
)
from dockcast.sources.scratch import materialize


def aggregate_demand(keyed_rides: DataFrame) -> DataFrame:
    """Count rides per station-hour. Rides are not deduplicated."""
    return keyed_rides.groupBy(STATION_HOUR_KEYS).agg(count("*").alias("demand"))


def build_demand_table(rides: DataFrame) -> DataFrame:
    """Build the demand table and materialise it so that downstream steps do not rescan the ride log."""
    return materialize(aggregate_demand(get_keyed_rides(rides)))


def build_training_demand(rides: DataFrame) -> DataFrame:
    """Build and materialise the demand table for training rides."""
    return materialize(aggregate_demand(filter_training_rides(rides)))


def city_hours(demand: DataFrame) -> DataFrame:
    """Return the total ``demand`` for each city-hour with a ride."""
    return demand.groupBy(CITY_HOUR_KEYS).agg(F.sum("demand").alias("demand"))


def get_city_time_bounds(demand: DataFrame) -> DataFrame:
    """Return each city's first and last ride hour."""
    return demand.groupBy("city_key").agg(
        F.min(HOUR_START_COLUMN).alias("city_min_hour"),
        F.max(HOUR_START_COLUMN).alias("city_max_hour"),
    )


def count_stations_per_city(demand: DataFrame) -> DataFrame:
    return demand.groupBy("city_key").agg(
        count_distinct("station_key").alias("n_stations")
    )


def summarise_station_activity(demand: DataFrame) -> DataFrame:
    """Return each station's first and last ride hour, ride count and number of active hours."""
    return demand.groupBy(STATION_KEYS).agg(
        F.min(HOUR_START_COLUMN).alias("first_active_hour"),
        F.max(HOUR_START_COLUMN).alias("last_active_hour"),
        F.sum("demand").alias("observed_ride_rows"),
        count("*").alias("observed_active_hours"),
    )


def compute_demand_histogram(demand: DataFrame) -> DataFrame:
    """Count training grid rows per city, hour and demand value without building the grid.

    The zero-demand count is the city's station count minus the number of stations with a ride in that hour.
    """
    nonzero_counts = demand.groupBy(*CITY_HOUR_KEYS, "demand").agg(
        count("*").alias("n_rows")
    )
    zero_counts = (
        nonzero_counts.groupBy(CITY_HOUR_KEYS)
        .agg(F.sum("n_rows").alias("n_busy"))
        .join(count_stations_per_city(demand), "city_key")
        .select(
            *CITY_HOUR_KEYS,
            lit(0).alias("demand"),
            (col("n_stations") - col("n_busy")).alias("n_rows")
        )
    )
    return nonzero_counts.unionByName(zero_counts)
