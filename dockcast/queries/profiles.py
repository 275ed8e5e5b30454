"""Data profiling queries for the ride log and its hourly demand."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import grids
from dockcast.operators.demand import build_demand_table, build_training_demand
from dockcast.operators.keys import get_keyed_rides, filter_training_rides
from dockcast.operators.levels import GridTotals
from dockcast.plans.dataset import DatasetOptions
from dockcast.queries.inputs import table, tables
from dockcast.reports import demand_patterns, sketches
from dockcast.session import run_concurrently


def grid_mode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and sparsity of the four grid modes, per city."""
    rides = table(spark, data_dir, "rides")
    demand, training_demand = run_concurrently(
        spark, [lambda: build_demand_table(rides), lambda: build_training_demand(rides)]
    )
    return demand_patterns.profile_grids(
        {
            "observed_only": (grids.observed_grid(demand), demand),
            "active_window": (
                grids.build_active_window_grid(demand, DatasetOptions().window),
                demand,
            ),
            "full": (grids.full_grid(demand), demand),
            "training": (grids.training_grid(training_demand), training_demand),
        }
    )


def training_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides, grid rows, zero-demand rows and entries per baseline level in the training data."""
    demand = build_training_demand(table(spark, data_dir, "rides"))
    return demand_patterns.compute_training_counts(
        demand, GridTotals.from_demand(demand).level_table()
    )


def city_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which an entire city had no rides."""
    return demand_patterns.find_service_gaps(
        build_demand_table(table(spark, data_dir, "rides"))
    )


def monthly_demand_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the month-over-month shift in each city's hourly demand distribution."""
    return demand_patterns.compute_monthly_shift(
        build_training_demand(table(spark, data_dir, "rides"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each site and weather feature between the training data and the targets."""
    rides, targets = tables(spark, data_dir, "rides", "eval_targets")
    return demand_patterns.compute_feature_drift(filter_training_rides(rides), targets)


def approx_ride_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, min/max and approximate quartiles for each numeric measurement column, per city."""
    return sketches.profile_numeric_columns(table(spark, data_dir, "rides"))


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active stations and station-hours per city by day, week and month."""
    return sketches.estimate_station_coverage(
        get_keyed_rides(table(spark, data_dir, "rides"))
    )


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with at least 0.2% of all rides, with approximate ride counts."""
    return sketches.find_busiest_stations(table(spark, data_dir, "rides"))
