"""Training jobs that fit a model on a ride log and save it."""

import logging

from pyspark.sql import DataFrame

from dockcast.models.boosting import TreeSettings
from dockcast.models.forecaster import Forecaster
from dockcast.models.multiplicative import DemandFactors, flag_wet_hours
from dockcast.models.training_data import TrainingData
from dockcast.operators.demand import build_training_demand
from dockcast.operators.grids import build_training_panel
from dockcast.operators.keys import filter_training_rides
from dockcast.reports.demand_patterns import compute_training_counts
from dockcast.sources.scratch import materialize
from dockcast.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)


def train_forecaster(
    data: TrainingData,
    artifact: str,
    settings: TreeSettings = TreeSettings(),
    n_latest_rows: int | None = None,
) -> Version:
    """Fit the forecaster and save it as a single artifact, together with its training data counts."""
    counts = dict(
        sorted(compute_training_counts(data.demand, data.baseline.levels).collect())
    )
    log.info("Training on %s", counts)
    forecaster = Forecaster.fit(data, settings, n_latest_rows)
    n_rows = forecaster.trees.n_train
    n_zeros = forecaster.trees.n_zero_rows
    log.info(
        "The trees were fitted on %d zero and %d non-zero rows",
        n_zeros,
        n_rows - n_zeros,
    )
    counts |= {
        "n_tree_rows": n_rows,
        "n_tree_zero_rows": n_zeros,
        "n_tree_nonzero_rows": n_rows - n_zeros,
    }
    return forecaster.save(data.demand.sparkSession, artifact, counts=counts)


def train_demand_factors(rides: DataFrame, output: str) -> DataFrame:
    """Fit and publish the multiplicative model's factors, and return the training panel with fitted demand."""
    demand = build_training_demand(rides)
    hourly_weather = materialize(flag_wet_hours(filter_training_rides(rides)))
    factors = DemandFactors.fit(demand, hourly_weather)
    convergence = {
        "n_iterations": factors.n_iterations,
        "largest_mismatch": factors.largest_mismatch,
    }
    log.info("Factors fitted: %s", convergence)
    with VersionedFolder(rides.sparkSession, output).publish(**convergence) as version:
        factors.stations.write.parquet(version.path("station_factors"))
        factors.rhythm.write.parquet(version.path("rhythm_factors"))
        factors.weather.write.parquet(version.path("weather_factors"))
    return factors.with_fitted_demand(build_training_panel(demand), hourly_weather)
