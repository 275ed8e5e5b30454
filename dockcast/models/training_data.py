"""Training tables for the tree models, computed once per ride log."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from dockcast.models.baseline import BaselineModel
from dockcast.models.feature_grid import (
    PROFILE,
    SLOT,
    FeatureGrid,
    TiledGrid,
    partition_into_tiles,
)
from dockcast.operators.attributes import training_station_table
from dockcast.operators.demand import city_hours, build_training_demand
from dockcast.operators.features import (
    BASELINE_FEATURE,
    HOUR_FEATURES,
    STATION_FEATURES,
    get_training_conditions,
    build_training_features,
    with_training_history_features,
    get_tree_input_columns,
)
from dockcast.operators.grids import build_training_panel
from dockcast.operators.keys import get_keyed_rides
from dockcast.operators.levels import PROFILE_LENGTH, get_profile_index
from dockcast.schema import (
    CITY_HOUR_KEYS,
    HOUR_START_COLUMN,
    STATION_KEYS,
    STATION_HOUR_KEYS,
)
from dockcast.session import run_concurrently
from dockcast.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingData:
    """Demand, station attributes, hourly conditions and the fitted baseline, all derived from a ride log."""

    demand: DataFrame
    stations: DataFrame
    conditions: DataFrame
    baseline: BaselineModel

    @classmethod
    def from_rides(
        cls, rides: DataFrame, calendar_key: Sequence[str] = (HOUR_START_COLUMN,)
    ) -> Self:
        """Aggregate the ride log in three concurrent scans that share only the key columns."""
        keyed_rides = get_keyed_rides(rides)
        demand, stations, conditions = run_concurrently(
            rides.sparkSession,
            [
                lambda: build_training_demand(rides),
                lambda: materialize(training_station_table(keyed_rides)),
                lambda: get_training_conditions(keyed_rides, calendar_key),
            ],
        )
        return cls(demand, stations, conditions, BaselineModel.from_demand(demand))

    def build_features(self, key_filter: Column | None = None) -> DataFrame:
        """Build labelled feature rows for the training grid, optionally filtered by a predicate on the key columns."""
        return self._features_of(build_training_panel(self.demand, key_filter))

    @cached_property
    def features(self) -> DataFrame:
        """The feature rows of the full grid, materialised for jobs that read them more than once."""
        return materialize(self.build_features())

    @cached_property
    def grid(self) -> FeatureGrid:
        """The features in normalised form, with station-level and hour-level values stored only once."""
        dimension_tables, cells = run_concurrently(
            self.demand.sparkSession,
            [lambda: self._stations_and_hours, self._stored_cells],
        )
        return FeatureGrid(*dimension_tables, cells)

    @cached_property
    def tiles(self) -> TiledGrid:
        """The grid partitioned into tiles, used to fit trees on the full dataset.

        Every grid row belongs to a first-level baseline group, so its baseline can be read from its station's profile.
        """
        stations, hours = self._stations_and_hours
        stations = stations.join(
            self.baseline.lookup.stations.for_join().select(*STATION_KEYS, PROFILE),
            STATION_KEYS,
        )
        hours = hours.withColumn(SLOT, get_profile_index(col(HOUR_START_COLUMN)))
        return partition_into_tiles(
            stations, hours, self.demand, self.build_features, PROFILE_LENGTH
        )

    @cached_property
    def _stations_and_hours(self) -> list[DataFrame]:
        distinct_stations = self.demand.dropDuplicates(STATION_KEYS)
        distinct_hours = city_hours(self.demand).withColumn(
            "station_key", lit(None).cast("string")
        )
        jobs = [
            lambda: materialize(
                self._features_of(distinct_stations).select(
                    *STATION_KEYS, *get_tree_input_columns(STATION_FEATURES)
                )
            ),
            lambda: materialize(
                self._features_of(distinct_hours).select(
                    *CITY_HOUR_KEYS, *HOUR_FEATURES
                )
            ),
        ]
        return run_concurrently(self.demand.sparkSession, jobs)

    def _stored_cells(self) -> DataFrame:
        cells = with_training_history_features(
            build_training_panel(self.demand), self.baseline.lookup
        )
        return materialize(cells.select(*STATION_HOUR_KEYS, BASELINE_FEATURE, "demand"))

    def _features_of(self, panel: DataFrame) -> DataFrame:
        return build_training_features(
            panel, self.stations, self.conditions, self.baseline.lookup
        )
