"""Baseline model: mean demand at the most specific of seven aggregation levels that has history for the target."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dockcast.models.base import DemandModel, Settings
from dockcast.operators.demand import build_training_demand
from dockcast.operators.keys import with_target_keys
from dockcast.operators.levels import GridTotals, LevelLookup
from dockcast.sources.scratch import MeasuredTable


class BaselineModel(DemandModel):
    """Adds ``prediction`` and the ``baseline_level`` it came from; both are null if there is no history.

    ``offset`` corrects a known bias. It is added to every prediction without clipping.
    """

    kind = "baseline"

    def __init__(self, totals: GridTotals, offset: float = 0.0):
        super().__init__()
        self.totals = totals
        self.offset = offset

    @classmethod
    def fit(cls, rides: DataFrame) -> Self:
        return cls.from_demand(build_training_demand(rides))

    @classmethod
    def from_demand(cls, demand: DataFrame) -> Self:
        return cls(GridTotals.from_demand(demand))

    @property
    def levels(self) -> DataFrame:
        """The lookup tables in human-readable form: ``n_rows`` and ``mean_demand`` per level and group."""
        return self.totals.level_table()

    @property
    def lookup(self) -> LevelLookup:
        return self.totals.lookup(
            lambda n_rows, total_demand: total_demand / n_rows + self.offset
        )

    def _transform(self, targets: DataFrame) -> DataFrame:
        return self.lookup.most_specific(with_target_keys(targets), "prediction")

    def write_parts(self, spark: SparkSession, folder: str) -> Settings:
        tables = {
            "station_totals": self.totals.stations,
            "city_totals": self.totals.cities,
        }
        for name, table in tables.items():
            table.rows.write.parquet(f"{folder}/{name}")
        return {
            "offset": self.offset,
            "n_bytes": {name: table.n_bytes for name, table in tables.items()},
        }

    @classmethod
    def read_parts(cls, spark: SparkSession, folder: str, settings: Settings) -> Self:
        stations, cities = (
            MeasuredTable(
                spark.read.parquet(f"{folder}/{name}"), settings["n_bytes"][name]
            )
            for name in ("station_totals", "city_totals")
        )
        return cls(GridTotals(stations, cities), settings["offset"])
