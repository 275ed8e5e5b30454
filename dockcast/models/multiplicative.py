"""A smooth multiplicative baseline: demand = station share x weekly city seasonality x wet-weather effect.

The factors are Poisson maximum-likelihood estimates on the training grid. The grid contains every station at
every ride hour of its city, so a station's factor is simply its share of the city's rides. The other two
are estimated by iterative proportional fitting on at most 168 x 2 totals per city.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from dockcast.functions.times import weekly_slot
from dockcast.operators.attributes import first_known, prepare_ordered_rides
from dockcast.operators.grids import join_station_attributes
from dockcast.schema import CITY_HOUR_KEYS, HOUR_START_COLUMN, STATION_KEYS
from dockcast.sources.scratch import broadcast_if_small, materialize

_CITY_SLOT = ["city_key", "weekday", "hour"]
_CITY_WEATHER = ["city_key", "is_wet"]
_FITTED_CELLS_SCHEMA = (
    "city_key string, weekday int, hour int, is_wet boolean, n_hours long, n_rides long, "
    "rhythm_factor double, weather_factor double, n_iterations int, mismatch double"
)


def flag_wet_hours(keyed_rides: DataFrame) -> DataFrame:
    """Aggregate ``n_rides`` per city-hour and set ``is_wet`` if the first non-null precipitation is above 0."""
    hours = (
        prepare_ordered_rides(keyed_rides)
        .groupBy(CITY_HOUR_KEYS)
        .agg(count("*").alias("n_rides"), first_known("precipitation"))
    )
    is_wet = coalesce(col("precipitation") > 0, lit(False))
    return hours.withColumns(
        {"is_wet": is_wet, **weekly_slot(col(HOUR_START_COLUMN))}
    ).drop("precipitation")


@dataclass(frozen=True)
class DemandFactors:
    """The three factor tables and the worst-case convergence metrics across cities."""

    stations: DataFrame
    rhythm: DataFrame
    weather: DataFrame
    n_iterations: int
    largest_mismatch: float

    @classmethod
    def fit(
        cls,
        demand: DataFrame,
        hours: DataFrame,
        tolerance: float = 1e-8,
        max_iterations: int = 100_000,
    ) -> Self:
        """Fit to a demand table and its ``flag_wet_hours`` output until all fitted totals are within tolerance."""

        def fit_city(cells: pd.DataFrame) -> pd.DataFrame:
            slot_codes = pd.factorize(cells["weekday"] * 24 + cells["hour"])[0]
            wet_codes = pd.factorize(cells["is_wet"])[0]
            n_hours = cells["n_hours"].to_numpy(dtype=float)
            slot_totals = np.bincount(slot_codes, cells["n_rides"])
            weather_totals = np.bincount(wet_codes, cells["n_rides"])
            weather = np.ones_like(weather_totals)
            max_error = np.inf
            n_iterations = 0
            while max_error > tolerance and n_iterations < max_iterations:
                seasonality = slot_totals / np.bincount(
                    slot_codes, n_hours * weather[wet_codes]
                )
                weather = weather_totals / np.bincount(
                    wet_codes, n_hours * seasonality[slot_codes]
                )
                max_error = np.abs(
                    seasonality
                    * np.bincount(slot_codes, n_hours * weather[wet_codes])
                    / slot_totals
                    - 1
                ).max()
                n_iterations += 1
            return cells.assign(
                rhythm_factor=seasonality[slot_codes],
                weather_factor=weather[wet_codes],
                n_iterations=n_iterations,
                mismatch=max_error,
            )

        cells = materialize(
            hours.groupBy(*_CITY_SLOT, "is_wet")
            .agg(count("*").alias("n_hours"), F.sum("n_rides").alias("n_rides"))
            .groupBy("city_key")
            .applyInPandas(fit_city, _FITTED_CELLS_SCHEMA)
        )
        city_rides = broadcast_if_small(
            cells.groupBy("city_key").agg(F.sum("n_rides").alias("city_rides"))
        )
        station_shares = (
            demand.groupBy(STATION_KEYS)
            .agg(F.sum("demand").alias("station_rides"))
            .join(city_rides, "city_key")
            .select(
                *STATION_KEYS,
                (col("station_rides") / col("city_rides")).alias("station_factor"),
            )
        )
        n_iterations, max_error = cells.agg(
            F.max("n_iterations"), F.max("mismatch")
        ).first()
        return cls(
            stations=station_shares,
            rhythm=cells.select(*_CITY_SLOT, "rhythm_factor").distinct(),
            weather=cells.select(*_CITY_WEATHER, "weather_factor").distinct(),
            n_iterations=n_iterations or 0,
            largest_mismatch=max_error or 0.0,
        )

    def with_fitted_demand(self, panel: DataFrame, hours: DataFrame) -> DataFrame:
        """Add ``is_wet`` and ``fitted_demand`` to a panel, given the ``flag_wet_hours`` output for its hours."""
        city_rates = (
            hours.join(self.rhythm, _CITY_SLOT)
            .join(self.weather, _CITY_WEATHER)
            .select(
                *CITY_HOUR_KEYS,
                "is_wet",
                (col("rhythm_factor") * col("weather_factor")).alias("city_rate"),
            )
        )
        return (
            join_station_attributes(panel, self.stations)
            .join(broadcast_if_small(city_rates), CITY_HOUR_KEYS)
            .select(
                *panel.columns,
                "is_wet",
                (col("station_factor") * col("city_rate")).alias("fitted_demand"),
            )
        )
