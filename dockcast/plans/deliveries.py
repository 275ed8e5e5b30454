"""Incrementally update stored tables from a delivery of late, duplicate and corrected rides.

Rides are upserted on ``ride_seq``; rows that share it within one delivery are treated as duplicates.
Each job writes only the changed rows, in a single commit, and applying a delivery
is idempotent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from dockcast.frames import join_large, union_all
from dockcast.functions.times import weekly_slot
from dockcast.models.baseline import BaselineModel
from dockcast.operators.keys import with_ride_keys
from dockcast.operators.levels import STATION_SLOT_KEYS, GridTotals
from dockcast.operators.sampling import deduplicate_rides
from dockcast.schema import CITY_HOUR_KEYS, HOUR_START_COLUMN, STATION_HOUR_KEYS
from dockcast.sources.scratch import (
    broadcast_if_small,
    broadcast_stored_if_small,
    prepare_lookup_keys,
    materialize,
)
from dockcast.sources.stored_tables import DELETED_COLUMN, VersionedTableStore
from dockcast.sources.versions import Version


def upsert_rides(rides: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the ride log with the delivery upserted, without storing the result.

    Replaced and duplicate rides are identified once, by ``ride_seq``, so scans of the result need not shuffle the log.
    """
    delivered_keys = prepare_lookup_keys(delivery.select("ride_seq"), rides)
    return rides.join(delivered_keys, "ride_seq", "left_anti").unionByName(
        deduplicate_rides(delivery)
    )


class RideLog:
    """The stored ride log."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = VersionedTableStore(spark, root, {"rides": ["ride_seq"]})

    def store(self, rides: DataFrame) -> None:
        self.tables.replace({"rides": rides})

    def read(self) -> DataFrame:
        return self.tables.read("rides")

    def apply(self, delivery: DataFrame) -> DataFrame:
        """Upsert a delivery, and return the ``outcome`` of each of its rides: inserted or replaced."""
        self.tables.compact()
        existing_rides = self.read()
        self.tables.upsert(
            {
                "rides": delivery.select(existing_rides.columns).dropDuplicates(
                    ["ride_seq"]
                )
            }
        )
        existing_keys = existing_rides.select(
            "ride_seq", lit("replaced").alias("outcome")
        )
        outcomes = join_large(
            delivery.select("ride_seq").distinct(), existing_keys, "ride_seq", "left"
        )
        return outcomes.fillna({"outcome": "inserted"})

    def read_with_outcomes(self, outcomes: DataFrame) -> DataFrame:
        """Read the log with the outcomes from the last ``apply``. Rides not in that delivery are marked ``kept``.

        Only delivered rides are joined, and only to the ``replaced`` outcomes, since the rest must be inserts.
        """
        rides = self.tables.read("rides", is_latest="_delivered")
        is_delivered = col("_delivered")
        replaced_keys = broadcast_if_small(
            outcomes.filter(col("outcome") == "replaced")
        )
        upserted_rides = (
            rides.filter(is_delivered)
            .join(replaced_keys, "ride_seq", "left")
            .fillna({"outcome": "inserted"})
        )
        return upserted_rides.unionByName(
            rides.filter(~is_delivered).withColumn("outcome", lit("kept"))
        ).drop("_delivered")


class RideCounts:
    """Incrementally maintained ride counts per grouping, plus the station-hour each ride was counted in.

    Tracking the station-hour lets a corrected ride be subtracted from its old groups and added to its new ones.
    """

    def __init__(
        self, spark: SparkSession, root: str, groupings: Mapping[str, Sequence[str]]
    ):
        self.groupings = groupings
        self.tables = VersionedTableStore(
            spark, root, {"counted_rides": ["ride_seq"], **groupings}
        )

    def store(self, rides: DataFrame) -> None:
        counted_rides = self._places(rides)
        deltas = _compute_demand_deltas(counted_rides.withColumn("demand", lit(1)))
        if len(self.groupings) > 1:
            deltas = materialize(deltas)
        counts = {
            name: _sum_demand(deltas, keys) for name, keys in self.groupings.items()
        }
        self.tables.replace({"counted_rides": counted_rides, **counts})

    def apply(self, delivery: DataFrame) -> None:
        """Upsert the groups whose count the delivery changes, and delete those that drop to 0."""
        incoming_rides = materialize(self._places(delivery).distinct())
        replaced_rides = self._stored_rows("counted_rides", incoming_rides)
        ride_deltas = incoming_rides.withColumn("demand", lit(1)).unionByName(
            replaced_rides.withColumn("demand", lit(-1))
        )
        deltas = materialize(_compute_demand_deltas(ride_deltas))
        counts = {name: self._updated(name, deltas) for name in self.groupings}
        self.tables.upsert({"counted_rides": incoming_rides, **counts})
        self.tables.compact()

    def _places(self, rides: DataFrame) -> DataFrame:
        """Map each ride to its station-hour keys. Rides excluded from the counts have a null hour."""
        return with_ride_keys(rides).select("ride_seq", *STATION_HOUR_KEYS)

    def _updated(self, table_name: str, deltas: DataFrame) -> DataFrame:
        counts = _sum_demand(
            union_all([self._stored_rows(table_name, deltas), deltas]),
            self.groupings[table_name],
        )
        return counts.withColumn(DELETED_COLUMN, col("demand") == 0)

    def _stored_rows(self, table_name: str, keys_df: DataFrame) -> DataFrame:
        """Return the table's rows whose key appears in ``keys_df``."""
        keys = self.tables.keys[table_name]
        return self.tables.read(table_name).join(
            broadcast_stored_if_small(keys_df.select(keys)), keys, "left_semi"
        )


class DemandTable(RideCounts):
    """The stored demand table."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {"demand": STATION_HOUR_KEYS})

    def read(self) -> DataFrame:
        return self.tables.read("demand")


class BaselineTotals(RideCounts):
    """Stored aggregates for rebuilding the baseline without reading the rides. The result matches a full refit."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            {"slot_demand": STATION_SLOT_KEYS, "city_hours": CITY_HOUR_KEYS},
        )

    def save_baseline(self, artifact: str) -> Version:
        totals = GridTotals.from_counts(
            self.tables.read("slot_demand"), self.tables.read("city_hours")
        )
        return BaselineModel(totals).save(self.tables.spark, artifact)

    def _places(self, rides: DataFrame) -> DataFrame:
        hour_if_city_present = when(col("city").isNotNull(), col("hour_ts"))
        return super()._places(rides.withColumn("hour_ts", hour_if_city_present))


def _sum_demand(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("demand").alias("demand"))


def _compute_demand_deltas(ride_deltas: DataFrame) -> DataFrame:
    """Sum per-ride deltas by station-hour, drop those that net to zero, and add the weekly slot columns."""
    net_deltas = _sum_demand(
        ride_deltas.filter(col(HOUR_START_COLUMN).isNotNull()), STATION_HOUR_KEYS
    ).filter(col("demand") != 0)
    return net_deltas.withColumns(weekly_slot(col(HOUR_START_COLUMN)))
