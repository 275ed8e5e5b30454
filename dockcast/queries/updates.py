"""Queries that incrementally update stored tables with a new delivery and backfill the panel."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.models.artifacts import load_version
from dockcast.plans.backfill import backfill_panel, summarise_days
from dockcast.plans.deliveries import BaselineTotals, DemandTable, RideLog
from dockcast.queries.inputs import table, tables
from dockcast.schema import STATION_HOUR_KEYS
from dockcast.sources.scratch import scratch_path


def merge_new_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the stored ride log and return each ride marked as kept, replaced or inserted."""
    rides, delivery = tables(spark, data_dir, "rides", "new_rides")
    ride_log = RideLog(spark, scratch_path(spark, "ride-log"))
    ride_log.store(rides)
    return ride_log.read_with_outcomes(ride_log.apply(delivery))


def refresh_demand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored demand for each station-hour before and after applying the delivery."""
    rides, delivery = tables(spark, data_dir, "rides", "new_rides")
    demand_table = DemandTable(spark, scratch_path(spark, "demand"))
    demand_table.store(rides)
    demand_before = demand_table.read().withColumnRenamed("demand", "demand_before")
    demand_table.apply(delivery)
    return demand_before.join(demand_table.read(), STATION_HOUR_KEYS, "full").fillna(0)


def refresh_baseline_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved baseline with the delivery and return its level tables."""
    rides, delivery = tables(spark, data_dir, "rides", "new_rides")
    totals = BaselineTotals(spark, scratch_path(spark, "totals"))
    artifact_path = scratch_path(spark, "baseline")
    totals.store(rides)
    totals.save_baseline(artifact_path)
    totals.apply(delivery)
    return load_version(spark, totals.save_baseline(artifact_path)).levels


def backfill_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full zero-filled panel and summarise the stored rows per city and day."""
    panel_table = backfill_panel(
        table(spark, data_dir, "rides"), scratch_path(spark, "panel")
    )
    return summarise_days(panel_table.read())
