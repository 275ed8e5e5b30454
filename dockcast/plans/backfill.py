"""Backfill the full zero-filled panel to storage in batches of days."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from dockcast.frames import create_small_df, union_all
from dockcast.operators.demand import build_demand_table
from dockcast.operators.grids import CITY_DAY, full_grid, build_zero_filled_panel
from dockcast.schema import HOUR_START_COLUMN
from dockcast.sources.scratch import broadcast_stored_if_small, materialize
from dockcast.sources.versions import VersionedFolder

DAYS_PER_COMMIT = 28
_PANEL_SCHEMA = f"city_key string, station_key string, {HOUR_START_COLUMN} timestamp_ntz, demand long, date date"
_MANIFEST_SCHEMA = "city_key string, date date, commit int"


class DailyPanel:
    """A stored panel in which each city-day can be overwritten independently.

    Each commit contains a batch of city-days, partitioned by date, and a manifest mapping every stored city-day
    to its commit. City is not a partition column because directory names would not preserve its exact value.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def finished_days(self) -> DataFrame:
        """Return the manifest: each stored city and date, with the ``commit`` that contains it."""
        if latest := self.folder.latest():
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(latest.path("days"))
        return create_small_df(self.spark, [], _MANIFEST_SCHEMA)

    def read(self) -> DataFrame:
        """Read the current panel, skipping commits that have been fully superseded."""
        manifest = self.finished_days()
        reader = self.spark.read.schema(_PANEL_SCHEMA)
        commit_dfs = [
            reader.parquet(self.folder.version(commit).path("panel")).withColumn(
                "commit", lit(commit)
            )
            for (commit,) in manifest.select("commit").distinct().collect()
        ]
        stored_df = union_all(
            commit_dfs
            or [create_small_df(self.spark, [], f"{_PANEL_SCHEMA}, commit int")]
        )
        return stored_df.join(
            broadcast_stored_if_small(manifest), [*CITY_DAY, "commit"]
        ).drop("commit")

    def replace_days(self, grid: DataFrame, demand: DataFrame) -> None:
        """Write the grid's city-days in a single commit, superseding any earlier versions of them."""
        panel = build_zero_filled_panel(grid, demand, by_date=True).withColumn(
            "date", col(HOUR_START_COLUMN).cast("date")
        )
        previous_manifest = self.finished_days()
        with self.folder.publish() as version:
            panel.write.parquet(version.path("panel"), partitionBy="date")
            grouped_days = previous_manifest.union(
                grid.select(*CITY_DAY, lit(version.number))
            ).groupBy(CITY_DAY)
            grouped_days.agg(F.max("commit").alias("commit")).write.parquet(
                version.path("days")
            )


def backfill_panel(
    rides: DataFrame,
    output: str,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
    cities: Sequence[str] | None = None,
    replace: bool = False,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DailyPanel:
    """Write each station's hourly demand over its city's time range, for the selected days and cities.

    Committed days are skipped, so an interrupted run resumes where it stopped. With ``replace``, the
    selected days are overwritten and all others are left unchanged.
    """
    if days_per_commit < 1:
        raise ValueError("A commit holds at least 1 day")
    daily_panel = DailyPanel(rides.sparkSession, output)
    date = col("date")
    demand = build_demand_table(rides).withColumn(
        "date", col(HOUR_START_COLUMN).cast("date")
    )
    if cities is not None:
        demand = demand.filter(col("city_key").isin(*cities))
    grid = full_grid(demand)
    if first_day is not None:
        grid = grid.filter(date >= first_day)
    if last_day is not None:
        grid = grid.filter(date <= last_day)
    if daily_panel.folder.latest() and not replace:
        grid = grid.join(
            broadcast_stored_if_small(daily_panel.finished_days()),
            CITY_DAY,
            "left_anti",
        )
    grid = materialize(grid)
    pending_days = sorted(row["date"] for row in grid.select(date).distinct().collect())
    for start in range(0, len(pending_days), days_per_commit):
        batch = pending_days[start : start + days_per_commit]
        in_batch = date.between(batch[0], batch[-1])
        daily_panel.replace_days(grid.filter(in_batch), demand.filter(in_batch))
    return daily_panel


def summarise_days(panel: DataFrame) -> DataFrame:
    """Compute row counts and demand statistics per city and day for a stored panel."""
    return panel.groupBy(CITY_DAY).agg(
        count("*").alias("n_rows"),
        count_if(col("demand") == 0).alias("n_zero_rows"),
        F.sum("demand").alias("total_demand"),
        F.max("demand").alias("max_demand"),
    )
