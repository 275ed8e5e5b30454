"""Build a dataset of public targets and private labels from a ride log."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.checks.ride_files import publish_file_report
from dockcast.checks.tables import require_safe_targets
from dockcast.frames import available_columns
from dockcast.functions.times import calendar_parts, weekend_flag
from dockcast.operators import grids
from dockcast.operators.attributes import (
    ACTIVE_SPAN_AGGREGATES,
    city_hour_metadata,
    active_span_endpoints,
    station_metadata,
)
from dockcast.operators.demand import aggregate_demand
from dockcast.operators.keys import (
    DEPARTURES,
    LogColumns,
    get_keyed_rides,
    require_any_valid_time,
    require_valid_times,
)
from dockcast.plans.ingest import write_quarantine
from dockcast.schema import (
    CITY_HOUR_KEYS,
    HOUR_START_COLUMN,
    LABELS_SCHEMA,
    STATION_KEYS,
    TARGETS_SCHEMA,
)
from dockcast.session import run_concurrently
from dockcast.sources import ride_csv
from dockcast.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_and_measure,
)
from dockcast.sources.tables import read_written_csv, write_csv
from dockcast.sources.versions import Version, VersionedFolder

TARGETS_FILE = "public_targets.csv"
LABELS_FILE = "private_labels.csv"

GRID_MODES = ("active_window", "full", "observed_only")
# By default, evaluation excludes night hours and uses only a sample of hours for the large cities.
DAYTIME_HOURS = tuple(range(6, 23))
DEFAULT_HOUR_CAPS = {"city 1": 300, "city 2": 300, "city 3": 200}


@dataclass(frozen=True)
class DatasetOptions:
    """Options that control which station-hours a dataset includes.

    ``grid_mode`` is ``active_window`` (each station's active hours, as configured by ``window``), ``full``
    (every station over its city's full time range) or ``observed_only`` (only station-hours with a ride). With
    ``needs_rides``, the job fails if no ride has a valid timestamp, instead of producing an empty dataset.
    """

    grid_mode: str = "active_window"
    window: grids.ActiveWindowConfig = grids.ActiveWindowConfig(
        hours_before=0, hours_after=0
    )
    keep_hours: Collection[int] | None = DAYTIME_HOURS
    max_hours_by_city: Mapping[str, int] | None = field(
        default_factory=DEFAULT_HOUR_CAPS.copy
    )
    seed: int = 42
    needs_rides: bool = False

    def __post_init__(self):
        if self.mode not in GRID_MODES:
            raise ValueError(
                f"The grid mode is one of {', '.join(GRID_MODES)}, not {self.grid_mode!r}"
            )
        grids.validate_hours(self.keep_hours)
        grids.validate_hour_caps(self.max_hours_by_city)

    @property
    def mode(self) -> str:
        return self.grid_mode.strip().lower()


UNCAPPED_OPTIONS = DatasetOptions(max_hours_by_city=None)


def build_evaluation_grid(demand: DataFrame, options: DatasetOptions) -> DataFrame:
    """Build the dataset's grid. Time ranges use all rides; hours are sampled after the ``keep_hours`` filter."""
    if options.mode == "full":
        grid = grids.full_grid(demand)
    elif options.mode == "observed_only":
        grid = grids.observed_grid(demand)
    else:
        grid = grids.build_active_window_grid(demand, options.window)
    filtered_grid = grids.keep_hours(grid, options.keep_hours)
    return grids.cap_hours_per_city(
        filtered_grid, options.max_hours_by_city, options.seed
    )


def build_panel_with_ids(
    keyed: DataFrame, options: DatasetOptions, stations: DataFrame | None = None
) -> DataFrame:
    """Build the dataset's rows with only the ``id``, key and ``demand`` columns.

    If a materialised ``stations`` table is given, every mode except ``observed_only`` builds the grid from its
    active spans. The demand counts are then read only once and do not need to be materialised.
    """
    demand = aggregate_demand(keyed)
    if stations is None or options.mode == "observed_only":
        demand = materialize(demand)
        grid = build_evaluation_grid(demand, options)
    else:
        grid = build_evaluation_grid(active_span_endpoints(stations), options)
    return grids.build_zero_filled_panel(grids.with_id_offsets(grid), demand)


@contextmanager
def labelled_panel(keyed: DataFrame, options: DatasetOptions) -> Iterator[DataFrame]:
    """Yield the dataset's rows with their demand and all attributes available in the log.

    Weather and flag columns are null for hours in which the city had no rides. ``weekend`` is derived only if
    the log lacks that column. The base panel is persisted within the context so that all outputs reuse it.
    """
    stations, city_hour_attributes = run_concurrently(
        keyed.sparkSession,
        [
            lambda: materialize_and_measure(station_metadata(keyed, with_span=True)),
            lambda: broadcast_if_small(
                city_hour_metadata(keyed.drop("date", "weekday"))
            ),
        ],
    )
    panel = build_panel_with_ids(keyed, options, stations.rows)
    station_attributes = stations.for_join().drop(*ACTIVE_SPAN_AGGREGATES)
    hour = col(HOUR_START_COLUMN)
    derived_columns = {"hour_ts": hour, **calendar_parts(hour)}
    if "weekend" not in keyed.columns:
        derived_columns["weekend"] = weekend_flag(hour)
    try:
        yield panel.persist().join(station_attributes, STATION_KEYS, "left").join(
            city_hour_attributes, CITY_HOUR_KEYS, "left"
        ).withColumns(derived_columns)
    finally:
        panel.unpersist()


def public_targets(panel: DataFrame) -> DataFrame:
    """Select the model input columns, excluding demand and any ride-level data."""
    targets = panel.select(available_columns(panel, TARGETS_SCHEMA.names))
    require_safe_targets(targets)
    return targets


def private_labels(panel: DataFrame) -> DataFrame:
    return panel.select(available_columns(panel, LABELS_SCHEMA.names))


def write_dataset(
    log: DataFrame,
    output: str,
    options: DatasetOptions = DatasetOptions(),
    columns: LogColumns = DEPARTURES,
    strict: bool = False,
    reports: Mapping[str, DataFrame] | None = None,
) -> Version:
    """Build a dataset and publish its targets and labels as two CSV folders in a single version.

    Rides without a valid timestamp are written to the ``quarantine`` table, or fail the job if ``strict`` is set.
    ``reports`` are additional tables to publish with the dataset.
    """
    spark = log.sparkSession
    keyed = get_keyed_rides(log, columns)
    if options.needs_rides:
        require_any_valid_time(log, columns)
    if strict:
        require_valid_times(log, columns)
    folder = VersionedFolder(spark, output)
    with labelled_panel(keyed, options) as panel, folder.publish(
        options=repr(options)
    ) as version:
        write_tasks = [
            partial(
                _write_targets_and_labels,
                public_targets(panel),
                private_labels(panel),
                version,
            ),
            partial(write_quarantine, log, version, columns),
            *(
                partial(table.write.parquet, version.path(name))
                for name, table in (reports or {}).items()
            ),
        ]
        run_concurrently(spark, write_tasks)
    return version


def write_dataset_from_csv(
    lines: DataFrame,
    output: str,
    options: DatasetOptions = DatasetOptions(),
    columns: LogColumns = DEPARTURES,
    strict: bool = False,
) -> Version:
    """Build a dataset from the lines of raw ride files, reporting ``rejected_files`` and ``malformed_lines``.

    With ``strict``, a validation report for all files is first published to ``file_checks`` under ``output``.
    """
    if strict:
        publish_file_report(lines, f"{output}/file_checks", columns, strict=True)
    parsed = ride_csv.parse_ride_files(lines, columns)
    log = materialize(ride_csv.build_ride_log(parsed.rides, parsed.headers, columns))
    reports = {
        "rejected_files": parsed.rejected_files,
        "malformed_lines": parsed.malformed_lines,
    }
    return write_dataset(log, output, options, columns, strict, reports)


def read_targets(spark: SparkSession, dataset: Version) -> DataFrame:
    return read_written_csv(spark, dataset.path(TARGETS_FILE), TARGETS_SCHEMA)


def read_labels(spark: SparkSession, dataset: Version) -> DataFrame:
    return read_written_csv(spark, dataset.path(LABELS_FILE), LABELS_SCHEMA)


def _write_targets_and_labels(
    targets: DataFrame, labels: DataFrame, version: Version
) -> None:
    """Write both tables sequentially, as concurrent writes would each run a stage to populate the panel cache."""
    write_csv(targets, version.path(TARGETS_FILE))
    write_csv(labels, version.path(LABELS_FILE))
