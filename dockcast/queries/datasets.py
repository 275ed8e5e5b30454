"""Queries for ingesting ride files and running the dataset builder in each of its modes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from dockcast.frames import join_large
from dockcast.operators.keys import (
    ARRIVALS,
    LogColumns,
    get_keyed_rides,
    with_station_keys,
)
from dockcast.operators.numbering import with_random_position
from dockcast.operators.probes import build_first_probes
from dockcast.plans.dataset import (
    LABELS_FILE,
    TARGETS_FILE,
    UNCAPPED_OPTIONS,
    DatasetOptions,
    build_panel_with_ids,
    write_dataset,
    write_dataset_from_csv,
)
from dockcast.plans.ingest import ingest_ride_files, quarantine_untimed_rides
from dockcast.plans.model_checks import SHUFFLE_SEED
from dockcast.queries.inputs import table
from dockcast.schema import (
    HOUR_START_COLUMN,
    LABELS_SCHEMA,
    STATION_HOUR_KEYS,
    TARGETS_SCHEMA,
)
from dockcast.sources.scratch import scratch_path
from dockcast.sources.tables import read_written_csv, format_time_columns
from dockcast.sources.versions import Version


def ingest_ride_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV files and read the typed rides back from the output table."""
    lines = table(spark, data_dir, "ride_csv_lines")
    return (
        ingest_ride_files(lines, scratch_path(spark, "ingested"))
        .read("rides")
        .drop("ride_seq")
    )


def build_eval_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default dataset, sampling daytime hours per city, and return its labels with key columns."""
    dataset = write_dataset(
        table(spark, data_dir, "rides"), scratch_path(spark, "dataset")
    )
    return with_station_keys(_read_written_labels(spark, dataset))


def build_eval_dataset_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset from raw CSV files without sampling hours, and return its labels by station-hour key."""
    lines = table(spark, data_dir, "ride_csv_lines")
    dataset = write_dataset_from_csv(
        lines, scratch_path(spark, "dataset"), UNCAPPED_OPTIONS
    )
    return with_station_keys(_read_written_labels(spark, dataset)).select(
        "id", *STATION_HOUR_KEYS, "demand"
    )


def build_public_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the targets passed to models for every daytime hour, and read them back from CSV."""
    dataset = write_dataset(
        table(spark, data_dir, "rides"),
        scratch_path(spark, "dataset"),
        UNCAPPED_OPTIONS,
    )
    return _read_written_targets(spark, dataset)


def build_full_grid_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels for every station and every hour in its city's time range, including nights."""
    options = DatasetOptions("full", keep_hours=None, max_hours_by_city=None)
    dataset = write_dataset(
        table(spark, data_dir, "rides"), scratch_path(spark, "dataset"), options
    )
    return _read_written_labels(spark, dataset)


def build_observed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels for the station-hours from 07:00 to 21:00 that have at least one ride."""
    options = DatasetOptions(
        "observed_only", keep_hours=range(7, 22), max_hours_by_city=None
    )
    dataset = write_dataset(
        table(spark, data_dir, "rides"), scratch_path(spark, "dataset"), options
    )
    return _read_written_labels(spark, dataset)


def build_minimal_log_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset from a log with only station and start time, and join its targets to its labels."""
    rides = table(spark, data_dir, "rides").select(
        "ride_seq", "start_station_id", "started_at"
    )
    dataset = write_dataset(rides, scratch_path(spark, "dataset"), UNCAPPED_OPTIONS)
    labeled_df = join_large(
        _read_written_targets(spark, dataset),
        _read_written_labels(spark, dataset).select("id", "demand"),
        "id",
    )
    return labeled_df.select(
        "id",
        "start_station_id",
        HOUR_START_COLUMN,
        "hour",
        "weekday",
        "date",
        "weekend",
        "demand",
    )


def build_arrival_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly arrival labels with sequential ids from the rides' end stations and end times."""
    rides = table(spark, data_dir, "rides")
    quarantine_untimed_rides(rides, scratch_path(spark, "quarantine"), ARRIVALS)
    return format_time_columns(
        build_panel_with_ids(get_keyed_rides(rides, ARRIVALS), UNCAPPED_OPTIONS)
    )


def build_event_log_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels with sequential ids from a generic event log, mapping event type to city and user to station."""
    columns = LogColumns(city="event_type", station="user_id", times=("ts",))
    return format_time_columns(
        build_panel_with_ids(
            get_keyed_rides(table(spark, data_dir, "events"), columns), UNCAPPED_OPTIONS
        )
    )


def probe_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's first 128 station-hours as unlabeled targets for smoke-testing a model."""
    return format_time_columns(build_first_probes(table(spark, data_dir, "rides")))


def shuffle_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each target a row number in a seeded random order."""
    return with_random_position(
        table(spark, data_dir, "eval_targets").select("id"), SHUFFLE_SEED, "row_no"
    )


def _read_written_targets(spark: SparkSession, dataset: Version) -> DataFrame:
    return read_written_csv(
        spark, dataset.path(TARGETS_FILE), _stringify_non_numeric_fields(TARGETS_SCHEMA)
    )


def _read_written_labels(spark: SparkSession, dataset: Version) -> DataFrame:
    return read_written_csv(
        spark, dataset.path(LABELS_FILE), _stringify_non_numeric_fields(LABELS_SCHEMA)
    )


def _stringify_non_numeric_fields(schema: StructType) -> StructType:
    """Keep only the numeric fields, so dates and timestamps are read as strings in their original format."""
    return StructType(
        [field for field in schema if isinstance(field.dataType, NumericType)]
    )
