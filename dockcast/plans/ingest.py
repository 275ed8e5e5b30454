"""Ingestion jobs that load raw ride files into a typed table and quarantine invalid rides."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockcast.frames import require_columns, union_all
from dockcast.functions.times import utc_offset_minutes
from dockcast.operators.keys import (
    DEPARTURES,
    LogColumns,
    require_any_valid_time,
    require_valid_times,
    get_invalid_time_rides,
)
from dockcast.schema import RIDES_SCHEMA
from dockcast.sources import files
from dockcast.sources.ride_csv import (
    ParsedFiles,
    build_ride_log,
    parse_ride_files,
    read_lines,
    read_new_lines,
)
from dockcast.sources.scratch import (
    broadcast_stored_if_small,
    materialize,
    staging_path,
)
from dockcast.sources.stored_tables import DELETED_COLUMN, VersionedTableStore
from dockcast.sources.tables import conform_to_schema, read_csv
from dockcast.sources.versions import Version, VersionedFolder

logger = logging.getLogger(__name__)


def open_ingested_tables(spark: SparkSession, output: str) -> VersionedTableStore:
    """Open the store holding ``rides``, their source ``files``, ``rejected_files`` and ``malformed_lines``."""
    keys = {
        "rides": [],
        "files": [],
        "malformed_lines": [],
        "rejected_files": ["file_id"],
    }
    return VersionedTableStore(spark, output, keys)


def read_ingested_files(spark: SparkSession, output: str) -> ParsedFiles:
    tables = open_ingested_tables(spark, output)
    return ParsedFiles(
        *map(tables.read, ["files", "rides", "rejected_files", "malformed_lines"])
    )


def read_ingested_log(
    spark: SparkSession, output: str, columns: LogColumns = DEPARTURES
) -> DataFrame:
    """Read the ingested rides as a single ride log, ready for the dataset builder."""
    parsed = read_ingested_files(spark, output)
    return build_ride_log(parsed.rides, parsed.headers, columns)


def ingest_folder(spark: SparkSession, folder: str, output: str) -> VersionedTableStore:
    """Incrementally ingest a folder of CSV files, skipping those ingested by earlier runs."""
    tables = open_ingested_tables(spark, output)
    batches = (
        read_new_lines(spark, folder, tables.read("files"))
        if tables.exists()
        else [read_lines(spark, folder)]
    )
    for lines in batches:
        ingest_ride_files(lines, output)
    return tables


def ingest_ride_files(lines: DataFrame, output: str) -> VersionedTableStore:
    """Append the rides from files that have not been ingested yet.

    A file's rides and its entry in ``files`` are committed atomically, so reruns and restarts are idempotent.
    Files must not change after ingestion. Rejected files are retried on every run.
    """
    tables = open_ingested_tables(lines.sparkSession, output)
    if tables.exists():
        ingested_file_ids = broadcast_stored_if_small(
            tables.read("files").select("file_id")
        )
        lines = lines.join(ingested_file_ids, "file_id", "left_anti")
    parsed = parse_ride_files(lines)
    rejection_tombstones = parsed.headers.select(
        "file_id", lit(True).alias(DELETED_COLUMN)
    )
    tables.upsert(
        {
            "rides": parsed.rides,
            "files": parsed.headers,
            "malformed_lines": parsed.malformed_lines,
            "rejected_files": union_all([parsed.rejected_files, rejection_tombstones]),
        }
    )
    return tables


def quarantine_untimed_rides(
    log: DataFrame, output: str, columns: LogColumns = DEPARTURES, strict: bool = False
) -> Version:
    """Publish rides without a valid timestamp to ``quarantine``. If ``strict``, fail with their count instead."""
    if strict:
        require_valid_times(log, columns)
    with VersionedFolder(log.sparkSession, output).publish() as version:
        write_quarantine(log, version, columns)
    return version


def write_quarantine(
    log: DataFrame, version: Version, columns: LogColumns = DEPARTURES
) -> None:
    """Write rides without a valid timestamp to an uncommitted version, then record and log their count."""
    invalid_df = get_invalid_time_rides(log, columns)
    invalid_df.write.parquet(version.path("quarantine"))
    n_quarantined = (
        log.sparkSession.read.schema(invalid_df.schema)
        .parquet(version.path("quarantine"))
        .count()
    )
    version.details["n_quarantined"] = n_quarantined
    if n_quarantined:
        logger.warning(
            "Rides without a valid time: %d, set aside in %s",
            n_quarantined,
            version.path("quarantine"),
        )


def import_ride_export(
    spark: SparkSession, export_path: str, output: str, strict: bool = False
) -> Version:
    """Publish CSV files with a common header as the typed ``rides`` table, adding ``utc_offset_minutes``.

    Timestamps may end in ``Z`` or a UTC offset and keep their wall-clock time; the added column holds the offset
    of ``hour_ts``. Empty fields become null. Rides without a valid ``hour_ts`` are quarantined, or fail the job if
    ``strict`` is set. The job also fails if no ride has a valid ``hour_ts``.

    Rides are parsed and staged in one pass, partitioned by validity. The valid partition becomes the published table.
    """
    raw_df = read_csv(spark, export_path).replace("", None)
    require_columns(raw_df, ["start_station_id", "hour_ts"], "the ride export")
    typed_df = conform_to_schema(
        raw_df.withColumn("utc_offset_minutes", utc_offset_minutes(col("hour_ts"))),
        RIDES_SCHEMA,
    )
    folder = VersionedFolder(spark, output)
    with staging_path(spark, folder.root) as staging_dir:
        log = materialize(
            typed_df.withColumn("_timed", col("hour_ts").isNotNull()),
            path=staging_dir,
            split_by="_timed",
        )
        invalid_df = log.filter(~col("_timed")).drop("_timed")
        require_any_valid_time(log)
        if strict:
            require_valid_times(invalid_df)
        with folder.publish() as version:
            write_quarantine(invalid_df, version)
            files.rename(spark, f"{staging_dir}/_timed=true", version.path("rides"))
    return version
