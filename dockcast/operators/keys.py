"""Derive city, station and hour keys for rides and targets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, IntegerType, TimestampNTZType

from dockcast.errors import DataError
from dockcast.frames import available_columns, require_columns
from dockcast.functions.keys import city_key, station_key
from dockcast.functions.times import timestamp_at_hour, floor_to_hour, weekly_slot
from dockcast.schema import (
    ALL_CITIES,
    CALENDAR_COLUMNS,
    HOUR_START_COLUMN,
    SITE_COLUMNS,
    STATION_HOUR_KEYS,
    WEATHER_COLUMNS,
)
from dockcast.sources.tables import coerce_column

# Candidate columns for a target's station and time, in order of precedence.
TARGET_STATION_COLUMNS = ("start_station_id", "station_id", "station_key")
TARGET_TIME_COLUMNS = (HOUR_START_COLUMN, "hour_ts")
# Ride log columns required for training.
TRAINING_COLUMNS = ("city", "start_station_id", "hour_ts")


@dataclass(frozen=True)
class LogColumns:
    """Column mapping for the city, station, timestamp and sequence number in an event log.

    The first column in ``times`` that exists in the log is used for all rows; there is no per-row fallback.
    The city and order columns are optional.
    """

    city: str = "city"
    station: str = "start_station_id"
    times: tuple[str, ...] = ("hour_ts", "started_at")
    order: str = "ride_seq"

    @property
    def unrelated(self) -> list[str]:
        """Departure attribute columns that do not apply when rides are keyed by end station or end time."""
        site_cols = SITE_COLUMNS if self.station == "end_station_id" else []
        return site_cols + (
            [*WEATHER_COLUMNS, *CALENDAR_COLUMNS] if "ended_at" in self.times else []
        )

    def time_of(self, rides: DataFrame) -> Column:
        time_cols = available_columns(rides, self.times)
        if not time_cols:
            raise DataError(
                f"The ride log needs a time column: {' or '.join(self.times)}"
            )
        return coerce_column(rides, time_cols[0], TimestampNTZType())


DEPARTURES = LogColumns()
ARRIVALS = LogColumns(station="end_station_id", times=("ended_at",))


def with_ride_keys(rides: DataFrame, columns: LogColumns = DEPARTURES) -> DataFrame:
    """Add ``city_key``, ``station_key`` and ``target_hour_start``, which is null if the timestamp is invalid.

    The raw city, station id and order columns are copied to their standard names, so downstream steps
    do not depend on the source schema.
    """
    require_columns(rides, [columns.station], "the ride log")
    column_mapping = {
        "city": columns.city,
        "start_station_id": columns.station,
        "ride_seq": columns.order,
    }
    standard_cols = {
        standard: col(source)
        for standard, source in column_mapping.items()
        if source in rides.columns
    }
    key_cols = {
        "city_key": (
            city_key(standard_cols["city"])
            if "city" in standard_cols
            else lit(ALL_CITIES)
        ),
        "station_key": station_key(standard_cols["start_station_id"]),
        HOUR_START_COLUMN: floor_to_hour(columns.time_of(rides)),
    }
    return rides.withColumns(standard_cols | key_cols).drop(
        *(column_mapping.keys() - standard_cols.keys()), *columns.unrelated
    )


def get_keyed_rides(rides: DataFrame, columns: LogColumns = DEPARTURES) -> DataFrame:
    """Filter to rides with a valid timestamp and add their key columns."""
    return with_ride_keys(rides.filter(columns.time_of(rides).isNotNull()), columns)


def get_latest_ride_keys(rides: DataFrame) -> DataFrame:
    """Return the keys of the latest ride per raw city and station id, which give the log's stations and end time.

    Keys are derived after aggregation to avoid computing them for every ride.
    """
    require_columns(rides, [DEPARTURES.station], "the ride log")
    by_raw_station = rides.groupBy(
        available_columns(rides, [DEPARTURES.city, DEPARTURES.station])
    )
    return get_keyed_rides(
        by_raw_station.agg(F.max(DEPARTURES.time_of(rides)).alias("hour_ts"))
    ).select(STATION_HOUR_KEYS)


def get_invalid_time_rides(
    rides: DataFrame, columns: LogColumns = DEPARTURES
) -> DataFrame:
    """Return the rows that ``get_keyed_rides`` filters out, unchanged."""
    return rides.filter(columns.time_of(rides).isNull())


def require_valid_times(rides: DataFrame, columns: LogColumns = DEPARTURES) -> None:
    n_invalid = get_invalid_time_rides(rides, columns).count()
    if n_invalid:
        raise DataError(f"Rides without a valid time: {n_invalid}")


def require_any_valid_time(rides: DataFrame, columns: LogColumns = DEPARTURES) -> None:
    if get_keyed_rides(rides, columns).isEmpty():
        raise DataError(f"No ride has a valid time; rides without one: {rides.count()}")


def filter_training_rides(rides: DataFrame) -> DataFrame:
    """Return the keyed rides used for training: those with a non-null city and a valid ``hour_ts``."""
    require_columns(rides, TRAINING_COLUMNS, "the ride log")
    return get_keyed_rides(rides).filter(col("city").isNotNull())


def resolve_target_time(targets: DataFrame) -> Column:
    """Return the target hour from a time column, falling back to ``date`` and ``hour`` if there is none."""
    if time_cols := available_columns(targets, TARGET_TIME_COLUMNS):
        return floor_to_hour(coerce_column(targets, time_cols[0], TimestampNTZType()))
    require_columns(targets, ["date", "hour"], "targets without a time column")
    return timestamp_at_hour(
        coerce_column(targets, "date", DateType()),
        coerce_column(targets, "hour", IntegerType()),
    )


def with_station_keys(df: DataFrame) -> DataFrame:
    """Add ``city_key`` and ``station_key`` to targets or labels."""
    station_cols = available_columns(df, TARGET_STATION_COLUMNS)
    if not station_cols:
        raise DataError(
            f"The table needs a station column: {' or '.join(TARGET_STATION_COLUMNS)}"
        )
    city_cols = available_columns(df, ["city", "city_key"])
    return df.withColumns(
        {
            "city_key": city_key(col(city_cols[0])) if city_cols else lit(ALL_CITIES),
            "station_key": station_key(col(station_cols[0])),
        }
    )


def with_target_keys(targets: DataFrame) -> DataFrame:
    """Add station keys, ``hour`` and ``weekday`` to targets.

    Existing ``hour`` and ``weekday`` columns are used only if both are present; otherwise both are derived.
    """
    if {"hour", "weekday"} <= set(targets.columns):
        slot_cols = {
            name: coerce_column(targets, name, IntegerType())
            for name in ("hour", "weekday")
        }
    else:
        slot_cols = weekly_slot(resolve_target_time(targets))
    return with_station_keys(targets).withColumns(slot_cols)


def get_valid_time_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a valid time, truncated to the hour in ``target_hour_start``."""
    return requests.withColumn(HOUR_START_COLUMN, resolve_target_time(requests)).filter(
        col(HOUR_START_COLUMN).isNotNull()
    )


def get_invalid_time_requests(requests: DataFrame) -> DataFrame:
    """Return the rows that ``get_valid_time_requests`` filters out, unchanged."""
    return requests.filter(resolve_target_time(requests).isNull())
