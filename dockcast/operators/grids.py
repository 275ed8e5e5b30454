"""Build grids of the station-hours that a dataset covers, including those with no rides.

A grid has one row per station and ``date``, with the hours of that day stored as a bitmask in ``hours``.
This form is up to 24 times smaller than the hourly panel, so grids are filtered, sampled, assigned ids
and shuffled before ``build_zero_filled_panel`` expands them.
"""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    try_element_at,
    when,
)

from dockcast.frames import join_large
from dockcast.functions.numbers import seeded_hash
from dockcast.functions.times import add_hours, timestamp_at_hour, hours_between
from dockcast.operators.demand import get_city_time_bounds, summarise_station_activity
from dockcast.operators.numbering import with_running_offset
from dockcast.schema import HOUR_START_COLUMN, STATION_KEYS
from dockcast.sources.scratch import broadcast_if_small, broadcast_stored_if_small

STATION_DAY = [*STATION_KEYS, "date"]
CITY_DAY = ["city_key", "date"]
PANEL_ROWS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class ActiveWindowConfig:
    """Buffers and minimum length that extend a station's ride span into the window in which it is considered open."""

    hours_before: int = 24
    hours_after: int = 24
    min_hours: int = 72

    def __post_init__(self):
        if min(self.hours_before, self.hours_after) < 0:
            raise ValueError("Window buffers must not be negative")
        if self.min_hours < 1:
            raise ValueError("The minimum window must be at least 1 hour")


def validate_hours(hours: Collection[int] | None) -> None:
    invalid = [hour for hour in hours or () if hour not in range(24)]
    if invalid:
        raise ValueError(f"Hours of the day run from 0 to 23, not {invalid}")


def validate_hour_caps(max_hours_by_city: Mapping[str, int] | None) -> None:
    invalid = {
        city: cap
        for city, cap in (max_hours_by_city or {}).items()
        if cap is None or cap < 1
    }
    if invalid:
        raise ValueError(f"Hour caps must be at least 1, not {invalid}")


def compute_active_windows(
    demand: DataFrame, config: ActiveWindowConfig = ActiveWindowConfig()
) -> DataFrame:
    """Return each station's activity summary, city time bounds, ``window_start`` and ``window_end``.

    A buffered window shorter than the minimum is padded equally on both sides, with any odd hour added at the end.
    It is then clipped to the city's time bounds, so the result can still be shorter than the minimum.
    """
    start = add_hours(col("first_active_hour"), -config.hours_before)
    end = add_hours(col("last_active_hour"), config.hours_after)
    padding_hours = greatest(config.min_hours - 1 - hours_between(start, end), lit(0))
    stations = summarise_station_activity(demand)
    return _with_city_bounds(stations, demand).select(
        *stations.columns,
        "city_min_hour",
        "city_max_hour",
        greatest(add_hours(start, -floor(padding_hours / 2)), "city_min_hour").alias(
            "window_start"
        ),
        least(add_hours(end, ceil(padding_hours / 2)), "city_max_hour").alias(
            "window_end"
        ),
    )


def build_span_grid(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Build a grid of every hour from ``start_col`` to ``end_col``, inclusive, for each station."""
    first_day = col(start_col).cast("date")
    last_day = col(end_col).cast("date")
    start_hour = when(col("date") == first_day, F.hour(start_col)).otherwise(0)
    end_hour_exclusive = when(col("date") == last_day, F.hour(end_col) + 1).otherwise(
        24
    )
    return (
        spans.filter(col(start_col) <= col(end_col))
        .withColumn("date", explode(sequence(first_day, last_day)))
        .select(
            *STATION_DAY,
            (_hour_bit(end_hour_exclusive) - _hour_bit(start_hour)).alias("hours"),
        )
    )


def build_active_window_grid(
    demand: DataFrame,
    config: ActiveWindowConfig = ActiveWindowConfig(),
    stations: DataFrame | None = None,
) -> DataFrame:
    """Build a grid of every hour in each station's active window, optionally restricted to ``stations``."""
    windows = compute_active_windows(demand, config)
    if stations is not None:
        windows = join_large(windows, stations, STATION_KEYS, "left_semi")
    return build_span_grid(windows, "window_start", "window_end")


def full_grid(demand: DataFrame) -> DataFrame:
    """Build a grid of every station at every hour between its city's first and last ride."""
    stations = demand.select(STATION_KEYS).distinct()
    return build_span_grid(
        _with_city_bounds(stations, demand), "city_min_hour", "city_max_hour"
    )


def build_forecast_grid(demand: DataFrame, n_hours: int) -> DataFrame:
    """Build a grid of every station for the ``n_hours`` hours after its city's last ride."""
    if n_hours < 1:
        raise ValueError("A forecast covers at least 1 hour")
    history_end = col("city_max_hour")
    stations = _with_city_bounds(demand.select(STATION_KEYS).distinct(), demand)
    spans = stations.withColumns(
        {"first": add_hours(history_end, 1), "last": add_hours(history_end, n_hours)}
    )
    return build_span_grid(spans, "first", "last")


def observed_grid(demand: DataFrame) -> DataFrame:
    """Build a grid of only the station-hours that had a ride."""
    return _aggregate_by_day(demand, STATION_KEYS)


def training_grid(demand: DataFrame) -> DataFrame:
    """Build a grid of every station at every hour in which its city had a ride."""
    city_days = broadcast_if_small(_aggregate_by_day(demand, ["city_key"]))
    return demand.select(STATION_KEYS).distinct().join(city_days, "city_key")


def keep_hours(grid: DataFrame, hours: Collection[int] | None) -> DataFrame:
    """Filter the grid to the given hours of the day. ``None`` keeps all hours; an empty list keeps none."""
    validate_hours(hours)
    if hours is None:
        return grid
    return _apply_hour_mask(grid, lit(sum(1 << int(hour) for hour in set(hours))))


def cap_hours_per_city(
    grid: DataFrame, max_hours_by_city: Mapping[str, int] | None, seed: int
) -> DataFrame:
    """Sample up to the given number of distinct hours for each listed city, keeping all stations at those hours.

    Sampling depends only on seed, city and hour, so each city is sampled independently.
    """
    validate_hour_caps(max_hours_by_city)
    if not max_hours_by_city:
        return grid
    cap_map = create_map(
        *(lit(item) for entry in max_hours_by_city.items() for item in entry)
    )
    cap = try_element_at(cap_map, col("city_key"))
    sample_window = Window.partitionBy("city_key").orderBy(
        seeded_hash(seed, "city_key", HOUR_START_COLUMN), HOUR_START_COLUMN
    )
    sampled_hours = (
        build_city_calendar(grid.filter(cap.isNotNull()))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .filter(getbit("hours", "hour") == 1)
        .withColumn(HOUR_START_COLUMN, timestamp_at_hour(col("date"), col("hour")))
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= cap)
    )
    sampled_days = broadcast_if_small(
        _aggregate_by_day(sampled_hours, ["city_key"]).withColumnRenamed(
            "hours", "drawn"
        )
    )
    hour_mask = when(cap.isNull(), col("hours")).otherwise(coalesce("drawn", lit(0)))
    return _apply_hour_mask(
        grid.join(sampled_days, CITY_DAY, "left"), hour_mask
    ).select(grid.columns)


def build_city_calendar(grid: DataFrame) -> DataFrame:
    """Return a bitmask per city and day of the hours covered by at least one station in the grid."""
    return grid.groupBy(CITY_DAY).agg(bit_or("hours").alias("hours"))


def with_id_offsets(grid: DataFrame) -> DataFrame:
    """Add the offsets that ``build_zero_filled_panel`` uses to assign consecutive 0-based ids by station and hour."""
    return with_running_offset(grid, STATION_DAY, "first_id", size=bit_count("hours"))


def build_zero_filled_panel(
    grid: DataFrame, demand: DataFrame, by_date: bool = False
) -> DataFrame:
    """Expand the grid to one row per station-hour with its demand, using 0 for hours with no rides.

    The grid and counts are combined in a single shuffle by station before the hours are exploded. The result
    stays partitioned by station, so per-station joins and windows need no further shuffle. With ``by_date``,
    it is range-partitioned by date instead, so each partition holds a few consecutive days.
    """
    # Set the partition count explicitly, since AQE would size partitions from the data before the explode.
    [(n_rows,)] = grid.agg(F.sum(bit_count("hours"))).collect()
    parallelism = grid.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil((n_rows or 0) / PANEL_ROWS_PER_PARTITION))
    counts = demand.select(
        *STATION_KEYS,
        col(HOUR_START_COLUMN).cast("date").alias("date"),
        F.hour(HOUR_START_COLUMN).alias("hour"),
        "demand",
    )
    id_aggs = (
        [F.max("first_id").alias("first_id")] if "first_id" in grid.columns else []
    )
    demand_by_hour = array(
        *(expr(f"sum(if(hour = {hour}, demand, 0))") for hour in range(24))
    )
    combined = grid.unionByName(counts, allowMissingColumns=True)
    if by_date:
        repartitioned = combined.repartitionByRange(n_partitions, "date", *STATION_KEYS)
    else:
        repartitioned = combined.repartition(n_partitions, *STATION_KEYS)
    panel = (
        repartitioned.groupBy(STATION_DAY)
        .agg(bit_or("hours").alias("hours"), demand_by_hour.alias("by_hour"), *id_aggs)
        .select(*grid.columns, posexplode("by_hour").alias("hour", "demand"))
        .filter(getbit("hours", "hour") == 1)
    )
    columns = [
        *STATION_KEYS,
        timestamp_at_hour(col("date"), col("hour")).alias(HOUR_START_COLUMN),
        "demand",
    ]
    if id_aggs:
        earlier_hours_mask = col("hours").bitwiseAND(_hour_bit(col("hour")) - 1)
        columns.insert(0, (col("first_id") + bit_count(earlier_hours_mask)).alias("id"))
    return panel.select(columns)


def build_training_panel(
    demand: DataFrame, predicate: Column | None = None
) -> DataFrame:
    """Build the zero-filled training panel, optionally filtered by a ``predicate`` on city, station and hour."""
    if predicate is None:
        return build_zero_filled_panel(training_grid(demand), demand)
    return build_zero_filled_panel(
        training_grid(demand), demand.filter(predicate)
    ).filter(predicate)


def join_station_attributes(panel: DataFrame, stations: DataFrame) -> DataFrame:
    """Left-join a stored table with one row per station. The panel is not shuffled, even without a broadcast."""
    return panel.join(broadcast_stored_if_small(stations), STATION_KEYS, "left")


def _with_city_bounds(stations: DataFrame, demand: DataFrame) -> DataFrame:
    return stations.join(broadcast_if_small(get_city_time_bounds(demand)), "city_key")


def _hour_bit(hour: Column) -> Column:
    return call_function("shiftleft", lit(1), hour)


def _aggregate_by_day(hourly_df: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate hourly rows into one ``hours`` bitmask per key and day."""
    day = col(HOUR_START_COLUMN).cast("date").alias("date")
    return hourly_df.groupBy(*keys, day).agg(
        bit_or(_hour_bit(F.hour(HOUR_START_COLUMN))).alias("hours")
    )


def _apply_hour_mask(grid: DataFrame, hour_mask: Column) -> DataFrame:
    return grid.withColumn("hours", col("hours").bitwiseAND(hour_mask)).filter(
        col("hours") != 0
    )
