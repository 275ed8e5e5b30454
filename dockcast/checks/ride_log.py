"""Checks for ride log defects that fail a strict build or silently change its results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from dockcast.checks.tables import compute_join_cardinality
from dockcast.frames import available_columns, union_all
from dockcast.functions.keys import city_key, station_key
from dockcast.functions.times import floor_to_hour
from dockcast.operators.attributes import prepare_ordered_rides
from dockcast.schema import (
    CITY_HOUR_KEYS,
    FLAG_COLUMNS,
    HOUR_START_COLUMN,
    SITE_COLUMNS,
    STATION_KEYS,
    STATION_HOUR_KEYS,
    WEATHER_COLUMNS,
)
from dockcast.sources.scratch import materialize

# Grain name -> (grouping keys, columns expected to be constant within each group).
_GRAINS = {
    "station": (STATION_KEYS, SITE_COLUMNS),
    "city_hour": (CITY_HOUR_KEYS, [*WEATHER_COLUMNS, *FLAG_COLUMNS]),
    "hour": ([HOUR_START_COLUMN], FLAG_COLUMNS),
}
# Lookup tables that could be derived from distinct ride rows: name -> (join keys, value columns).
_LOOKUPS = {
    "site": (STATION_KEYS, SITE_COLUMNS),
    "weather": (CITY_HOUR_KEYS, WEATHER_COLUMNS),
    "flags": ([HOUR_START_COLUMN], FLAG_COLUMNS),
    "stations": (STATION_KEYS, []),
}


def summarize_ride_quality(rides: DataFrame) -> DataFrame:
    """Count, per city, rides with invalid hours, missing or non-normalized station ids, and exact duplicates."""
    hour = col("hour_ts")
    started_at = col("started_at")
    station = col("start_station_id")
    defects = {
        "n_no_hour": hour.isNull(),
        "n_recoverable": hour.isNull() & started_at.isNotNull(),
        "n_unfloored": hour != floor_to_hour(hour),
        "n_hour_mismatch": floor_to_hour(hour) != floor_to_hour(started_at),
        "n_no_station": station.isNull(),
        "n_respelled": station != station_key(station),
    }
    n_copies = col("n_copies")
    distinct_rides = rides.groupBy(rides.drop("ride_seq").columns).agg(
        count("*").alias("n_copies")
    )
    return distinct_rides.groupBy(city_key(col("city")).alias("city_key")).agg(
        F.sum(n_copies).alias("n_rides"),
        *(
            F.sum(when(defect, n_copies).otherwise(0)).alias(name)
            for name, defect in defects.items()
        ),
        F.sum(n_copies - 1).alias("n_repeats"),
    )


def count_attribute_conflicts(keyed_rides: DataFrame) -> DataFrame:
    """Count, per grain and column, the groups whose values conflict, are all null, or are null on the first ride."""
    rides = prepare_ordered_rides(keyed_rides)
    return union_all(
        _count_conflicts_at_grain(rides, grain, *columns)
        for grain, columns in _GRAINS.items()
    )


def compute_lookup_cardinalities(keyed_rides: DataFrame) -> DataFrame:
    """Measure the fan-out of joining the demand table to each lookup table of distinct ride values."""
    rides = prepare_ordered_rides(keyed_rides)
    station_hours = materialize(keyed_rides.select(STATION_HOUR_KEYS).distinct())
    return union_all(
        compute_join_cardinality(
            station_hours,
            rides.select(*keys, *available_columns(rides, values)).distinct(),
            keys,
        ).select(lit(name).alias("lookup_name"), "*")
        for name, (keys, values) in _LOOKUPS.items()
    )


def _count_conflicts_at_grain(
    rides: DataFrame, grain: str, keys: list[str], value_columns: list[str]
) -> DataFrame:
    flag_exprs = [
        expr(
            f"""struct(min({name}) < max({name}) AS conflicting, min({name}) IS NULL AS all_missing,
                min({name}) IS NOT NULL AND min_by({name}, ride_seq) IS NULL AS first_missing) AS {name}"""
        )
        for name in value_columns
    ]
    count_exprs = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_groups"),
            *(
                count_if(f"{name}.{flag}").alias(f"n_{flag}")
                for flag in ("conflicting", "all_missing", "first_missing")
            ),
        )
        for name in value_columns
    ]
    totals = (
        rides.groupBy(keys).agg(*flag_exprs).agg(array(*count_exprs).alias("tallies"))
    )
    return totals.select(lit(grain).alias("grain"), inline("tallies"))
