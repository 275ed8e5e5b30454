"""Extract station, weather and calendar attribute tables from denormalised ride records.

Conflicting values are resolved by ride order. Datasets use the *first non-null* value of each column, which
can combine several rides. Training uses all values from the *first ride*, including nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from dockcast.frames import available_columns
from dockcast.functions.keys import station_key
from dockcast.functions.numbers import nan_to_null
from dockcast.schema import (
    CALENDAR_COLUMNS,
    CITY_HOUR_KEYS,
    HOUR_START_COLUMN,
    SITE_COLUMNS,
    STATION_KEYS,
    WEATHER_COLUMNS,
)

RAW_STATION_KEY = ["city", "start_station_id"]
_ATTRIBUTE_COLUMNS = [
    *RAW_STATION_KEY,
    *SITE_COLUMNS,
    *WEATHER_COLUMNS,
    *CALENDAR_COLUMNS,
]
# Maps each endpoint of a station's active span to the aggregate that computes it from the ride hours.
ACTIVE_SPAN_AGGREGATES = {"first_active_hour": F.min, "last_active_hour": F.max}


def prepare_ordered_rides(keyed_rides: DataFrame) -> DataFrame:
    """Replace NaN attributes with null and add ``ride_seq`` if it is missing.

    The generated ``ride_seq`` orders rides deterministically by hour, then by a hash of their attributes.
    """
    attribute_cols = available_columns(keyed_rides, _ATTRIBUTE_COLUMNS)
    double_cols = [
        name
        for name, dtype in keyed_rides.dtypes
        if name in attribute_cols and dtype == "double"
    ]
    column_exprs = {name: nan_to_null(col(name)) for name in double_cols}
    if "ride_seq" not in keyed_rides.columns:
        column_exprs["ride_seq"] = struct(
            HOUR_START_COLUMN, xxhash64(to_json(struct(*attribute_cols)))
        )
    return keyed_rides.withColumns(column_exprs)


def first_known(name: str, order: str = "ride_seq") -> Column:
    """Return an aggregate expression for the column's first non-null value, ordered by ``order``."""
    return expr(f"min_by({name}, {_order_if_not_null(name, order)}) AS {name}")


def station_metadata(keyed_rides: DataFrame, with_span: bool = False) -> DataFrame:
    """Return each station's first non-null raw city, raw id and site values. ``with_span`` adds its active span."""
    return _aggregate_first_non_null(
        keyed_rides, STATION_KEYS, [*RAW_STATION_KEY, *SITE_COLUMNS], with_span
    )


def active_span_endpoints(stations: DataFrame) -> DataFrame:
    """Return each station's first and last active hour as a demand table with null counts.

    These two rows per station are enough to compute city time bounds and station active windows.
    """
    null_demand = lit(None).cast("long")
    return stations.select(
        *STATION_KEYS,
        explode(array(*ACTIVE_SPAN_AGGREGATES)).alias(HOUR_START_COLUMN),
        null_demand.alias("demand"),
    )


def city_hour_metadata(keyed_rides: DataFrame) -> DataFrame:
    """Return the first non-null weather and calendar values for each city-hour with a ride."""
    return _aggregate_first_non_null(
        keyed_rides, CITY_HOUR_KEYS, [*WEATHER_COLUMNS, *CALENDAR_COLUMNS]
    )


def station_hour_features(keyed_rides: DataFrame) -> DataFrame:
    """Return the first non-null features per raw city, raw station id and hour. Ids are not normalised."""
    keys = [*available_columns(keyed_rides, RAW_STATION_KEY), HOUR_START_COLUMN]
    feature_cols = available_columns(
        keyed_rides,
        [*SITE_COLUMNS, *WEATHER_COLUMNS, "holiday", "holiday_name", "working_day"],
    )
    return _aggregate_or_distinct(
        prepare_ordered_rides(keyed_rides),
        keys,
        [first_known(name) for name in feature_cols],
    )


def first_ride_values(
    keyed_rides: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``ride_seq`` and the given columns from the first ride per key, skipping missing columns."""
    value_aggs = [
        min_by(name, "ride_seq").alias(name)
        for name in available_columns(keyed_rides, columns)
    ]
    return (
        prepare_ordered_rides(keyed_rides)
        .groupBy(*keys)
        .agg(F.min("ride_seq").alias("ride_seq"), *value_aggs)
    )


def training_station_table(keyed_rides: DataFrame) -> DataFrame:
    """Return the site values of each station's first ride. Ids are normalised once per raw id, not per ride."""
    raw_stations = first_ride_values(
        keyed_rides, ["city_key", "start_station_id"], SITE_COLUMNS
    )
    normalised = raw_stations.withColumn(
        "station_key", station_key(col("start_station_id"))
    )
    return first_ride_values(normalised, STATION_KEYS, SITE_COLUMNS)


def _order_if_not_null(name: str, order: str) -> str:
    return f"if({name} IS NULL, NULL, {order})"


def _aggregate_or_distinct(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    return (
        df.groupBy(*keys).agg(*aggregates)
        if aggregates
        else df.select(*keys).distinct()
    )


def _aggregate_first_non_null(
    keyed_rides: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    with_span: bool = False,
) -> DataFrame:
    """Return the first non-null values per key, optimised for keys with many rides.

    Spark uses sort aggregation for string values, so rides are first hash-aggregated to one row per key and
    combination of strings. Sorting and station id normalisation then run only on that much smaller result.
    """
    value_cols = available_columns(keyed_rides, columns)
    dtypes = dict(keyed_rides.dtypes)
    string_cols = [name for name in value_cols if dtypes[name] == "string"]
    order_aggs = [
        expr(f"min({_order_if_not_null(name, 'ride_seq')}) AS {name}_place")
        for name in value_cols
    ]
    non_string_aggs = [
        first_known(name) for name in value_cols if name not in string_cols
    ]
    derived_keys = (
        {"station_key": station_key(col("start_station_id"))}
        if "start_station_id" in string_cols
        else {}
    )
    raw_keys = [key for key in keys if key not in derived_keys]
    partial_aggs = order_aggs + non_string_aggs
    final_aggs = [first_known(name, f"{name}_place") for name in value_cols]
    if with_span:
        partial_aggs += [
            agg_fn(HOUR_START_COLUMN).alias(name)
            for name, agg_fn in ACTIVE_SPAN_AGGREGATES.items()
        ]
        final_aggs += [
            agg_fn(name).alias(name) for name, agg_fn in ACTIVE_SPAN_AGGREGATES.items()
        ]
    pre_aggregated = _aggregate_or_distinct(
        prepare_ordered_rides(keyed_rides), [*raw_keys, *string_cols], partial_aggs
    ).withColumns(derived_keys)
    return _aggregate_or_distinct(pre_aggregated, keys, final_aggs)
