"""Build probes: unlabelled targets for smoke-testing models, derived from rides with their raw key values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
)

from dockcast.errors import DataError
from dockcast.frames import available_columns
from dockcast.functions.times import calendar_parts, weekend_flag
from dockcast.operators.attributes import RAW_STATION_KEY, station_hour_features
from dockcast.operators.keys import get_keyed_rides
from dockcast.schema import ALL_CITIES, HOUR_START_COLUMN
from dockcast.sources.scratch import broadcast_if_small, materialize

_PROBE_KEY = [*RAW_STATION_KEY, HOUR_START_COLUMN]
# Callers often omit these columns from their targets, so models must not require them.
OPTIONAL_TARGET_COLUMNS = ("hour", "apparent_temperature", "snowfall")


def build_all_probes(rides: DataFrame) -> DataFrame:
    """Build one probe per raw city, raw station id and hour, materialised to keep the generated ids stable."""
    probes = _to_targets(station_hour_features(_prepare_probe_rides(rides)))
    return materialize(probes.select(monotonically_increasing_id().alias("id"), "*"))


def build_first_probes(rides: DataFrame, n_probes: int = 128) -> DataFrame:
    """Build the first ``n_probes`` probes in key order, nulls last, with ids starting at 0.

    Keys are selected first so that features are computed only for the matching rides.
    """
    keyed_rides = _prepare_probe_rides(rides)
    order_by = [asc_nulls_last(name) for name in _PROBE_KEY]
    first_keys = (
        keyed_rides.select(_PROBE_KEY).distinct().orderBy(order_by).limit(n_probes)
    )
    lookup_keys = broadcast_if_small(first_keys)
    matched_rides = keyed_rides.join(
        lookup_keys,
        [keyed_rides[name].eqNullSafe(lookup_keys[name]) for name in _PROBE_KEY],
        "left_semi",
    )
    probes = (
        _to_targets(station_hour_features(matched_rides))
        .orderBy(order_by)
        .limit(n_probes)
    )
    return probes.select(
        (row_number().over(Window.orderBy(order_by)) - 1).cast("long").alias("id"), "*"
    )


def _prepare_probe_rides(rides: DataFrame) -> DataFrame:
    keyed_rides = get_keyed_rides(rides)
    if keyed_rides.isEmpty():
        raise DataError("No probes can be made: no ride has a valid time")
    return (
        keyed_rides
        if available_columns(keyed_rides, ["city"])
        else keyed_rides.withColumn("city", lit(ALL_CITIES))
    )


def _to_targets(features: DataFrame) -> DataFrame:
    hour = col(HOUR_START_COLUMN)
    return features.withColumns(
        {"hour_ts": hour, **calendar_parts(hour), "weekend": weekend_flag(hour)}
    )
