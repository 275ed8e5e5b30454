"""Build the forecaster's 29 features, using the same expressions for training and inference."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, cos, lit, sin
from pyspark.sql.types import DoubleType

from dockcast.functions.numbers import nan_to_null
from dockcast.functions.times import weekly_slot
from dockcast.operators.attributes import first_ride_values
from dockcast.operators.grids import join_station_attributes
from dockcast.operators.keys import with_target_keys
from dockcast.operators.levels import LevelLookup
from dockcast.schema import (
    CITY_HOUR_KEYS,
    FLAG_COLUMNS,
    HOUR_START_COLUMN,
    SITE_COLUMNS,
    STATION_HOUR_KEYS,
    WEATHER_COLUMNS,
)
from dockcast.sources.scratch import broadcast_if_small, materialize
from dockcast.sources.tables import coerce_column

BASELINE_FEATURE = "stat_baseline_pred"
# Maps each categorical feature to the target-encoded column used by tree models.
CATEGORY_ENCODINGS = {
    "city_key": "city_mean_demand",
    "station_key": "station_mean_demand",
}
# Numeric features, in model input order.
NUMERIC_FEATURES = [
    "hour_sin",
    "hour_cos",
    "weekday_sin",
    "weekday_cos",
    "is_weekend",
    "is_holiday",
    "is_working_day",
    "start_lat",
    "start_lng",
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "precipitation",
    "rain",
    "snowfall",
    "cloud_cover",
    "wind_speed_10m",
    "bike_lane_length_500m",
    "park_area_500m",
    "university_count_1000m",
    "office_poi_count_1000m",
    "retail_poi_count_1000m",
    "restaurant_cafe_count_500m",
    "transit_stop_count_500m",
    "distance_to_nearest_rail_station",
    "distance_to_city_center",
    BASELINE_FEATURE,
]
FEATURES = [*CATEGORY_ENCODINGS, *NUMERIC_FEATURES]
# Features that need no demand history: time, calendar, weather and site attributes.
CONTEXT_FEATURES = [name for name in NUMERIC_FEATURES if name != BASELINE_FEATURE]
# Features that are constant per station and per city-hour, respectively, in the training data.
STATION_FEATURES = [*CATEGORY_ENCODINGS, *SITE_COLUMNS]
HOUR_FEATURES = [name for name in CONTEXT_FEATURES if name not in STATION_FEATURES]


def with_context_features(df: DataFrame) -> DataFrame:
    """Add the context features as doubles to a DataFrame with ``hour`` and ``weekday`` columns.

    Both are cyclically encoded so that 23:00 is adjacent to midnight and Sunday to Monday. A feature
    is null if its value is NaN or its source column is missing.
    """
    features: dict[str, Column] = {}
    for name, period in (("hour", 24), ("weekday", 7)):
        angle = 2 * math.pi * col(name) / period
        features |= {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
    input_cols = set(df.columns)
    for name in CONTEXT_FEATURES:
        if name not in features:
            source_cols = [
                source
                for source in (name.removeprefix("is_"), name)
                if source in input_cols
            ]
            value = (
                coerce_column(df, source_cols[0], DoubleType())
                if source_cols
                else lit(None).cast("double")
            )
            features[name] = nan_to_null(value)
    return df.withColumns(features)


def with_history_features(df: DataFrame, baseline: LevelLookup) -> DataFrame:
    """Add the baseline feature and target-encode city and station with their mean training demand.

    Station cardinality can be too high for MLlib's indexers, which hold all categories in memory, and the baseline
    already provides these means. Unseen stations fall back to the city mean, and unseen cities to the global mean.
    """
    encodings = {
        CATEGORY_ENCODINGS["city_key"]: coalesce("level_city", "level_7"),
        CATEGORY_ENCODINGS["station_key"]: coalesce("level_3", "level_city", "level_7"),
    }
    return baseline.most_specific(df, BASELINE_FEATURE, also=encodings)


def get_tree_input_columns(features: Sequence[str]) -> list[str]:
    """Map feature names to numeric input columns, replacing categorical features with their encodings."""
    return [CATEGORY_ENCODINGS.get(name, name) for name in features]


def build_inference_features(targets: DataFrame, baseline: LevelLookup) -> DataFrame:
    """Add all features to targets. Site, weather and calendar values come from the targets themselves."""
    return with_history_features(
        with_context_features(with_target_keys(targets)), baseline
    )


def get_training_conditions(
    keyed_rides: DataFrame, calendar_keys: Sequence[str] = (HOUR_START_COLUMN,)
) -> DataFrame:
    """Return the weather and calendar flags used in training for each city-hour.

    Weather comes from the first ride of the city-hour. By default, flags come from the hour's first ride
    across all cities; pass ``CITY_HOUR_KEYS`` as ``calendar_keys`` if holidays differ by city.
    """
    first_rides = materialize(
        first_ride_values(
            keyed_rides, CITY_HOUR_KEYS, [*WEATHER_COLUMNS, *FLAG_COLUMNS]
        )
    )
    flags = first_ride_values(first_rides, calendar_keys, FLAG_COLUMNS).drop("ride_seq")
    return first_rides.drop("ride_seq", *FLAG_COLUMNS).join(flags, list(calendar_keys))


def with_training_history_features(
    panel: DataFrame, baseline: LevelLookup
) -> DataFrame:
    """Add the weekly slot and the history features to a training panel."""
    return with_history_features(
        panel.withColumns(weekly_slot(col(HOUR_START_COLUMN))), baseline
    )


def build_training_features(
    panel: DataFrame, stations: DataFrame, conditions: DataFrame, baseline: LevelLookup
) -> DataFrame:
    """Build the labelled feature table for a training panel.

    The baseline feature includes each row's own demand (target leakage), so evaluate models on later data only.
    """
    df = with_training_history_features(panel, baseline)
    df = join_station_attributes(df, stations).join(
        broadcast_if_small(conditions), CITY_HOUR_KEYS, "left"
    )
    return with_context_features(df).select(
        *STATION_HOUR_KEYS, *NUMERIC_FEATURES, "demand", *CATEGORY_ENCODINGS.values()
    )
