"""Synthetic data with a known demand pattern, used to verify that models learn.

The baseline cannot capture the rain effect, so the tree model must learn it.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from dockcast.models.boosting import TreeSettings
from dockcast.schema import LABELS_SCHEMA, TARGETS_SCHEMA
from tests.support import make_timestamp, ride, ride_log, create_df

SMALL_TREE_SETTINGS = TreeSettings(n_trees=20, depth=3, learning_rate=0.25)

TRAINING_DAYS = range(21)
VALIDATION_DAYS = range(21, 28)
HOURS = range(7, 19)
STATIONS = [("Vorn", str(number)) for number in range(8)] + [("Hamlet", "0")]


def make_station_hours(days: range, stations: list[tuple]) -> list[dict]:
    records = []
    for day in days:
        for hour in HOURS:
            is_raining = random.Random(day * 24 + hour).random() < 0.3
            is_working_day = day % 7 < 5
            for city, station in stations:
                station_effect = int(station or 0) % 4
                rush_hour_effect = 3 if is_working_day and hour in (8, 17) else 0
                features = {
                    "precipitation": 2.0 * is_raining,
                    "working_day": int(is_working_day),
                }
                demand = max(0, 1 + station_effect + rush_hour_effect - 2 * is_raining)
                records.append(
                    ride(
                        city,
                        station,
                        make_timestamp(day, hour),
                        transit_stop_count_500m=station_effect,
                        demand=demand,
                        **features
                    )
                )
    return records


def make_synthetic_rides(spark: SparkSession, days: range = TRAINING_DAYS) -> DataFrame:
    return ride_log(
        spark,
        [
            record
            for record in make_station_hours(days, STATIONS)
            for _ in range(record["demand"])
        ],
    )


def make_synthetic_targets_and_labels(
    spark: SparkSession,
) -> tuple[DataFrame, DataFrame]:
    """Build targets and labels for the validation week, including an unseen station, an unseen city and null keys."""
    records = make_station_hours(
        VALIDATION_DAYS, [*STATIONS, ("Vorn", "99"), ("Newtown", "1"), (None, None)]
    )
    for target_id, record in enumerate(records):
        hour_ts = record["hour_ts"]
        record |= {
            "id": target_id,
            "target_hour_start": hour_ts,
            "hour": hour_ts.hour,
            "weekday": hour_ts.weekday(),
        }
    return create_df(spark, TARGETS_SCHEMA, records), create_df(
        spark, LABELS_SCHEMA, records
    )
