"""DuckDB reference SQL for the queries in ``features``."""

from dockcast.operators.features import NUMERIC_FEATURES
from dockcast.queries.shared_sql import (
    VALID_REQUESTS,
    BASELINE_CTES,
    GRID_ROWS,
    LEVEL_NUMBERS,
    NAN_AS_NULL,
    format_each,
    with_baseline,
)
from dockcast.schema import FLAG_COLUMNS, SITE_COLUMNS, WEATHER_COLUMNS

_DERIVED_FEATURES = f"""sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
    {format_each("{0} AS is_{0}", FLAG_COLUMNS)}"""


def _join_first_ride(join_keys: str, columns: list[str]) -> str:
    first_rides = f"SELECT DISTINCT ON ({join_keys}) {join_keys}, {', '.join(columns)} FROM keyed ORDER BY ride_seq"
    return f"JOIN ({first_rides}) USING ({join_keys})"


TRAINING_FEATURES = f"""
    WITH {BASELINE_CTES}
    SELECT city_key, station_key, target_hour_start, {format_each(NAN_AS_NULL, NUMERIC_FEATURES)}, demand
    FROM (
        SELECT *, {_DERIVED_FEATURES} FROM {with_baseline(GRID_ROWS)}
        {_join_first_ride("city_key, station_key", SITE_COLUMNS)}
        {_join_first_ride("city_key, target_hour_start", WEATHER_COLUMNS)}
        {_join_first_ride("target_hour_start", FLAG_COLUMNS)}
    )"""

INFERENCE_FEATURES = f"""
    WITH {BASELINE_CTES}
    SELECT id, city_key, station_key, {format_each(NAN_AS_NULL, NUMERIC_FEATURES)}
    FROM (
        SELECT *, {_DERIVED_FEATURES}, NULL AS apparent_temperature, NULL AS snowfall
        FROM {with_baseline(VALID_REQUESTS)}
    )"""

RECENT_DEMAND_FEATURES = f"""
    WITH {BASELINE_CTES}
    SELECT own.city_key, own.station_key, own.target_hour_start, own.demand,
        count(past.demand) AS n_recent, avg(past.demand) AS recent_station_hour_mean
    FROM grid AS own
    LEFT JOIN grid AS past
        ON past.city_key = own.city_key AND past.station_key = own.station_key AND past.hour = own.hour
        AND past.target_hour_start < own.target_hour_start
        AND past.target_hour_start >= own.target_hour_start - INTERVAL 7 DAY
    GROUP BY ALL"""

LEAVE_ONE_OUT_BASELINE = f"""
    WITH {BASELINE_CTES}
    SELECT city_key, station_key, target_hour_start, demand,
        CASE {format_each("WHEN n_{0} > 1 THEN {0}", LEVEL_NUMBERS, " ")} END AS baseline_level,
        CASE {format_each("WHEN n_{0} > 1 THEN (round(mean_{0} * n_{0}) - demand) / (n_{0} - 1)", LEVEL_NUMBERS, " ")}
        END AS baseline_without_row
    FROM {with_baseline(GRID_ROWS)}"""

MOST_RECENT_ROWS = f"""
    WITH {BASELINE_CTES}
    SELECT city_key, station_key, target_hour_start, demand FROM grid
    ORDER BY target_hour_start DESC, city_key DESC, station_key DESC LIMIT 100000"""
