"""DuckDB reference SQL for the queries in ``panels``."""

from dockcast.queries.shared_sql import (
    BASELINE_CTES,
    KEYED_RIDES_CTES,
    first_non_null,
    active_window_ctes,
)
from dockcast.schema import CALENDAR_COLUMNS, SITE_COLUMNS, WEATHER_COLUMNS

KEY_RIDES = f"""
    WITH {KEYED_RIDES_CTES}
    SELECT ride_seq, city_key, station_key, target_hour_start, hour(hour_ts) AS hour,
        isodow(hour_ts) - 1 AS weekday, hour_ts::DATE AS date
    FROM keyed"""

STATION_HOUR_DEMAND = f"WITH {KEYED_RIDES_CTES} FROM demand"

STATION_METADATA = f"""
    WITH {KEYED_RIDES_CTES}
    SELECT city_key, station_key, {first_non_null(["city", "start_station_id", *SITE_COLUMNS])}
    FROM keyed GROUP BY ALL"""

CITY_HOUR_METADATA = f"""
    WITH {KEYED_RIDES_CTES}
    SELECT city_key, target_hour_start, {first_non_null(WEATHER_COLUMNS + CALENDAR_COLUMNS)}
    FROM keyed GROUP BY ALL"""

TRAINING_STATION_TABLE = f"""
    WITH {KEYED_RIDES_CTES}
    SELECT DISTINCT ON (city_key, station_key) city_key, station_key, ride_seq, {", ".join(SITE_COLUMNS)}
    FROM keyed ORDER BY ride_seq"""

STATION_HOUR_FEATURES = f"""
    WITH {KEYED_RIDES_CTES}
    SELECT city, start_station_id, target_hour_start,
        {first_non_null([*SITE_COLUMNS, *WEATHER_COLUMNS, "holiday", "holiday_name", "working_day"])}
    FROM keyed GROUP BY ALL"""

STATION_ACTIVE_WINDOWS = (
    f"WITH {KEYED_RIDES_CTES}, {active_window_ctes(24)} FROM windows"
)

ACTIVE_WINDOW_GRID = (
    f"WITH {KEYED_RIDES_CTES}, {active_window_ctes(24)} FROM active_panel"
)

TRAINING_GRID = f"WITH {BASELINE_CTES} SELECT city_key, station_key, target_hour_start, demand FROM grid"
