"""DuckDB SQL reference implementations of the queries in ``datasets``."""

from dockcast.queries.panels_sql import STATION_HOUR_FEATURES
from dockcast.queries.shared_sql import (
    CSV_RECORDS_CTES,
    KEYED_RIDES_CTES,
    demand_ctes,
    format_each,
    first_non_null,
    parse_iso_timestamp,
    active_window_ctes,
)
from dockcast.schema import RIDE_FILE_SCHEMA, SITE_COLUMNS, WEATHER_COLUMNS

_PARSE_EXPR_BY_TYPE = {
    "string": "raw",
    "timestamp_ntz": parse_iso_timestamp("raw"),
    "date": "try_strptime(raw, '%Y-%m-%d')::DATE",
    "double": "nullif(try_cast(raw AS DOUBLE), 'NaN')",
    "int": "CASE WHEN try_cast(raw AS DOUBLE) = try_cast(raw AS INTEGER) THEN try_cast(raw AS INTEGER) END",
}
_TYPED_FIELDS = ", ".join(
    f"{_PARSE_EXPR_BY_TYPE[field.dataType.simpleString()].replace('raw', field.name)} AS {field.name}"
    for field in RIDE_FILE_SCHEMA
)
_CSV_RIDES_CTES = f"""{CSV_RECORDS_CTES},
    csv_rides AS (
        SELECT file_id, line_no, {_TYPED_FIELDS}
        FROM (
            SELECT file_id, line_no, {format_each("nullif(fields[list_position(header, '{0}')], '') AS {0}", RIDE_FILE_SCHEMA.names)}
            FROM records WHERE has_station AND time_column IS NOT NULL AND NOT malformed
        )
    )"""
_DAYTIME_PANEL = "active_panel WHERE hour(target_hour_start) BETWEEN 6 AND 22"
_FORMATTED_HOUR = "strftime(target_hour_start, '%Y-%m-%d %H:%M:%S')"
_TIME_PARTS = """hour(target_hour_start) AS hour, isodow(target_hour_start) - 1 AS weekday,
    strftime(target_hour_start, '%Y-%m-%d') AS date, (isodow(target_hour_start) > 5)::INTEGER AS weekend"""
_LABELS_BY_KEY = f"SELECT id, city_key, station_key, {_FORMATTED_HOUR} AS target_hour_start, demand FROM numbered"
_LABELS = f"""
    SELECT id, city, start_station_id, {_FORMATTED_HOUR} AS target_hour_start, demand
    FROM numbered JOIN spellings USING (city_key, station_key)"""


def _dataset_ctes(source: str) -> str:
    return f"""{active_window_ctes(0)},
    numbered AS (
        SELECT *, row_number() OVER (ORDER BY city_key, station_key, target_hour_start) - 1 AS id FROM {source}
    ),
    spellings AS (
        SELECT city_key, station_key, {first_non_null(["city", "start_station_id"])} FROM keyed GROUP BY ALL
    )"""


def _event_log_ctes(
    city: str, station: str, time: str, source: str, order: str = "ride_seq"
) -> str:
    columns = f"{order} AS ride_seq, {city} AS city, {station} AS start_station_id, {time} AS hour_ts"
    return demand_ctes(f"(SELECT {columns} FROM {source})")


INGEST_RIDE_CSV = f"WITH {_CSV_RIDES_CTES} FROM csv_rides"

_CSV_LOG_CTES = _event_log_ctes(
    city="if(list_contains(header, 'city'), city, '__all_cities__')",
    station="start_station_id",
    time="if(time_column = 'hour_ts', hour_ts, started_at)",
    source="csv_rides JOIN headers USING (file_id)",
    order="line_no",
)
BUILD_EVAL_DATASET_FROM_CSV = f"WITH {_CSV_RIDES_CTES}, {_CSV_LOG_CTES}, {_dataset_ctes(_DAYTIME_PANEL)} {_LABELS_BY_KEY}"

BUILD_PUBLIC_TARGETS = f"""
    WITH {KEYED_RIDES_CTES}, {_dataset_ctes(_DAYTIME_PANEL)}
    SELECT id, {_FORMATTED_HOUR} AS target_hour_start, city, start_station_id,
        {", ".join(SITE_COLUMNS + WEATHER_COLUMNS)},
        strftime(target_hour_start, '%Y-%m-%d') AS date, isodow(target_hour_start) - 1 AS weekday,
        weekend, holiday, holiday_name, working_day, {_FORMATTED_HOUR} AS hour_ts, hour(target_hour_start) AS hour
    FROM numbered
    JOIN spellings USING (city_key, station_key)
    JOIN (
        SELECT city_key, station_key, {first_non_null(SITE_COLUMNS)} FROM keyed GROUP BY ALL
    ) USING (city_key, station_key)
    LEFT JOIN (
        SELECT city_key, target_hour_start,
            {first_non_null([*WEATHER_COLUMNS, "weekend", "holiday", "holiday_name", "working_day"])}
        FROM keyed GROUP BY ALL
    ) USING (city_key, target_hour_start)"""

BUILD_FULL_GRID_DATASET = (
    f"WITH {KEYED_RIDES_CTES}, {_dataset_ctes('full_panel')} {_LABELS}"
)

BUILD_OBSERVED_DATASET = f"""
    WITH {KEYED_RIDES_CTES}, {_dataset_ctes("demand WHERE hour(target_hour_start) BETWEEN 7 AND 21")} {_LABELS}"""

BUILD_MINIMAL_LOG_DATASET = f"""
    WITH {_event_log_ctes("'__all_cities__'", "start_station_id", "started_at", "rides")}, {_dataset_ctes(_DAYTIME_PANEL)}
    SELECT id, start_station_id, {_FORMATTED_HOUR} AS target_hour_start, {_TIME_PARTS}, demand
    FROM numbered JOIN spellings USING (city_key, station_key)"""

BUILD_ARRIVAL_DATASET = f"""
    WITH {_event_log_ctes("city", "end_station_id", "ended_at", "rides")}, {_dataset_ctes(_DAYTIME_PANEL)} {_LABELS_BY_KEY}"""

BUILD_EVENT_LOG_DATASET = f"""
    WITH {_event_log_ctes("event_type", "user_id::VARCHAR", "ts", "events", order="event_id")}, {_dataset_ctes(_DAYTIME_PANEL)}
    {_LABELS_BY_KEY}"""

PROBE_TARGETS = f"""
    SELECT row_number() OVER (ORDER BY city NULLS LAST, start_station_id NULLS LAST, target_hour_start) - 1 AS id,
        * REPLACE ({_FORMATTED_HOUR} AS target_hour_start), {_FORMATTED_HOUR} AS hour_ts, {_TIME_PARTS}
    FROM ({STATION_HOUR_FEATURES})
    QUALIFY id < 128"""
