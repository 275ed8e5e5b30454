"""Common table expressions (CTEs) shared by the DuckDB reference queries.

These are naive implementations, with dense grids and one join per baseline level, so they are independent
of the optimisations in the Spark jobs. DuckDB skips any CTE that a query does not reference.
"""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType

from dockcast.schema import RIDES_SCHEMA

_DOUBLE_COLUMNS = [
    field.name for field in RIDES_SCHEMA if field.dataType == DoubleType()
]
_LEVEL_KEYS = [
    "city_key, station_key, hour, weekday",
    "city_key, station_key, hour",
    "city_key, station_key",
    "city_key, hour, weekday",
    "city_key, hour",
    "hour, weekday",
    "everything",
]


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    return separator.join(template.format(value) for value in values)


def first_non_null(columns: Iterable[str]) -> str:
    return format_each(
        "first({0} ORDER BY ride_seq) FILTER ({0} IS NOT NULL) AS {0}", columns
    )


def parse_iso_timestamp(column: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?$"
    return f"try_cast(regexp_extract({column}, '{pattern}', 1) AS TIMESTAMP)"


def with_keys(source: str) -> str:
    """Return a subquery that adds normalised city_key and station_key columns to ``source``."""
    return rf"""(
        SELECT * EXCLUDE (id_text, id_number), coalesce(city, '__missing_city__') AS city_key,
            CASE WHEN id_number = floor(id_number) AND abs(id_number) < 1000000000000000000
                THEN id_number::BIGINT::VARCHAR ELSE coalesce(id_text, '__missing_station__')
            END AS station_key
        FROM (
            SELECT *, regexp_replace(start_station_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS id_text,
                CASE WHEN regexp_full_match(id_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN try_cast(id_text AS DECIMAL(38, 18))
                END AS id_number
            FROM {source}
        )
    )"""


def demand_ctes(ride_log: str) -> str:
    """Return the ``keyed`` and ``demand`` CTEs for a ride log with city, start_station_id and hour_ts columns."""
    return f"""
    keyed AS (
        SELECT *, date_trunc('hour', hour_ts) AS target_hour_start FROM {with_keys(ride_log)} WHERE hour_ts IS NOT NULL
    ),
    demand AS (SELECT city_key, station_key, target_hour_start, count(*) AS demand FROM keyed GROUP BY ALL)"""


def zero_filled_panel_sql(start_column: str, end_column: str) -> str:
    """Return a subquery of zero-filled hourly demand between two columns of the ``windows`` CTE, inclusive."""
    return f"""(
        SELECT city_key, station_key, target_hour_start, coalesce(demand, 0) AS demand
        FROM (
            SELECT city_key, station_key,
                unnest(generate_series({start_column}, {end_column}, INTERVAL 1 HOUR)) AS target_hour_start
            FROM windows
        ) LEFT JOIN demand USING (city_key, station_key, target_hour_start)
    )"""


def active_window_ctes(buffer_hours: int) -> str:
    """Return the ``activity``, ``windows``, ``active_panel`` and ``full_panel`` CTEs."""
    return f"""
    activity AS (
        SELECT city_key, station_key,
            min(target_hour_start) AS first_active_hour, max(target_hour_start) AS last_active_hour,
            count(*) AS observed_ride_rows, count(DISTINCT target_hour_start) AS observed_active_hours,
            min(first_active_hour) OVER (PARTITION BY city_key) AS city_min_hour,
            max(last_active_hour) OVER (PARTITION BY city_key) AS city_max_hour,
            greatest(0, 71 - {2 * buffer_hours} - date_diff('hour', first_active_hour, last_active_hour)) AS short
        FROM keyed GROUP BY city_key, station_key
    ),
    windows AS (
        SELECT * EXCLUDE (short),
            greatest(city_min_hour, first_active_hour - to_hours({buffer_hours} + short // 2)) AS window_start,
            least(city_max_hour, last_active_hour + to_hours({buffer_hours} + short - short // 2)) AS window_end
        FROM activity
    ),
    active_panel AS {zero_filled_panel_sql("window_start", "window_end")},
    full_panel AS {zero_filled_panel_sql("city_min_hour", "city_max_hour")}"""


def baseline_ctes(keyed_rides: str) -> str:
    """Return CTEs for the training rides, the training grid and the ``level_1`` to ``level_7`` aggregates."""
    level_ctes = ", ".join(f"""level_{level} AS (
            SELECT {keys}, count(*) AS n_{level}, avg(demand) AS mean_{level}, median(demand) AS median_{level}
            FROM grid GROUP BY ALL
        )""" for level, keys in enumerate(_LEVEL_KEYS, start=1))
    return f"""
    trained AS (FROM {keyed_rides} WHERE city IS NOT NULL),
    grid AS (
        SELECT city_key, station_key, target_hour_start, coalesce(demand, 0) AS demand,
            hour(target_hour_start) AS hour, isodow(target_hour_start) - 1 AS weekday, true AS everything
        FROM (SELECT DISTINCT city_key, station_key FROM trained)
        JOIN (SELECT DISTINCT city_key, target_hour_start FROM trained) USING (city_key)
        LEFT JOIN (
            SELECT city_key, station_key, target_hour_start, count(*) AS demand FROM trained GROUP BY ALL
        ) USING (city_key, station_key, target_hour_start)
    ),
    {level_ctes}"""


def with_baseline(source: str) -> str:
    """The keyed rows with the figures of all levels, baseline_level and stat_baseline_pred."""
    joins = " ".join(
        f"LEFT JOIN level_{level} USING ({keys})"
        for level, keys in enumerate(_LEVEL_KEYS, start=1)
    )
    return f"""(
        SELECT *, CASE {format_each("WHEN n_{0} > 0 THEN {0}", LEVEL_NUMBERS, " ")} END AS baseline_level,
            coalesce({format_each("mean_{0}", LEVEL_NUMBERS)}) AS stat_baseline_pred
        FROM (SELECT *, true AS everything FROM {source}) {joins}
    )"""


def error_metrics(prediction: str) -> str:
    return f"""count(*) AS n_rows, avg(abs({prediction} - demand)) AS mae,
        sqrt(avg(({prediction} - demand) * ({prediction} - demand))) AS rmse,
        avg(demand) AS mean_true_demand, avg({prediction}) AS mean_prediction"""


def with_overall_rows(source: str) -> str:
    """Return a subquery that unions ``source`` with a copy whose city_key is OVERALL."""
    return f"(FROM {source} UNION ALL SELECT * REPLACE ('OVERALL' AS city_key) FROM {source})"


LEVEL_NUMBERS = range(1, 8)
_LEVEL_SELECT_TEMPLATE = "SELECT {0} AS baseline_level, n_{0} AS n_rows, mean_{0} AS mean_demand, * FROM level_{0}"
LEVEL_TABLE = f"""
    SELECT baseline_level, city_key, station_key, hour, weekday, n_rows, mean_demand
    FROM ({format_each(_LEVEL_SELECT_TEMPLATE, LEVEL_NUMBERS, " UNION ALL BY NAME ")})"""
NAN_AS_NULL = "if(isnan({0}::DOUBLE), NULL, {0}::DOUBLE) AS {0}"
KEYED_RIDES_CTES = demand_ctes(
    f"(SELECT * REPLACE ({format_each(NAN_AS_NULL, _DOUBLE_COLUMNS)}) FROM rides)"
)
BASELINE_CTES = f"{KEYED_RIDES_CTES}, {baseline_ctes('keyed')}, forecast AS {with_baseline(with_keys('eval_targets'))}"
GRID_ROWS = "(SELECT * EXCLUDE (everything) FROM grid)"
VALID_REQUESTS = f"""(
    SELECT * REPLACE (date_trunc('hour', asked) AS target_hour_start, isodow(asked) - 1 AS weekday),
        hour(asked) AS hour
    FROM (SELECT DISTINCT *, {parse_iso_timestamp("target_hour_start")} AS asked FROM {with_keys("forecast_requests")})
    WHERE asked IS NOT NULL
)"""
CSV_RECORDS_CTES = """
    split AS (
        SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*') AS closed,
            [
                CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
                FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,]*),')
            ] AS fields
        FROM ride_csv_lines
    ),
    headers AS (
        SELECT file_id, coalesce(first(fields) FILTER (line_no = 1), []) AS header,
            list_contains(header, 'start_station_id') AS has_station,
            CASE WHEN list_contains(header, 'hour_ts') THEN 'hour_ts'
                WHEN list_contains(header, 'started_at') THEN 'started_at'
            END AS time_column
        FROM split GROUP BY file_id
    ),
    records AS (
        SELECT *, NOT closed OR len(fields) > len(header) AS malformed
        FROM split JOIN headers USING (file_id) WHERE line_no > 1 AND line_text <> ''
    )"""
