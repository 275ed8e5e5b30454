"""DuckDB SQL reference implementations of the queries in ``audits``."""

from dockcast.queries.shared_sql import (
    CSV_RECORDS_CTES,
    KEYED_RIDES_CTES,
    format_each,
    parse_iso_timestamp,
    with_keys,
)
from dockcast.schema import FLAG_COLUMNS, LEAKAGE_COLUMNS, SITE_COLUMNS, WEATHER_COLUMNS

_STATION = "city_key, station_key"
_CITY_HOUR = "city_key, target_hour_start"
_HOUR = "target_hour_start"

CHECK_RIDE_FILES = f"""
    WITH {CSV_RECORDS_CTES},
    timed AS (
        SELECT file_id, malformed, {parse_iso_timestamp("fields[list_position(header, time_column)]")} AS time FROM records
    )
    SELECT file_id, count(malformed) AS n_lines, count(*) FILTER (malformed) AS n_malformed,
        has_station, time_column,
        if(time_column IS NULL, NULL, count(*) FILTER (NOT malformed AND time IS NULL)) AS n_bad_times,
        has_station AND time_column IS NOT NULL AND n_malformed = 0 AND n_bad_times = 0 AS builder_accepts,
        list_has_all(header, ['city', 'start_station_id', 'hour_ts']) AND n_malformed = 0 AS trainer_accepts
    FROM headers LEFT JOIN timed USING (file_id)
    GROUP BY file_id, header, has_station, time_column"""

_COLUMN_NAMES = format_each(
    "SELECT '{0}' AS table_name, list(column_name) AS names FROM (DESCRIBE {0})",
    ["eval_targets", "forecast_requests", "eval_labels", "rides", "predictions"],
    " UNION ALL ",
)
CHECK_TARGET_SCHEMAS = f"""
    SELECT table_name,
        coalesce(array_to_string(list_sort(list_intersect(names, {sorted(LEAKAGE_COLUMNS)})), ','), '')
            AS leaked_columns,
        list_contains(names, 'id') AS has_id,
        list_has_any(names, ['start_station_id', 'station_id', 'station_key']) AS has_station,
        list_has_any(names, ['target_hour_start', 'hour_ts']) OR list_has_all(names, ['date', 'hour'])
            AS has_time,
        leaked_columns = '' AND has_id AND has_station AND has_time AS is_safe
    FROM ({_COLUMN_NAMES})"""

CHECK_EVAL_TABLES = format_each(
    """SELECT *,
        n_repeated_target_ids + n_repeated_label_ids + n_ids_without_label + n_ids_without_target = 0 AS passed
    FROM (
        SELECT '{0}' AS targets_name,
            (SELECT count(*) FROM {0}) AS n_targets,
            (SELECT count(*) FROM eval_labels) AS n_labels,
            (SELECT count(*) FROM (SELECT id FROM {0} GROUP BY id HAVING count(*) > 1))
                AS n_repeated_target_ids,
            (SELECT count(*) FROM (SELECT id FROM eval_labels GROUP BY id HAVING count(*) > 1))
                AS n_repeated_label_ids,
            (SELECT count(DISTINCT id) FROM {0} ANTI JOIN eval_labels USING (id)) AS n_ids_without_label,
            (SELECT count(DISTINCT id) FROM eval_labels ANTI JOIN {0} USING (id)) AS n_ids_without_target
    )""",
    ["eval_targets", "forecast_requests"],
    " UNION ALL ",
)

CHECK_JOIN_CARDINALITY = f"WITH {KEYED_RIDES_CTES} " + " UNION ALL ".join(
    f"""(
        WITH lookup AS (SELECT DISTINCT {", ".join([keys, *value_columns])} FROM keyed)
        SELECT '{name}' AS lookup_name, (SELECT count(*) FROM lookup) AS n_lookup_rows, count(*) AS n_keys,
            count(*) FILTER (n > 1) AS n_repeated_keys, (SELECT count(*) FROM demand) AS n_left_rows,
            (SELECT count(*) FROM demand JOIN lookup USING ({keys})) AS n_joined_rows,
            n_repeated_keys = 0 AS many_to_one
        FROM (SELECT count(*) AS n FROM lookup GROUP BY {keys})
    )"""
    for name, keys, value_columns in [
        ("site", _STATION, SITE_COLUMNS),
        ("weather", _CITY_HOUR, WEATHER_COLUMNS),
        ("flags", _HOUR, FLAG_COLUMNS),
        ("stations", _STATION, []),
    ]
)

RIDE_QUALITY_REPORT = f"""
    WITH keyed AS {with_keys("rides")},
    different AS (
        SELECT city_key, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (ride_seq) FROM keyed) GROUP BY ALL
    )
    SELECT city_key, count(*) AS n_rides, count(*) FILTER (hour_ts IS NULL) AS n_no_hour,
        count(started_at) FILTER (hour_ts IS NULL) AS n_recoverable,
        count(*) FILTER (hour_ts <> date_trunc('hour', hour_ts)) AS n_unfloored,
        count(*) FILTER (date_trunc('hour', hour_ts) <> date_trunc('hour', started_at)) AS n_hour_mismatch,
        count(*) FILTER (start_station_id IS NULL) AS n_no_station,
        count(*) FILTER (start_station_id <> station_key) AS n_respelled, count(*) - min(n) AS n_repeats
    FROM keyed JOIN different USING (city_key) GROUP BY city_key"""

ATTRIBUTE_CONFLICTS = f"WITH {KEYED_RIDES_CTES} " + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, '{column}' AS column_name, count(*) AS n_groups,
        count(*) FILTER (n_values > 1) AS n_conflicting, count(*) FILTER (n_values = 0) AS n_all_missing,
        count(*) FILTER (n_values > 0 AND earliest IS NULL) AS n_first_missing
    FROM (
        SELECT count(DISTINCT {column}) AS n_values, first({column} ORDER BY ride_seq) AS earliest
        FROM keyed GROUP BY {keys}
    )"""
    for grain, keys, columns in [
        ("station", _STATION, SITE_COLUMNS),
        ("city_hour", _CITY_HOUR, WEATHER_COLUMNS + FLAG_COLUMNS),
        ("hour", _HOUR, FLAG_COLUMNS),
    ]
    for column in columns
)

_PREDICTION_COUNTS_CTE = (
    "delivered AS (SELECT model, id, count(*) AS n FROM predictions GROUP BY ALL)"
)

AUDIT_PREDICTIONS = f"""
    WITH {_PREDICTION_COUNTS_CTE}, models AS (SELECT model FROM submissions UNION SELECT model FROM predictions)
    SELECT model, count(id) AS n_predictions,
        (SELECT count(*) FROM eval_targets) - count(DISTINCT id) FILTER (is_target) AS n_absent_ids,
        count(DISTINCT id) FILTER (is_target IS NULL) AS n_unknown_ids,
        count(DISTINCT id) FILTER (n > 1) AS n_repeated_ids,
        count(id) FILTER (prediction IS NULL OR isnan(prediction)) AS n_missing_values,
        count(*) FILTER (isinf(prediction)) AS n_infinite, count(*) FILTER (prediction < 0) AS n_negative,
        count(id) = (SELECT count(*) FROM eval_targets)
            AND n_unknown_ids + n_repeated_ids + n_missing_values = 0 AS scorable,
        count(id) = (SELECT count(*) FROM eval_targets)
            AND n_unknown_ids + n_repeated_ids + n_missing_values + n_infinite + n_negative = 0 AS passed
    FROM models
    LEFT JOIN predictions USING (model)
    LEFT JOIN delivered USING (model, id)
    LEFT JOIN (SELECT id, true AS is_target FROM eval_targets) USING (id)
    GROUP BY model"""

PREDICTION_ID_MISMATCHES = f"""
    WITH {_PREDICTION_COUNTS_CTE},
    expected AS (
        SELECT unnest((SELECT list(DISTINCT model) FROM predictions)) AS model, id, true AS is_target
        FROM eval_targets
    )
    SELECT model, id,
        CASE WHEN is_target IS NULL THEN 'unknown' WHEN n IS NULL THEN 'absent' ELSE 'repeated' END AS problem,
        coalesce(n, 0) AS n_rows
    FROM expected FULL JOIN delivered USING (model, id)
    WHERE is_target IS NULL OR n IS DISTINCT FROM 1"""

AUDIT_RUN_STABILITY = """
    WITH probes AS (
        SELECT model, list(run_kind ORDER BY run_kind) = ['first', 'second', 'shuffled'] AS complete,
            list(prediction ORDER BY run_kind) AS answers,
            complete AND count(*) FILTER (isfinite(prediction)) = 3 AS comparable,
            count(*) - count(*) FILTER (isfinite(prediction) AND prediction >= 0) AS invalid
        FROM probe_runs WHERE run_kind IN ('first', 'second', 'shuffled') GROUP BY model, probe_id
    )
    SELECT model, count(*) AS n_probes, count(*) FILTER (NOT complete) AS n_incomplete,
        sum(invalid)::BIGINT AS n_invalid,
        count(*) FILTER (comparable AND abs(answers[1] - answers[2]) > 1e-8 + 1e-5 * abs(answers[2]))
            AS n_unrepeatable,
        count(*) FILTER (comparable AND abs(answers[1] - answers[3]) > 1e-8 + 1e-5 * abs(answers[3]))
            AS n_order_dependent,
        n_incomplete + n_invalid + n_unrepeatable + n_order_dependent = 0 AS passed
    FROM probes GROUP BY model"""
