"""DuckDB reference SQL for the output of the queries in ``streams`` after all input is processed."""

from dockcast.queries.shared_sql import (
    VALID_REQUESTS,
    BASELINE_CTES,
    KEYED_RIDES_CTES,
    with_overall_rows,
    demand_ctes,
    error_metrics,
    first_non_null,
    zero_filled_panel_sql,
    active_window_ctes,
    with_baseline,
)
from dockcast.schema import SITE_COLUMNS

STREAM_STATION_HOUR_DEMAND = (
    f"WITH {demand_ctes('(SELECT DISTINCT * FROM new_rides)')} FROM demand"
)

STREAM_ZERO_FILLED_PANEL = f"""
    WITH {KEYED_RIDES_CTES}, {active_window_ctes(0)} FROM {zero_filled_panel_sql("first_active_hour", "last_active_hour")}"""

STREAM_STATION_REGISTRY = f"""
    WITH {KEYED_RIDES_CTES}
    SELECT city_key, station_key, min(target_hour_start) AS first_active_hour,
        max(target_hour_start) AS last_active_hour, count(*) AS n_rides, {first_non_null(SITE_COLUMNS)}
    FROM keyed GROUP BY ALL"""

STREAM_REQUEST_FORECASTS = f"""
    WITH {BASELINE_CTES}
    SELECT id, city_key, station_key, target_hour_start, stat_baseline_pred AS prediction
    FROM {with_baseline(VALID_REQUESTS)}"""

STREAM_FORECAST_MONITOR = f"""
    WITH streamed AS (
        SELECT *, hour(target_hour_start) AS hour, isodow(target_hour_start) - 1 AS weekday
        FROM ({STREAM_STATION_HOUR_DEMAND})
    ),
    {BASELINE_CTES}
    SELECT city_key, station_key, target_hour_start, demand AS observed, stat_baseline_pred AS prediction
    FROM {with_baseline("streamed")} WHERE observed >= 5 AND observed > 2 * prediction"""

STREAM_MODEL_SCORES = f"""
    WITH pairs AS (
        SELECT model, coalesce(city, '__missing_city__') AS city_key, demand, greatest(0, prediction) AS clipped
        FROM predictions JOIN eval_labels USING (id) WHERE isfinite(prediction)
    )
    SELECT model, city_key, {error_metrics("clipped")} FROM {with_overall_rows("pairs")} GROUP BY ALL"""
