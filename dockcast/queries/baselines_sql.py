"""DuckDB SQL reference implementations of the queries in ``baselines``."""

from dockcast.queries.shared_sql import (
    BASELINE_CTES,
    KEYED_RIDES_CTES,
    LEVEL_NUMBERS,
    LEVEL_TABLE,
    with_overall_rows,
    baseline_ctes,
    demand_ctes,
    format_each,
    error_metrics,
    active_window_ctes,
    with_baseline,
)

_MODEL_PREDICTIONS = """(
    SELECT id, min(prediction) AS delivered FROM predictions WHERE model = 'cedar'
    GROUP BY id HAVING count(*) = 1 AND isfinite(delivered)
)"""

BASELINE_TABLES = f"WITH {BASELINE_CTES} {LEVEL_TABLE}"

BASELINE_FORECAST = f"WITH {BASELINE_CTES} SELECT id, baseline_level, stat_baseline_pred AS prediction FROM forecast"

MEDIAN_BASELINE_FORECAST = f"""
    WITH {BASELINE_CTES}
    SELECT id, baseline_level, coalesce({format_each("median_{0}", LEVEL_NUMBERS)}) AS prediction FROM forecast"""

TREND_FORECAST = f"""
    WITH {BASELINE_CTES},
    slopes AS (
        SELECT city_key, station_key, hour, weekday, regr_slope(demand, epoch(target_hour_start) / 604800) AS fitted
        FROM grid GROUP BY ALL HAVING count(*) > 1
    ),
    ends AS (SELECT city_key, max(target_hour_start) AS last_hour FROM grid GROUP BY ALL)
    SELECT id, coalesce(fitted, 0) AS slope,
        coalesce((epoch(target_hour_start) - epoch(last_hour)) / 604800, 0) AS weeks_ahead,
        greatest(0, stat_baseline_pred + slope * weeks_ahead) AS prediction
    FROM forecast LEFT JOIN slopes USING (city_key, station_key, hour, weekday) LEFT JOIN ends USING (city_key)"""

BLEND_FORECAST = f"""
    WITH {BASELINE_CTES}
    SELECT id, stat_baseline_pred,
        if(stat_baseline_pred IS NULL, NULL, greatest(0, (delivered + stat_baseline_pred) / 2)) AS prediction
    FROM forecast JOIN {_MODEL_PREDICTIONS} USING (id)"""

TUNE_BLEND_WEIGHT = f"""
    WITH {BASELINE_CTES}
    SELECT step, step / 20 AS alpha,
        avg(abs(demand - greatest(0, step / 20 * delivered + (1 - step / 20) * stat_baseline_pred))) AS mae,
        row_number() OVER (ORDER BY round(mae, 9), step) = 1 AS is_best
    FROM (
        SELECT demand, delivered, stat_baseline_pred, unnest(range(21)) AS step
        FROM forecast JOIN {_MODEL_PREDICTIONS} USING (id) JOIN eval_labels USING (id)
        WHERE stat_baseline_pred IS NOT NULL
    )
    GROUP BY step"""

BASELINE_BACKTEST = f"""
    WITH split AS (
        WITH {KEYED_RIDES_CTES}
        SELECT *, target_hour_start > max(target_hour_start) OVER (PARTITION BY city) - INTERVAL 168 HOUR AS later
        FROM keyed WHERE city IS NOT NULL
    ),
    {baseline_ctes("(FROM split WHERE NOT later)")},
    {demand_ctes("(SELECT city, start_station_id, hour_ts FROM split WHERE later)")},
    {active_window_ctes(0)},
    held_out AS (
        SELECT *, hour(target_hour_start) AS hour, isodow(target_hour_start) - 1 AS weekday
        FROM active_panel WHERE hour BETWEEN 6 AND 22
    ),
    predicted AS {with_baseline("held_out")}
    SELECT city_key, {error_metrics("stat_baseline_pred")} FROM {with_overall_rows("predicted")} GROUP BY ALL"""

ROLLING_ORIGIN_BACKTEST = f"""
    WITH {BASELINE_CTES},
    weekly AS (SELECT *, date_trunc('week', target_hour_start)::DATE AS week_start FROM grid),
    history AS (FROM grid JOIN (SELECT DISTINCT week_start FROM weekly) ON target_hour_start < week_start)
    SELECT week_start, city_key, count(*) AS n_rows,
        avg(abs(demand - coalesce(m1, m2, m3, m4, m5, m6, m7))) AS baseline_mae, avg(demand) AS zero_mae
    FROM weekly
    NATURAL LEFT JOIN (
        SELECT week_start, city_key, station_key, hour, weekday, avg(demand) AS m1 FROM history GROUP BY ALL
    )
    NATURAL LEFT JOIN (
        SELECT week_start, city_key, station_key, hour, avg(demand) AS m2 FROM history GROUP BY ALL
    )
    NATURAL LEFT JOIN (SELECT week_start, city_key, station_key, avg(demand) AS m3 FROM history GROUP BY ALL)
    NATURAL LEFT JOIN (
        SELECT week_start, city_key, hour, weekday, avg(demand) AS m4 FROM history GROUP BY ALL
    )
    NATURAL LEFT JOIN (SELECT week_start, city_key, hour, avg(demand) AS m5 FROM history GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT week_start, hour, weekday, avg(demand) AS m6 FROM history GROUP BY ALL)
    NATURAL JOIN (SELECT week_start, avg(demand) AS m7 FROM history GROUP BY ALL)
    GROUP BY ALL"""

BASELINE_LEVEL_ERRORS = f"""
    WITH {BASELINE_CTES},
    candidates AS (
        SELECT id, demand, unnest(range(1, 8)) AS used_level, unnest([{format_each("mean_{0}", LEVEL_NUMBERS)}]) AS mean
        FROM forecast JOIN eval_labels USING (id)
    )
    SELECT first_level, used_level, count(*) AS n_rows, avg(abs(mean - demand)) AS mae
    FROM (
        SELECT DISTINCT ON (id, first_level) *
        FROM candidates JOIN range(1, 8) AS starts(first_level) ON used_level >= first_level
        WHERE mean IS NOT NULL ORDER BY used_level
    )
    GROUP BY ALL"""

UNSEEN_CITY_BACKTEST = f"""
    WITH {BASELINE_CTES},
    others AS (
        SELECT left_out.city_key, hour, weekday, demand
        FROM grid JOIN (SELECT DISTINCT city_key FROM grid) AS left_out ON grid.city_key <> left_out.city_key
    )
    SELECT city_key, {error_metrics("coalesce(in_slot, overall)")}
    FROM grid
    NATURAL LEFT JOIN (SELECT city_key, hour, weekday, avg(demand) AS in_slot FROM others GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT city_key, avg(demand) AS overall FROM others GROUP BY ALL)
    GROUP BY ALL"""
