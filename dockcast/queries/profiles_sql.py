"""DuckDB reference SQL for the exact (non-approximate) queries in ``profiles``."""

from dockcast.queries.features_sql import TRAINING_FEATURES
from dockcast.queries.shared_sql import (
    BASELINE_CTES,
    KEYED_RIDES_CTES,
    LEVEL_NUMBERS,
    format_each,
    active_window_ctes,
)
from dockcast.schema import SITE_COLUMNS, WEATHER_COLUMNS

GRID_MODE_PROFILE = f"""
    WITH {BASELINE_CTES}, {active_window_ctes(0)}
    SELECT grid_mode, city_key, count(DISTINCT station_key) AS n_stations,
        count(DISTINCT target_hour_start) AS n_hours, count(*) AS n_rows,
        count(*) FILTER (demand = 0) AS n_zero_rows, sum(demand)::BIGINT AS total_demand
    FROM (
        SELECT 'observed_only' AS grid_mode, * FROM demand
        UNION ALL BY NAME SELECT 'active_window' AS grid_mode, * FROM active_panel
        UNION ALL BY NAME SELECT 'full' AS grid_mode, * FROM full_panel
        UNION ALL BY NAME SELECT 'training' AS grid_mode, * FROM grid
    )
    GROUP BY ALL"""

TRAINING_COUNTS = f"""
    WITH {BASELINE_CTES}
    SELECT 'n_rides' AS figure, count(*) AS value FROM trained
    UNION ALL SELECT 'n_grid_rows', count(*) FROM grid
    UNION ALL SELECT 'n_zero_rows', count(*) FROM grid WHERE demand = 0
    UNION ALL SELECT 'n_nonzero_rows', count(*) FROM grid WHERE demand > 0
    {format_each("UNION ALL SELECT 'n_level_{0}_entries', count(*) FROM level_{0}", LEVEL_NUMBERS, " ")}"""

CITY_SERVICE_GAPS = f"""
    WITH {KEYED_RIDES_CTES}, {active_window_ctes(0)},
    empty_hours AS (
        SELECT city_key, target_hour_start,
            target_hour_start - to_hours(row_number() OVER (PARTITION BY city_key ORDER BY target_hour_start))
                AS gap
        FROM full_panel GROUP BY city_key, target_hour_start HAVING sum(demand) = 0
    ),
    gaps AS (
        SELECT city_key, min(target_hour_start) AS gap_start, max(target_hour_start) AS gap_end,
            count(*) AS n_hours
        FROM empty_hours GROUP BY city_key, gap
    )
    SELECT gaps.*,
        count(*) FILTER (first_active_hour < gap_start AND last_active_hour > gap_end) AS n_open_stations
    FROM gaps JOIN windows USING (city_key) GROUP BY ALL"""

MONTHLY_DEMAND_SHIFT = f"""
    WITH {BASELINE_CTES},
    monthly AS (SELECT city_key, date_trunc('month', target_hour_start)::DATE AS month_start, demand FROM grid),
    shares AS (
        SELECT city_key, month_start, bound, count(*) AS n_rows, avg(demand) AS mean_demand,
            avg((demand = 0)::INTEGER) AS zero_share, avg((demand <= bound)::INTEGER) AS share
        FROM monthly JOIN (SELECT DISTINCT city_key, demand AS bound FROM monthly) USING (city_key)
        GROUP BY ALL
    )
    SELECT own.city_key, own.month_start, own.n_rows, own.mean_demand, own.zero_share,
        own.mean_demand - past.mean_demand AS mean_change, max(abs(own.share - past.share)) AS cdf_distance
    FROM shares AS own
    LEFT JOIN shares AS past
        ON past.city_key = own.city_key AND past.bound = own.bound
        AND past.month_start = own.month_start - INTERVAL 1 MONTH
    GROUP BY ALL"""

_FEATURES = [*SITE_COLUMNS, *WEATHER_COLUMNS]
_FINITE_VALUES = f"""
    unnest({_FEATURES}) AS feature, unnest([{format_each("if(isfinite({0}), {0}::DOUBLE, NULL)", _FEATURES)}]) AS value"""

FEATURE_DRIFT = f"""
    WITH training AS (
        SELECT feature, avg((value IS NULL)::INTEGER) AS train_missing_share, avg(value) AS train_mean,
            stddev_pop(value) AS train_std, min(value) < max(value) AS varies
        FROM (SELECT {_FINITE_VALUES} FROM ({TRAINING_FEATURES})) GROUP BY ALL
    ),
    asked AS (
        SELECT feature, avg((value IS NULL)::INTEGER) AS target_missing_share, avg(value) AS target_mean
        FROM (SELECT {_FINITE_VALUES} FROM eval_targets) GROUP BY ALL
    )
    SELECT feature, train_missing_share, target_missing_share, train_mean, train_std, target_mean,
        if(varies, (target_mean - train_mean) / train_std, NULL) AS shift
    FROM (SELECT unnest({_FEATURES}) AS feature) LEFT JOIN training USING (feature) LEFT JOIN asked USING (feature)"""
