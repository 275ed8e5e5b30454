"""DuckDB reference SQL for the queries in ``updates``, using full recomputation instead of incremental updates."""

from dockcast.queries.shared_sql import (
    KEYED_RIDES_CTES,
    LEVEL_TABLE,
    baseline_ctes,
    demand_ctes,
    active_window_ctes,
)

MERGE_NEW_RIDES = """
    SELECT *, 'kept' AS outcome FROM rides WHERE ride_seq NOT IN (SELECT ride_seq FROM new_rides)
    UNION ALL
    SELECT DISTINCT *, if(ride_seq IN (SELECT ride_seq FROM rides), 'replaced', 'inserted') FROM new_rides"""

_MERGED_DEMAND_CTES = demand_ctes(f"({MERGE_NEW_RIDES})")

REFRESH_DEMAND_TABLE = f"""
    SELECT city_key, station_key, target_hour_start,
        coalesce(earlier.demand, 0) AS demand_before, coalesce(merged.demand, 0) AS demand
    FROM (WITH {KEYED_RIDES_CTES} FROM demand) AS earlier
    FULL JOIN (WITH {_MERGED_DEMAND_CTES} FROM demand) AS merged USING (city_key, station_key, target_hour_start)"""

REFRESH_BASELINE_TABLES = (
    f"WITH {_MERGED_DEMAND_CTES}, {baseline_ctes('keyed')} {LEVEL_TABLE}"
)

BACKFILL_DAILY_PANEL = f"""
    WITH {KEYED_RIDES_CTES}, {active_window_ctes(0)}
    SELECT city_key, target_hour_start::DATE AS date, count(*) AS n_rows,
        count(*) FILTER (demand = 0) AS n_zero_rows, sum(demand)::BIGINT AS total_demand,
        max(demand) AS max_demand
    FROM full_panel GROUP BY ALL"""
