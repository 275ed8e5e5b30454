"""DuckDB reference SQL for the queries in ``forecasts`` that do not use fitted trees."""

CONSTANT_FORECAST = "SELECT id, 100::DOUBLE AS prediction FROM eval_targets"

CUSTOM_MODEL_FORECAST = """
    SELECT id,
        greatest(
            0,
            0.5 + 0.05 * if(isfinite(temperature_2m), temperature_2m, 0)
            - 0.4 * if(isfinite(precipitation), precipitation, 0) + 0.1 * coalesce(transit_stop_count_500m, 0)
        ) AS prediction
    FROM eval_targets"""
