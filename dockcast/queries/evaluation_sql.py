"""DuckDB SQL reference implementations of the queries in ``evaluation``."""

from dockcast.operators.scoring import METRICS
from dockcast.queries.shared_sql import (
    BASELINE_CTES,
    with_overall_rows,
    format_each,
    error_metrics,
    with_baseline,
    with_keys,
)

_ROUNDED_METRICS = format_each(
    "if(isinf({0}), {0}, round_even({0} * 1e6, 0) / 1e6) AS {0}", METRICS
)


def _scored_ctes(valid_row_predicate: str) -> str:
    """Return CTEs defining ``scored`` for models with exactly one valid row per label and no extra rows."""
    return f"""
    complete AS (
        SELECT model FROM predictions GROUP BY model
        HAVING count(*) = (SELECT count(*) FROM eval_labels)
            AND count(*) = count(DISTINCT id) FILTER ({valid_row_predicate} AND id IN (SELECT id FROM eval_labels))
    ),
    scored AS (
        SELECT *, greatest(0, prediction) AS clipped, abs(demand - clipped) AS abs_error
        FROM predictions JOIN complete USING (model) JOIN {with_keys("eval_labels")} USING (id)
    )"""


_SCORED_SUBMISSIONS_CTES = _scored_ctes(
    "NOT isnan(prediction) AND model IN (SELECT model FROM submissions)"
)
SCORED_FINITE_MODELS_CTES = _scored_ctes("isfinite(prediction)")

EVALUATE_SUBMISSIONS = f"""
    WITH {_SCORED_SUBMISSIONS_CTES},
    summary AS (
        SELECT model, city_key AS city, {error_metrics("clipped")}, count(*) FILTER (prediction < 0) AS negative
        FROM {with_overall_rows("scored")} GROUP BY ALL
    ),
    ranks AS (SELECT model, list_sum(list(abs_error ORDER BY id)) AS total_error FROM scored GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY total_error, model, if(city = 'OVERALL', 'ZZZ_OVERALL', city)) AS row_no,
        model, city, n_rows, {_ROUNDED_METRICS},
        if(city = 'OVERALL', negative, NULL) AS negative_predictions_before_clipping
    FROM summary JOIN ranks USING (model)"""

SUBMISSION_FAILURES = """
    WITH delivered AS (
        SELECT model, id, id IN (SELECT id FROM eval_labels) AS known, count(*) AS n,
            count(*) FILTER (prediction IS NULL OR isnan(prediction)) AS missing
        FROM predictions GROUP BY ALL
    )
    SELECT model,
        concat_ws(
            ', ',
            'ids without a prediction: ' || nullif((SELECT count(*) FROM eval_labels) - count(*) FILTER (known), 0),
            'unknown ids: ' || nullif(count(*) FILTER (NOT known), 0),
            'repeated ids: ' || nullif(count(*) FILTER (n > 1), 0),
            'missing values: ' || nullif(sum(missing), 0)
        ) AS reason
    FROM submissions LEFT JOIN delivered USING (model) GROUP BY model HAVING reason <> ''
"""

SCORED_ROWS = f"""
    WITH {_SCORED_SUBMISSIONS_CTES}
    SELECT model, id, city, start_station_id, target_hour_start, demand, prediction,
        clipped AS prediction_clipped, abs_error, abs_error * abs_error AS squared_error
    FROM scored"""

EVALUATE_SAVED_MODELS = f"""
    WITH {BASELINE_CTES},
    answers AS (
        SELECT coalesce(eval_labels.city, '__missing_city__') AS city_key, demand,
            unnest(['constant', 'zero', 'baseline']) AS model, unnest([100, 0, stat_baseline_pred]) AS answer
        FROM forecast JOIN eval_labels USING (id)
    )
    SELECT model, city, n_rows, {_ROUNDED_METRICS}
    FROM (SELECT model, city_key AS city, {error_metrics("answer")} FROM {with_overall_rows("answers")} GROUP BY ALL)"""

ENTER_PLUGIN_MODELS = """
    WITH answers AS (
        SELECT 'linear' AS model, id,
            0.5 + 0.05 * if(isfinite(temperature_2m), temperature_2m, 0)
            - 0.4 * if(isfinite(precipitation), precipitation, 0) + 0.1 * coalesce(transit_stop_count_500m, 0)
            AS prediction
        FROM eval_targets
        UNION ALL
        SELECT 'rush, v2', id, if(hour IN (7, 8, 16, 17), 2, 0.5) FROM eval_targets
    )
    SELECT model, id, city, start_station_id, target_hour_start, demand, prediction,
        greatest(0, prediction) AS prediction_clipped, abs(demand - prediction_clipped) AS abs_error,
        abs_error * abs_error AS squared_error
    FROM answers JOIN eval_labels USING (id)"""

CHECK_SAVED_MODELS = f"""
    WITH {BASELINE_CTES},
    probes AS (
        SELECT DISTINCT city, start_station_id, target_hour_start, city_key, station_key,
            hour(hour_ts) AS hour, isodow(hour_ts) - 1 AS weekday
        FROM keyed
    )
    SELECT model, count(*) AS n_probes, count(*) - count(answer) AS n_not_finite,
        count(*) FILTER (answer < 0) AS n_negative, 0 AS n_unstable, avg(answer) AS mean_prediction,
        n_not_finite + n_negative = 0 AS passed
    FROM (
        SELECT unnest(['constant', 'baseline', 'shifted']) AS model,
            unnest([100, stat_baseline_pred, stat_baseline_pred - 1]) AS answer
        FROM {with_baseline("probes")}
    )
    GROUP BY model"""

ERRORS_BY_SEGMENT = f"""
    WITH {SCORED_FINITE_MODELS_CTES},
    segments AS (
        SELECT id, unnest(['hour', 'weekday', 'weather']) AS segment_kind,
            unnest([
                hour::VARCHAR,
                weekday::VARCHAR,
                CASE WHEN precipitation IS NULL OR isnan(precipitation) THEN 'unknown'
                    WHEN precipitation > 0 THEN 'wet' ELSE 'dry'
                END
            ]) AS segment
        FROM eval_targets
    )
    SELECT model, segment_kind, segment, count(*) AS n_rows, avg(abs_error) AS mae,
        avg(clipped - demand) AS bias, avg(abs(demand)) AS zero_mae
    FROM scored JOIN segments USING (id) GROUP BY ALL"""

WORST_STATIONS = f"""
    WITH {SCORED_FINITE_MODELS_CTES}
    SELECT model, city_key, station_key,
        row_number() OVER (in_city ORDER BY round(sum(abs_error), 6) DESC, station_key) AS error_rank,
        count(*) AS n_rows, sum(abs_error) AS total_abs_error, avg(abs_error) AS mae,
        sum(abs_error) / nullif(sum(sum(abs_error)) OVER in_city, 0) AS error_share
    FROM scored GROUP BY model, city_key, station_key
    WINDOW in_city AS (PARTITION BY model, city_key)
    QUALIFY error_rank <= 10"""

PREDICTION_CALIBRATION = f"""
    WITH {SCORED_FINITE_MODELS_CTES}
    SELECT model, floor(least(clipped, 20))::INTEGER AS band, count(*) AS n_rows, avg(clipped) AS mean_prediction,
        avg(demand) AS mean_true_demand, median(demand) AS median_true_demand,
        avg((demand = 0)::INTEGER) AS zero_share
    FROM scored GROUP BY ALL"""

PAIRWISE_MODEL_COMPARISON = f"""
    WITH {SCORED_FINITE_MODELS_CTES}
    SELECT model_a, model_b, count(*) AS n_rows, avg(gap) AS mae_difference,
        stddev_samp(gap) / sqrt(count(*)) AS std_error, count(*) FILTER (gap < -1e-9) AS n_a_wins,
        count(*) FILTER (gap > 1e-9) AS n_b_wins, count(*) FILTER (abs(gap) <= 1e-9) AS n_ties
    FROM (
        SELECT a.model AS model_a, b.model AS model_b, a.abs_error - b.abs_error AS gap
        FROM scored AS a JOIN scored AS b ON a.id = b.id AND a.model < b.model
    )
    GROUP BY ALL"""

_ENSEMBLE_STEPS = ", ".join(f"""pick_{size} AS MATERIALIZED (
        SELECT {size} AS round_no, model, avg(abs((total + clipped) / {size} - demand)) AS mae
        FROM scored JOIN members_{size - 1} USING (id) GROUP BY model ORDER BY round(mae, 9), model LIMIT 1
    ),
    members_{size} AS MATERIALIZED (
        SELECT id, total + clipped AS total
        FROM scored JOIN pick_{size} USING (model) JOIN members_{size - 1} USING (id)
    )""" for size in range(1, 11))
GREEDY_ENSEMBLE = f"""
    WITH {SCORED_FINITE_MODELS_CTES}, members_0 AS (SELECT id, 0::DOUBLE AS total FROM eval_labels), {_ENSEMBLE_STEPS}
    {format_each("FROM pick_{0}", range(1, 11), " UNION ALL ")}"""
