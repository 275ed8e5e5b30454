"""Baseline backtests: rolling-origin, per-level and leave-one-city-out evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from dockcast.frames import join_large, alias_columns, union_all
from dockcast.functions.numbers import clip_at_zero
from dockcast.functions.times import epoch_day, week_start, weekly_slot
from dockcast.operators.demand import (
    city_hours,
    compute_demand_histogram,
    count_stations_per_city,
)
from dockcast.operators.keys import with_target_keys
from dockcast.operators.levels import LEVELS, LevelLookup, coalesce_levels
from dockcast.operators.scoring import absolute_error
from dockcast.schema import CITY_HOUR_KEYS, HOUR_START_COLUMN, STATION_KEYS
from dockcast.sources.scratch import materialize, materialize_and_measure

_STATION_LEVELS = [level for level, keys in LEVELS.items() if "station_key" in keys]


def compute_rolling_origin_errors(demand: DataFrame) -> DataFrame:
    """Compute the MAE per week and city for a baseline fitted on all prior weeks and for an all-zero prediction.

    Cumulative sums avoid refitting for each week. The dense grid is never built: the absolute error of a
    zero-demand row equals its prediction, so the total error is the sum of all predictions plus a correction
    for rows with rides. City levels are not needed, because a station has prior grid rows whenever its city does.
    """
    prior_stats = materialize_and_measure(_compute_prior_week_stats(demand))
    prior_ride_counts = {
        f"rides_{level}": F.sum("demand").over(_prior_weeks_window(LEVELS[level]))
        for level in _STATION_LEVELS
    }
    prediction = _coalesce_station_means(otherwise=col("fallback"))
    corrections = (
        _with_week(demand)
        .repartition(*STATION_KEYS)
        .withColumns(prior_ride_counts)
        .join(prior_stats.for_join(), CITY_HOUR_KEYS)
        .select(
            *CITY_HOUR_KEYS,
            "demand",
            (absolute_error(prediction) - prediction).alias("error"),
        )
    )
    zero_demand_errors = prior_stats.rows.select(
        *CITY_HOUR_KEYS, "n_stations", col("total_prediction").alias("error")
    )
    n_rows = F.sum("n_stations")
    return (
        _with_week(union_all([zero_demand_errors, corrections]))
        .groupBy("week_start", "city_key")
        .agg(
            n_rows.alias("n_rows"),
            clip_at_zero(F.sum("error") / n_rows).alias("baseline_mae"),
            (F.sum("demand") / n_rows).alias("zero_mae"),
        )
    )


def compute_level_errors(
    baseline: LevelLookup, targets: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the row count and MAE per matched baseline level, starting the lookup at each ``first_level``."""
    lookups = []
    for first_level in LEVELS:
        used_level, prediction = coalesce_levels(first_level)
        lookups.append(
            struct(
                *alias_columns(
                    {
                        "first_level": lit(first_level),
                        "used_level": used_level,
                        "prediction": prediction,
                    }
                )
            )
        )
    return (
        join_large(
            baseline.all_levels(with_target_keys(targets)),
            labels.select("id", "demand"),
            "id",
        )
        .select("demand", inline(array(*lookups)))
        .filter(col("used_level").isNotNull())
        .groupBy("first_level", "used_level")
        .agg(count("*").alias("n_rows"), avg(absolute_error("prediction")).alias("mae"))
    )


def compute_unseen_city_errors(demand: DataFrame) -> DataFrame:
    """Compute leave-one-city-out errors, predicting each city from the other cities' mean demand by hour and weekday.

    Subtracting each city's totals from the global totals evaluates all cities in a single pass. Errors are
    computed as weighted averages over a demand histogram instead of the dense grid.
    """
    slot_keys = ["hour", "weekday"]
    n_rows = col("n_rows")
    histogram = materialize(
        compute_demand_histogram(demand)
        .groupBy(
            "city_key", *alias_columns(weekly_slot(col(HOUR_START_COLUMN))), "demand"
        )
        .agg(F.sum(n_rows).alias("n_rows"))
    )

    def compute_other_cities_mean(keys: list[str], output_column: str) -> DataFrame:
        city_totals = histogram.groupBy("city_key", *keys).agg(
            F.sum(n_rows * col("demand")).alias("total"), F.sum(n_rows).alias("size")
        )
        other_total, other_count = (
            F.sum(name).over(Window.partitionBy(keys)) - col(name)
            for name in ("total", "size")
        )
        return city_totals.select(
            "city_key", *keys, try_divide(other_total, other_count).alias(output_column)
        )

    prediction = coalesce("in_slot", "overall")
    error = absolute_error(prediction)
    mae, mse, mean_demand, mean_prediction = (
        F.sum(n_rows * value) / F.sum(n_rows)
        for value in (error, error * error, col("demand"), prediction)
    )
    return (
        histogram.join(
            compute_other_cities_mean(slot_keys, "in_slot"), ["city_key", *slot_keys]
        )
        .join(compute_other_cities_mean([], "overall"), "city_key")
        .groupBy("city_key")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            mae.alias("mae"),
            sqrt(mse).alias("rmse"),
            mean_demand.alias("mean_true_demand"),
            mean_prediction.alias("mean_prediction"),
        )
    )


def _with_week(df: DataFrame) -> DataFrame:
    hour_start = col(HOUR_START_COLUMN)
    return df.withColumns(
        {"week_start": week_start(hour_start), **weekly_slot(hour_start)}
    )


def _prior_weeks_window(partition_keys: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*partition_keys).orderBy(epoch_day(col("week_start")))
    return window.rangeBetween(Window.unboundedPreceding, -1)


def _coalesce_station_means(otherwise: Column) -> Column:
    """Return mean hourly demand over prior weeks at the first station level with history, or ``otherwise``."""
    means = (
        try_divide(zeroifnull(f"rides_{level}"), f"hours_{level}")
        for level in _STATION_LEVELS
    )
    return coalesce(*means, otherwise)


def _compute_prior_week_stats(demand: DataFrame) -> DataFrame:
    """Compute per-level hour counts and predictions from prior weeks, for each city-hour after the first week of data."""
    city_hour_totals = materialize(
        city_hours(demand).join(count_stations_per_city(demand), "city_key")
    )
    global_means = [
        F.sum("demand").over(window) / F.sum("n_stations").over(window)
        for window in (_prior_weeks_window(LEVELS[6]), _prior_weeks_window(LEVELS[7]))
    ]
    hourly_totals = city_hour_totals.groupBy(HOUR_START_COLUMN).agg(
        *(F.sum(name).alias(name) for name in ("demand", "n_stations"))
    )
    fallback = (
        _with_week(hourly_totals)
        .select(HOUR_START_COLUMN, coalesce(*global_means).alias("fallback"))
        .dropna()
    )
    city_windows = {
        level: _prior_weeks_window(
            [key for key in LEVELS[level] if key != "station_key"]
        )
        for level in _STATION_LEVELS
    }
    prior_hour_counts = {
        f"hours_{level}": count("*").over(window)
        for level, window in city_windows.items()
    }
    prior_ride_counts = {
        f"rides_{level}": F.sum("demand").over(window)
        for level, window in city_windows.items()
    }
    total_prediction = _coalesce_station_means(
        otherwise=col("fallback") * col("n_stations")
    )
    return (
        _with_week(city_hour_totals)
        .withColumns(prior_hour_counts | prior_ride_counts)
        .join(fallback, HOUR_START_COLUMN)
        .select(
            *CITY_HOUR_KEYS,
            "n_stations",
            *prior_hour_counts,
            "fallback",
            total_prediction.alias("total_prediction"),
        )
    )
