"""Demand profiling reports: grid sizes, service gaps, and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bit_count,
    bit_or,
    col,
    concat,
    count,
    inline,
    lead,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from dockcast.frames import available_columns, create_small_df, union_all
from dockcast.functions.numbers import finite_or_null
from dockcast.functions.times import add_hours, hours_between, month_start
from dockcast.operators.attributes import first_ride_values
from dockcast.operators.demand import (
    compute_demand_histogram,
    summarise_station_activity,
)
from dockcast.operators.levels import LEVELS
from dockcast.schema import (
    CITY_HOUR_KEYS,
    HOUR_START_COLUMN,
    SITE_COLUMNS,
    STATION_KEYS,
    WEATHER_COLUMNS,
)


def profile_grids(grids: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compute grid size and zero-demand row counts per ``grid_mode`` and city.

    ``grids`` maps each mode to its grid and the demand table it covers. Sizes are computed from the grids'
    daily rows, which avoids expanding them into hourly panels.
    """
    daily_grids = union_all(
        grid.withColumn("grid_mode", lit(mode)) for mode, (grid, _) in grids.items()
    )
    grid_sizes = (
        daily_grids.groupBy("grid_mode", "city_key", "date")
        .agg(
            bit_count(bit_or("hours")).alias("n_hours"),
            F.sum(bit_count("hours")).alias("n_rows"),
        )
        .groupBy("grid_mode", "city_key")
        .agg(F.sum("n_hours").alias("n_hours"), F.sum("n_rows").alias("n_rows"))
    )
    city_totals = union_all(
        _compute_city_totals(demand).withColumn("grid_mode", lit(mode))
        for mode, (_, demand) in grids.items()
    )
    return grid_sizes.join(city_totals, ["grid_mode", "city_key"]).select(
        "grid_mode",
        "city_key",
        "n_stations",
        "n_hours",
        "n_rows",
        (col("n_rows") - col("n_busy_rows")).alias("n_zero_rows"),
        "total_demand",
    )


def compute_training_counts(demand: DataFrame, levels: DataFrame) -> DataFrame:
    """Return the sizes of the training grid and of each baseline level as (``figure``, ``value``) rows."""
    level_metric_name = concat(lit("n_level_"), "baseline_level", lit("_entries"))
    n_grid_rows = zeroifnull(
        levels.filter(col("baseline_level") == max(LEVELS)).select("n_rows").scalar()
    )
    return (
        demand.agg(
            zeroifnull(F.sum("demand")).alias("n_rides"),
            count("*").alias("n_nonzero_rows"),
        )
        .withColumn("n_grid_rows", n_grid_rows)
        .withColumn("n_zero_rows", col("n_grid_rows") - col("n_nonzero_rows"))
        .unpivot([], None, "figure", "value")
        .union(levels.groupBy(level_metric_name).count())
    )


def find_service_gaps(demand: DataFrame) -> DataFrame:
    """Find consecutive hours with no rides in a city, and count the stations active both before and after each gap.

    The station count is a running sum of openings minus closings over the city's active hours, which avoids
    joining gaps to stations.
    """
    open_close_events = array(
        struct(
            col("first_active_hour").alias(HOUR_START_COLUMN), lit(1).alias("change")
        ),
        struct(
            col("last_active_hour").alias(HOUR_START_COLUMN), lit(-1).alias("change")
        ),
    )
    station_deltas = summarise_station_activity(demand).select(
        "city_key", inline(open_close_events)
    )
    city_window = Window.partitionBy("city_key").orderBy(HOUR_START_COLUMN)
    hour = col(HOUR_START_COLUMN)
    next_hour = lead(HOUR_START_COLUMN).over(city_window)
    return (
        station_deltas.unionByName(
            demand.select(*CITY_HOUR_KEYS, lit(0).alias("change"))
        )
        .groupBy(CITY_HOUR_KEYS)
        .agg(F.sum("change").alias("change"))
        .select(
            "city_key",
            add_hours(hour, 1).alias("gap_start"),
            add_hours(next_hour, -1).alias("gap_end"),
            (hours_between(hour, next_hour) - 1).alias("n_hours"),
            F.sum("change").over(city_window).alias("n_open_stations"),
        )
        .filter(col("n_hours") > 0)
    )


def compute_monthly_shift(demand: DataFrame) -> DataFrame:
    """Summarise each city's monthly grid demand distribution and its distance from the previous month's.

    ``cdf_distance`` is the Kolmogorov-Smirnov statistic. It is computed on histograms, with each bin
    emitted twice: once for its own month and once as the reference for the next month.
    """
    month = month_start(col(HOUR_START_COLUMN))
    n_rows = col("n_rows")
    zero = lit(0).cast("long")
    month_entries = array(
        struct(month.alias("month_start"), n_rows.alias("now"), zero.alias("before")),
        struct(
            add_months(month, 1).alias("month_start"),
            zero.alias("now"),
            n_rows.alias("before"),
        ),
    )
    month_window = Window.partitionBy("city_key", "month_start")
    current_cdf, previous_cdf = (
        try_divide(
            F.sum(name).over(month_window.orderBy("demand")),
            F.sum(name).over(month_window),
        )
        for name in ("now", "before")
    )
    current_mean, previous_mean = (
        try_divide(F.sum(col(name) * col("demand")), F.sum(name))
        for name in ("now", "before")
    )
    return (
        compute_demand_histogram(demand)
        .select("city_key", "demand", inline(month_entries))
        .groupBy("city_key", "month_start", "demand")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn("distance", F.abs(current_cdf - previous_cdf))
        .groupBy("city_key", "month_start")
        .agg(
            F.sum("now").alias("n_rows"),
            current_mean.alias("mean_demand"),
            try_divide(F.sum(when(col("demand") == 0, col("now"))), F.sum("now")).alias(
                "zero_share"
            ),
            (current_mean - previous_mean).alias("mean_change"),
            F.max("distance").alias("cdf_distance"),
        )
        .filter(col("n_rows") > 0)
    )


def compute_feature_drift(training_rides: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each site and weather feature's statistics and standardised mean shift from training grid to targets.

    In the grid, site values repeat once per active hour of the city, and weather values once per station.
    Weighting the moments of the two small tables by those counts avoids building the grid.
    """
    features = [*SITE_COLUMNS, *WEATHER_COLUMNS]
    site_moments = _compute_moments(
        first_ride_values(training_rides, STATION_KEYS, SITE_COLUMNS),
        ["city_key"],
        SITE_COLUMNS,
    )
    weather_moments = _compute_moments(
        first_ride_values(training_rides, CITY_HOUR_KEYS, WEATHER_COLUMNS),
        ["city_key"],
        WEATHER_COLUMNS,
    )
    is_site = col("feature").isin(SITE_COLUMNS)
    city_window = Window.partitionBy("city_key")
    n_stations, n_hours = (
        F.max(when(condition, col("n_rows"))).over(city_window)
        for condition in (is_site, ~is_site)
    )
    repeats, mean = col("repeats"), col("mean")
    weight = repeats * col("n_values")
    feature_window = Window.partitionBy("feature")
    mean_squared_deviation = col("variance") + F.pow(mean - col("train_mean"), 2)
    training_stats = (
        site_moments.unionByName(weather_moments)
        .withColumn("repeats", when(is_site, n_hours).otherwise(n_stations))
        .withColumn(
            "train_mean",
            try_divide(
                F.sum(weight * mean).over(feature_window),
                F.sum(weight).over(feature_window),
            ),
        )
        .groupBy("feature", "train_mean")
        .agg(
            (1 - F.sum(weight) / F.sum(repeats * col("n_rows"))).alias(
                "train_missing_share"
            ),
            when(F.min("lowest") == F.max("highest"), 0.0)
            .otherwise(
                sqrt(try_divide(F.sum(weight * mean_squared_deviation), F.sum(weight)))
            )
            .alias("train_std"),
        )
    )
    target_stats = _compute_moments(targets, [], features).select(
        "feature",
        (1 - col("n_values") / col("n_rows")).alias("target_missing_share"),
        mean.alias("target_mean"),
    )
    return (
        create_small_df(targets.sparkSession, zip(features), "feature string")
        .join(training_stats, "feature", "left")
        .join(target_stats, "feature", "left")
        .select(
            "feature",
            "train_missing_share",
            "target_missing_share",
            "train_mean",
            "train_std",
            "target_mean",
        )
        .withColumn(
            "shift", try_divide(col("target_mean") - col("train_mean"), "train_std")
        )
    )


def _compute_city_totals(demand: DataFrame) -> DataFrame:
    return (
        summarise_station_activity(demand)
        .groupBy("city_key")
        .agg(
            count("*").alias("n_stations"),
            F.sum("observed_active_hours").alias("n_busy_rows"),
            F.sum("observed_ride_rows").alias("total_demand"),
        )
    )


def _compute_moments(
    df: DataFrame, keys: list[str], features: Sequence[str]
) -> DataFrame:
    """Compute the row count and the moments of the finite values per key and feature."""
    available_features = available_columns(df, features)
    return (
        df.select(
            *keys,
            *(
                finite_or_null(col(name).cast("double")).alias(name)
                for name in available_features
            )
        )
        .unpivot(keys, available_features, "feature", "value")
        .groupBy(*keys, "feature")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_values"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
