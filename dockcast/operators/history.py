"""Additional station history features: rolling means, a leave-one-out baseline and weekly trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    hour,
    lit,
    struct,
    when,
)

from dockcast.frames import join_large, alias_columns
from dockcast.functions.numbers import clip_at_zero
from dockcast.functions.times import epoch_day, week_start, weekly_slot, weeks_between
from dockcast.operators.demand import get_city_time_bounds, city_hours
from dockcast.operators.features import BASELINE_FEATURE
from dockcast.operators.levels import STATION_SLOT_KEYS, GridTotals
from dockcast.schema import HOUR_START_COLUMN, STATION_KEYS
from dockcast.sources.scratch import broadcast_if_small


def with_recent_mean(panel: DataFrame, n_days: int = 7) -> DataFrame:
    """Add the station's mean demand at the same hour over the previous ``n_days`` days, excluding the current day."""
    lookback_window = (
        Window.partitionBy(*STATION_KEYS, hour(HOUR_START_COLUMN))
        .orderBy(epoch_day(col(HOUR_START_COLUMN)))
        .rangeBetween(-n_days, -1)
    )
    return panel.withColumns(
        {
            "n_recent": count("demand").over(lookback_window),
            "recent_station_hour_mean": avg("demand").over(lookback_window),
        }
    )


def with_leave_one_out_baseline(panel: DataFrame, totals: GridTotals) -> DataFrame:
    """Add a baseline that excludes each row's own demand, using the most specific level with more than one row."""
    group_lookup = totals.lookup(
        lambda n_rows, total: when(
            n_rows > 1, struct(n_rows.alias("n_rows"), total.alias("total_demand"))
        )
    )
    df = group_lookup.most_specific(
        panel.withColumns(weekly_slot(col(HOUR_START_COLUMN))), "group"
    )
    leave_one_out_mean = (col("group.total_demand") - col("demand")) / (
        col("group.n_rows") - 1
    )
    return df.select(
        *panel.columns,
        "baseline_level",
        leave_one_out_mean.alias("baseline_without_row")
    )


def compute_weekly_slopes(demand: DataFrame) -> DataFrame:
    """Compute the least-squares ``slope`` of demand per week for each station slot that had a ride.

    The training grid is not needed: the time-only sums are shared by all stations in a city, and zero-demand
    rows do not contribute to the demand sums. The slope is null for slots with only one week of data.
    """
    slot_cols = alias_columns(weekly_slot(col(HOUR_START_COLUMN)))
    week_index = floor(epoch_day(week_start(col(HOUR_START_COLUMN))) / 7).cast("double")
    time_sums = (
        city_hours(demand)
        .groupBy("city_key", *slot_cols)
        .agg(
            count("*").alias("n"),
            F.sum(week_index).alias("x"),
            F.sum(week_index * week_index).alias("xx"),
        )
    )
    demand_sums = demand.groupBy(*STATION_KEYS, *slot_cols).agg(
        F.sum("demand").alias("y"), F.sum(week_index * col("demand")).alias("xy")
    )
    return demand_sums.join(
        broadcast_if_small(time_sums), ["city_key", "hour", "weekday"]
    ).select(
        *STATION_SLOT_KEYS, expr("try_divide(n * xy - x * y, n * xx - x * x) AS slope")
    )


def with_trend(df: DataFrame, demand: DataFrame) -> DataFrame:
    """Add ``slope``, ``weeks_ahead`` and ``trend_pred`` to a keyed DataFrame that has the baseline feature.

    ``weeks_ahead`` is measured from each city's last ride hour, since histories end at different times.
    """
    slope = coalesce("slope", lit(0.0))
    weeks_ahead = coalesce(
        weeks_between(col("city_max_hour"), col(HOUR_START_COLUMN)), lit(0.0)
    )
    trend = clip_at_zero(col(BASELINE_FEATURE) + slope * weeks_ahead)
    return (
        join_large(df, compute_weekly_slopes(demand), STATION_SLOT_KEYS, "left")
        .join(broadcast_if_small(get_city_time_bounds(demand)), "city_key", "left")
        .select(
            *df.columns,
            *alias_columns(
                {"slope": slope, "weeks_ahead": weeks_ahead, "trend_pred": trend}
            )
        )
    )
