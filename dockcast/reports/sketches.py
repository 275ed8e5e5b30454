"""Single-pass profiling of a ride log.

Mergeable sketches are shuffled instead of raw rides. They are merged in two stages so that no single task
receives a sketch from every input partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    floor,
    inline,
    instr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    spark_partition_id,
    struct,
    substr,
    substring,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from dockcast.frames import available_columns, alias_columns
from dockcast.functions.keys import city_key
from dockcast.functions.numbers import finite_or_null
from dockcast.functions.times import month_start, week_start
from dockcast.operators.keys import with_station_keys
from dockcast.schema import HOUR_START_COLUMN, SITE_COLUMNS, WEATHER_COLUMNS

MEASURED_COLUMNS = [
    *SITE_COLUMNS,
    *WEATHER_COLUMNS,
    "usage_time_minutes",
    "distance_meters",
]
# At this k, the KLL sketch's rank error is below 0.04% with 99% confidence.
_QUANTILE_SKETCH_K = 8_000
# Distinct counts are exact up to 2^14 values, and have a standard error of 0.8% above that.
_DISTINCT_LG_NOM_ENTRIES = 14
# The error in frequent-item counts is below 1 / 2,500 of the total ride count.
_MAX_TRACKED_STATIONS = 10_000
_SKETCH_MERGE_GROUPS = 256


def profile_numeric_columns(rides: DataFrame) -> DataFrame:
    """Compute exact counts, min and max, and approximate quartiles per city and measured column."""

    def summarise_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            kll_sketch_agg_double(name, _QUANTILE_SKETCH_K).alias("sketch"),
        )

    def estimate_quantile(percent: int) -> Column:
        estimate = kll_sketch_get_quantile_double("sketch", lit(percent / 100))
        return when(col("n_values") > 0, estimate).alias(f"p{percent}")

    values = {
        name: finite_or_null(col(name).cast("double"))
        for name in available_columns(rides, MEASURED_COLUMNS)
    }
    return (
        rides.select(
            city_key(col("city")).alias("city_key"),
            _merge_group_column(),
            *alias_columns(values),
        )
        .groupBy("city_key", "merge_group")
        .agg(
            count("*").alias("n_rides"),
            array(*map(summarise_column, values)).alias("summaries"),
        )
        .select("city_key", "n_rides", inline("summaries"))
        .groupBy("city_key", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum(col("n_rides") - col("n_values")).alias("n_missing"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_K).alias("sketch"),
        )
        .select(
            "city_key",
            "column_name",
            "n_values",
            "n_missing",
            "min_value",
            *map(estimate_quantile, (25, 50, 75)),
            "max_value",
        )
    )


def estimate_station_coverage(keyed_rides: DataFrame) -> DataFrame:
    """Count rides and estimate distinct stations and station-hours per city and day, week and month.

    Only daily sketches are built from the rides. Weekly and monthly sketches are unions of the daily ones.
    """
    day = col("day")
    period_starts = {"day": day, "week": week_start(day), "month": month_start(day)}
    periods = array(
        *(
            struct(lit(kind).alias("period_kind"), start.alias("period_start"))
            for kind, start in period_starts.items()
        )
    )
    key_hashes = {
        "n_stations": xxhash64("station_key"),
        "n_station_hours": xxhash64("station_key", HOUR_START_COLUMN),
    }
    return (
        keyed_rides.groupBy(
            "city_key", col(HOUR_START_COLUMN).cast("date").alias("day")
        )
        .agg(
            count("*").alias("n_rides"),
            *(
                theta_sketch_agg(key_hash, _DISTINCT_LG_NOM_ENTRIES).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
        .select("*", inline(periods))
        .groupBy("city_key", "period_kind", "period_start")
        .agg(
            F.sum("n_rides").alias("n_rides"),
            *(
                theta_sketch_estimate(
                    theta_union_agg(name, _DISTINCT_LG_NOM_ENTRIES)
                ).alias(name)
                for name in key_hashes
            ),
        )
    )


def find_busiest_stations(rides: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the stations that account for at least ``min_share`` of all rides, using a frequent-items sketch.

    The sketch never underestimates a count, so there are no false negatives.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("The sketch resolves shares from 0.001 to 1")
    # The sketch takes one string per item, so prefix the composite key with the city key's length to split it later.
    encoded_stations = with_station_keys(rides).select(
        concat(length("city_key"), lit(":"), "city_key", "station_key").alias("item"),
        _merge_group_column(),
    )
    city_length = substring_index("item", ":", 1).cast("int")
    city_start = instr("item", ":") + 1
    partial_sketch = expr(f"approx_top_k_accumulate(item, {_MAX_TRACKED_STATIONS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_STATIONS})")
    return (
        encoded_stations.groupBy("merge_group")
        .agg(count("*").alias("n_rides"), partial_sketch.alias("sketch"))
        # Group by a constant: on empty input, a global aggregate would try to merge zero sketches, which Spark cannot do.
        .groupBy(lit("all"))
        .agg(F.sum("n_rides").alias("total_rides"), merged_sketch.alias("sketch"))
        .select(
            "total_rides",
            inline(expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_STATIONS})")),
        )
        .filter(col("count") >= floor(min_share * col("total_rides")))
        .select(
            substring("item", city_start, city_length).alias("city_key"),
            substr("item", city_start + city_length).alias("station_key"),
            col("count").alias("estimated_rides"),
            "total_rides",
        )
    )


def _merge_group_column() -> Column:
    return (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group")
