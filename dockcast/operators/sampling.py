"""Exact sampling, splitting and deduplication of panels and ride logs.

Top-n selection counts the rows in each bucket of the sort order. Buckets before the cutoff are selected
with a filter, and only the cutoff bucket needs ranking.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, floor, lit, log2, when

from dockcast.frames import join_large
from dockcast.functions.numbers import seeded_uniform
from dockcast.functions.times import format_time, hours_between
from dockcast.operators.demand import get_city_time_bounds
from dockcast.operators.keys import get_keyed_rides
from dockcast.operators.numbering import with_running_offset
from dockcast.schema import HOUR_START_COLUMN, STATION_KEYS, STATION_HOUR_KEYS
from dockcast.sources.scratch import broadcast_if_small, materialize

# Random values are bucketed on a log scale, so the cutoff bucket holds about 1% of the sample regardless
# of panel size, and there are at most 64 * 53 buckets.
_BUCKETS_PER_DOUBLING = 64


def latest_rows(panel: DataFrame, n_rows: int) -> DataFrame:
    """Return the last ``n_rows`` rows ordered by hour, city and station, or all rows if there are fewer."""
    if n_rows < 0:
        raise ValueError("The number of rows must not be negative")
    hourly_counts = (
        panel.groupBy(HOUR_START_COLUMN)
        .count()
        .select(format_time(col(HOUR_START_COLUMN)), "count")
    )
    cutoff = _find_cutoff_bucket(sorted(hourly_counts.collect(), reverse=True), n_rows)
    if cutoff is None:
        return panel
    cutoff_hour = lit(cutoff[0]).cast("timestamp_ntz")
    n_at_cutoff = cutoff[1]
    recent_df = materialize(panel.filter(col(HOUR_START_COLUMN) >= cutoff_hour))
    ranked_df = with_running_offset(
        recent_df.filter(col(HOUR_START_COLUMN) == cutoff_hour),
        list(map(desc, STATION_KEYS)),
        "_place",
    )
    cutoff_df = ranked_df.filter(col("_place") < n_at_cutoff).drop("_place")
    return recent_df.filter(col(HOUR_START_COLUMN) > cutoff_hour).unionByName(cutoff_df)


def balanced_sample(
    panel: DataFrame, n_each: int = 50_000, seed: int = 42
) -> DataFrame:
    """Sample ``n_each`` zero-demand and ``n_each`` non-zero rows, capped at the size of the minority class."""
    random_value = seeded_uniform(seed, *STATION_HOUR_KEYS)
    is_zero = col("_is_zero")
    bucket = col("_bucket")
    bucketed_df = panel.withColumns(
        {
            "_is_zero": col("demand") == 0,
            "_bucket": floor(log2(random_value) * _BUCKETS_PER_DOUBLING),
        }
    )
    histogram = sorted(bucketed_df.groupBy(is_zero, bucket).count().collect())
    zero_counts, nonzero_counts = (
        [row[1:] for row in histogram if row[0] == stratum] for stratum in (True, False)
    )
    n_each = min(
        n_each,
        *(sum(size for _, size in sizes) for sizes in (zero_counts, nonzero_counts)),
    )
    if n_each <= 0:
        return panel.limit(0)
    cutoff_bucket, n_at_cutoff = (
        when(is_zero, zero_value).otherwise(nonzero_value)
        for zero_value, nonzero_value in zip(
            _find_cutoff_bucket(zero_counts, n_each),
            _find_cutoff_bucket(nonzero_counts, n_each),
            strict=True,
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(is_zero, bucket).orderBy(random_value, *STATION_HOUR_KEYS)
    )
    return (
        bucketed_df.filter(bucket <= cutoff_bucket)
        .withColumn("_place", row_number)
        .filter((bucket < cutoff_bucket) | (col("_place") <= n_at_cutoff))
        .select(panel.columns)
    )


def split_last_hours(df: DataFrame, n_hours: int) -> tuple[DataFrame, DataFrame]:
    """Split keyed rides or demand into earlier rows and rows in each city's last ``n_hours`` hours."""
    with_bounds = df.join(broadcast_if_small(get_city_time_bounds(df)), "city_key")
    is_recent = hours_between(col(HOUR_START_COLUMN), col("city_max_hour")) < n_hours
    return with_bounds.filter(~is_recent).select(df.columns), with_bounds.filter(
        is_recent
    ).select(df.columns)


def deduplicate_rides(delivery: DataFrame) -> DataFrame:
    """Keep one row per ``ride_seq``. Duplicates are detected from the key alone, so only their rows are sorted."""
    duplicate_keys = (
        delivery.groupBy("ride_seq")
        .agg(count("*").alias("_n_rows"))
        .filter(col("_n_rows") > 1)
    )
    with_counts = delivery.join(broadcast_if_small(duplicate_keys), "ride_seq", "left")
    is_unique = col("_n_rows").isNull() & col("ride_seq").isNotNull()
    deduplicated = with_counts.filter(~is_unique).dropDuplicates(["ride_seq"])
    return (
        with_counts.filter(is_unique).unionByName(deduplicated).select(delivery.columns)
    )


def get_rides_after_log_end(
    existing_rides: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Return the delivery's new, deduplicated rides that start after their city's last logged hour, if any."""
    bounds = broadcast_if_small(get_city_time_bounds(get_keyed_rides(existing_rides)))
    is_later = coalesce(col(HOUR_START_COLUMN) > col("city_max_hour"), lit(True))
    later_rides = (
        get_keyed_rides(delivery)
        .join(bounds, "city_key", "left")
        .filter(is_later)
        .select(delivery.columns)
    )
    existing_keys = join_large(
        later_rides.select("ride_seq"),
        existing_rides.select("ride_seq"),
        "ride_seq",
        "left_semi",
    )
    return deduplicate_rides(later_rides).join(
        broadcast_if_small(existing_keys), "ride_seq", "left_anti"
    )


def _find_cutoff_bucket(bucket_sizes: Iterable[tuple], n_rows: int) -> tuple | None:
    """Return the bucket where the cumulative count reaches ``n_rows`` and how many rows to take from it, or None."""
    for bucket, size in bucket_sizes:
        if n_rows <= size:
            return bucket, n_rows
        n_rows -= size
    return None
