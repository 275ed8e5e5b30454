"""Consecutive global row numbering without a single-partition window.

Rows are split into ranges of the sort order, at most one per shuffle partition. A row's global position
is its position within its range plus the total size of all preceding ranges.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, spark_partition_id

from dockcast.functions.numbers import seeded_uniform
from dockcast.sources.scratch import materialize


def with_running_offset(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    size: Column | None = None,
) -> DataFrame:
    """Add the cumulative ``size`` of all preceding rows, which by default is the zero-based row number.

    The ordering must have no ties. Range boundaries are sampled, so the partitioned rows are materialised
    to ensure that all downstream reads see the same ranges.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    return _with_range_offsets(
        partitioned, order_by, output_col, lit(1) if size is None else size
    )


def with_random_position(
    df: DataFrame, seed: int, output_col: str, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Add a zero-based row number in a random order determined only by the seed and the keys."""
    random_value = seeded_uniform(seed, *keys)
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_id = (ceil(random_value * n_ranges) - 1).cast("int")
    return _with_range_offsets(
        df.withColumn("_range", range_id), [random_value, *keys], output_col, lit(1)
    )


def _with_range_offsets(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, size: Column
) -> DataFrame:
    range_sizes = dict(df.groupBy("_range").agg(F.sum(size)).collect())
    n_ranges = max(range_sizes, default=0) + 1
    range_offsets = list(
        itertools.accumulate(
            (range_sizes.get(index, 0) for index in range(n_ranges - 1)), initial=0
        )
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        lit(range_offsets)[col("_range")] + F.sum(size).over(cumulative_window) - size
    )
    return (
        df.repartitionById(n_ranges, "_range")
        .withColumn(output_col, offset)
        .drop("_range")
    )
