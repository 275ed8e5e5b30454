"""Per-model error analysis reports, all computed from scored rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from dockcast.frames import join_large, alias_columns
from dockcast.functions.numbers import histogram_median, is_missing
from dockcast.operators.keys import with_station_keys
from dockcast.operators.scoring import aggregate_per_city_and_overall
from dockcast.schema import STATION_KEYS
from dockcast.sources.scratch import materialize

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def compute_errors_by_segment(scored: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute MAE and bias by hour of day, weekday and weather, along with the MAE of an all-zero baseline."""
    precipitation = col("precipitation")
    segments = {
        "hour": col("hour").cast("string"),
        "weekday": col("weekday").cast("string"),
        "weather": when(is_missing(precipitation), "unknown")
        .when(precipitation > 0, "wet")
        .otherwise("dry"),
    }
    metrics = {
        "mae": col("abs_error"),
        "bias": col("prediction_clipped") - col("demand"),
        "zero_mae": F.abs("demand"),
    }
    return (
        join_large(scored, targets.select("id", *alias_columns(segments)), "id")
        .groupBy("model", *segments)
        .agg(
            count("*").alias("n_rows"),
            *(F.sum(value).alias(name) for name, value in metrics.items()),
        )
        .unpivot(
            ["model", "n_rows", *metrics], list(segments), "segment_kind", "segment"
        )
        .groupBy("model", "segment_kind", "segment")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *((F.sum(name) / F.sum("n_rows")).alias(name) for name in metrics),
        )
    )


def find_worst_stations(scored: DataFrame, n_stations: int = 10) -> DataFrame:
    """Return the stations with the highest total absolute error per model and city, with their share of that error.

    Spark applies the rank limit within each task, so only the top-ranked rows of a large city are shuffled.
    """
    group_keys = ["model", "city_key"]
    total_error = col("total_abs_error")
    station_errors = materialize(
        with_station_keys(scored)
        .groupBy("model", *STATION_KEYS)
        .agg(count("*").alias("n_rows"), F.sum("abs_error").alias("total_abs_error"))
    )
    rank_window = Window.partitionBy(group_keys).orderBy(
        F.round(total_error, 6).desc(), "station_key"
    )
    return (
        station_errors.withColumn("error_rank", row_number().over(rank_window))
        .filter(col("error_rank") <= n_stations)
        .join(
            station_errors.groupBy(group_keys).agg(
                F.sum(total_error).alias("city_error")
            ),
            group_keys,
        )
        .select(
            "model",
            *STATION_KEYS,
            "error_rank",
            "n_rows",
            total_error,
            (total_error / col("n_rows")).alias("mae"),
            try_divide(total_error, "city_error").alias("error_share"),
        )
    )


def compute_calibration(scored: DataFrame, top_band: int = 20) -> DataFrame:
    """Compare predicted and actual demand per integer prediction ``band``, including the exact median demand."""
    band = floor(least("prediction_clipped", lit(top_band))).cast("int")
    band_window = Window.partitionBy("model", "band")
    n_rows = col("n_rows")
    return (
        scored.groupBy("model", band.alias("band"), "demand")
        .agg(count("*").alias("n_rows"), F.sum("prediction_clipped").alias("predicted"))
        .withColumns(
            {
                "n_so_far": F.sum(n_rows).over(band_window.orderBy("demand")),
                "n_all": F.sum(n_rows).over(band_window),
            }
        )
        .groupBy("model", "band")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            (F.sum("predicted") / F.sum(n_rows)).alias("mean_prediction"),
            (F.sum(n_rows * col("demand")) / F.sum(n_rows)).alias("mean_true_demand"),
            histogram_median("demand", "n_so_far", "n_all").alias("median_true_demand"),
            (
                F.sum(when(col("demand") == 0, n_rows).otherwise(0)) / F.sum(n_rows)
            ).alias("zero_share"),
        )
    )


def compute_error_quantiles(scored: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum of each model's absolute error, per city and overall."""
    summary = aggregate_per_city_and_overall(
        scored,
        ["model"],
        count("*").alias("n_rows"),
        percentile_approx("abs_error", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("abs_error").alias("max_error"),
    )
    quantiles = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(["p50", "p90", "p99"])
    ]
    return summary.select("model", "city_key", "n_rows", *quantiles, "max_error")
