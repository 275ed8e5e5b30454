"""Per-row prediction errors, per-city metrics and the model leaderboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    row_number,
    sqrt,
    when,
)

from dockcast.functions.keys import city_key
from dockcast.functions.numbers import clip_at_zero, repeatable_mean, round_half_even
from dockcast.schema import OVERALL

METRICS = ["mae", "rmse", "mean_true_demand", "mean_prediction"]
LEADERBOARD_DECIMALS = 6
# Sorts a model's overall row after upper-case city names and before lower-case ones.
_OVERALL_SORT_KEY = "ZZZ_OVERALL"


def absolute_error(prediction: Column | str) -> Column:
    """Return the absolute error against ``demand``, clipping negative predictions to 0."""
    prediction_col = col(prediction) if isinstance(prediction, str) else prediction
    return F.abs(col("demand") - clip_at_zero(prediction_col))


def with_errors(df: DataFrame) -> DataFrame:
    """Add the clipped prediction and its errors to rows with ``prediction`` and ``demand``."""
    error = absolute_error("prediction")
    return df.withColumns(
        {
            "prediction_clipped": clip_at_zero(col("prediction")),
            "abs_error": error,
            "squared_error": error * error,
        }
    )


def score(labelled_predictions: DataFrame) -> DataFrame:
    """Add error columns and the label's ``city_key`` to predictions already joined to their labels."""
    return with_errors(labelled_predictions).withColumn(
        "city_key", city_key(col("city"))
    )


def aggregate_per_city_and_overall(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and ``city_key``, adding an ``OVERALL`` rollup across cities in the same pass."""
    totals = df.groupingSets([[*keys, "city_key"], list(keys)], *keys, "city_key").agg(
        *aggregates
    )
    return totals.withColumn("city_key", coalesce("city_key", lit(OVERALL)))


def error_metrics() -> list[Column]:
    """Return aggregate expressions for ``n_rows`` and the four metrics, for use on ``with_errors`` output."""
    return [
        count("*").alias("n_rows"),
        repeatable_mean(col("abs_error")).alias("mae"),
        sqrt(avg("squared_error")).alias("rmse"),
        avg("demand").alias("mean_true_demand"),
        avg("prediction_clipped").alias("mean_prediction"),
    ]


def leaderboard(scored_df: DataFrame) -> DataFrame:
    """Return rounded metrics per model and city, ranked by the model's unrounded overall MAE, then by name.

    The window functions run on the aggregated summary, which has only one row per model and city.
    """
    summary = aggregate_per_city_and_overall(
        scored_df,
        ["model"],
        *error_metrics(),
        count_if(col("prediction") < 0).alias("n_negative"),
        (grouping("city_key") == 1).alias("is_total"),
    )
    is_total = col("is_total")
    overall_mae = F.max(when(is_total, col("mae"))).over(Window.partitionBy("model"))
    city_sort_key = when(is_total, _OVERALL_SORT_KEY).otherwise(col("city_key"))
    ranking_window = Window.orderBy("overall_mae", "model", city_sort_key, is_total)
    return summary.withColumn("overall_mae", overall_mae).select(
        row_number().over(ranking_window).cast("long").alias("row_no"),
        "model",
        col("city_key").alias("city"),
        "n_rows",
        *(
            round_half_even(col(name), LEADERBOARD_DECIMALS).alias(name)
            for name in METRICS
        ),
        when(is_total, col("n_negative")).alias("negative_predictions_before_clipping"),
    )
