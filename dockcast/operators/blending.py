"""Blend model predictions with the baseline and select the blend weight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    first,
    lit,
    row_number,
    sequence,
)

from dockcast.functions.numbers import clip_at_zero, is_finite
from dockcast.operators.features import BASELINE_FEATURE


def blend(prediction: Column, alpha: Column | float) -> Column:
    """Return ``alpha * prediction + (1 - alpha) * baseline``, clipped at zero only after blending."""
    return clip_at_zero(alpha * prediction + (1 - alpha) * col(BASELINE_FEATURE))


def filter_valid_predictions(predictions: DataFrame, model_name: str) -> DataFrame:
    """Keep the ids for which the model has exactly one row and its ``prediction`` is finite."""
    return (
        predictions.filter(col("model") == model_name)
        .groupBy("id")
        .agg(count("*").alias("n_rows"), F.max("prediction").alias("prediction"))
        .filter((col("n_rows") == 1) & is_finite(col("prediction")))
        .drop("n_rows")
    )


def compute_blend_errors(
    df: DataFrame, prediction_col: str, n_steps: int = 21, decimals: int | None = None
) -> DataFrame:
    """Compute the blend's MAE at evenly spaced weights from 0 to 1 in one pass over labelled rows.

    ``is_best`` flags the lowest MAE, compared after rounding to ``decimals`` if given. Ties go to the smallest weight.
    """
    if n_steps < 2:
        raise ValueError("Weights from 0 to 1 need at least 2 steps")
    alpha = col("step") / (n_steps - 1)
    errors = (
        df.withColumn("step", explode(sequence(lit(0), lit(n_steps - 1))))
        .groupBy("step")
        .agg(
            count("*").alias("n_rows"),
            avg(F.abs(col("demand") - blend(col(prediction_col), alpha))).alias("mae"),
        )
        .filter(col("mae").isNotNull())
    )
    rank_window = Window.orderBy(
        col("mae") if decimals is None else F.round("mae", decimals), "step"
    )
    return errors.select(
        "step",
        alpha.alias("alpha"),
        "n_rows",
        first("mae").over(Window.orderBy("step")).alias("baseline_mae"),
        "mae",
        (row_number().over(rank_window) == 1).alias("is_best"),
    )
