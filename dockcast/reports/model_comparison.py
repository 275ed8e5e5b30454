"""Compare and ensemble models scored on the same labels."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    lit,
    percentile,
    sequence,
    sqrt,
    stddev,
    try_divide,
    when,
)

from dockcast.frames import create_small_df
from dockcast.functions.numbers import seeded_uniform
from dockcast.schema import CITY_HOUR_KEYS
from dockcast.sources.scratch import materialize

_PAIR_STATISTICS_SCHEMA = (
    "a long, b long, n long, mean double, squares double, a_wins long, b_wins long"
)
# Poisson(1) CDF at 0, 1, 2, ... The truncated tail has a probability below 1e-9.
_POISSON_CDF = list(
    itertools.accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def compute_pairwise_differences(
    scored: DataFrame, models: Sequence[str], tie_margin: float = 1e-9
) -> DataFrame:
    """Compute the mean difference in absolute error, and its standard error, for each pair of models.

    Errors are pivoted into one vector per label. Each Arrow batch of vectors is reduced to per-pair moments,
    which avoids emitting a row per label and pair.
    """
    models = sorted(models)
    n_models = len(models)

    def compute_pair_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = batch["errors"].flatten().to_numpy().reshape(len(batch), n_models)
            for a_index in range(n_models - 1):
                differences = errors[:, [a_index]] - errors[:, a_index + 1 :]
                b_indices = np.arange(a_index + 1, n_models)
                yield pa.record_batch(
                    {
                        "a": np.full_like(b_indices, a_index),
                        "b": b_indices,
                        "n": np.full_like(b_indices, len(batch)),
                        "mean": differences.mean(axis=0),
                        "squares": differences.var(axis=0) * len(batch),
                        "a_wins": (differences < -tie_margin).sum(axis=0),
                        "b_wins": (differences > tie_margin).sum(axis=0),
                    }
                )

    n = col("n")
    mean = col("mean")
    pair_window = Window.partitionBy("a", "b")
    sum_of_squares = F.sum(col("squares") + n * F.pow(mean - col("mae_difference"), 2))
    model_names = lit(models).cast("array<string>")
    return (
        _pivot_by_model(scored, models, "abs_error")
        .select(col("by_model").alias("errors"))
        .mapInArrow(compute_pair_statistics, _PAIR_STATISTICS_SCHEMA)
        .withColumn(
            "mae_difference",
            F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window),
        )
        .groupBy("a", "b")
        .agg(
            model_names[col("a")].alias("model_a"),
            model_names[col("b")].alias("model_b"),
            F.sum(n).alias("n_rows"),
            F.max("mae_difference").alias("mae_difference"),
            sqrt(try_divide(sum_of_squares, F.sum(n) - 1) / F.sum(n)).alias(
                "std_error"
            ),
            F.sum("a_wins").alias("n_a_wins"),
            F.sum("b_wins").alias("n_b_wins"),
            F.sum(n - col("a_wins") - col("b_wins")).alias("n_ties"),
        )
        .drop("a", "b")
    )


def build_greedy_ensemble(
    scored: DataFrame, models: Sequence[str], n_members: int = 10
) -> DataFrame:
    """Build an averaging ensemble by greedy forward selection on MAE (Caruana et al., 2004).

    Models are selected with replacement. Each round evaluates all candidates in a single scan of the labels.
    MAEs are compared at 9 decimal places, and ties are broken by model name.
    """
    models, selected_predictions, history = sorted(models), [], []
    if models:
        pivoted = materialize(_pivot_by_model(scored, models, "prediction_clipped"))
        predictions = [col("by_model")[index] for index in range(len(models))]
        for ensemble_size in range(1, n_members + 1):
            ensemble_sums = pivoted.withColumn(
                "so_far", sum(selected_predictions, lit(0.0))
            )
            candidates = [
                (col("so_far") + prediction) / ensemble_size
                for prediction in predictions
            ]
            maes = ensemble_sums.agg(
                *(avg(F.abs(candidate - col("demand"))) for candidate in candidates)
            ).first()
            best_index = int(np.argmin(np.round(maes, 9)))
            selected_predictions.append(predictions[best_index])
            history.append((ensemble_size, models[best_index], maes[best_index]))
    return create_small_df(
        scored.sparkSession, history, "round_no int, model string, mae double"
    )


def compute_bootstrap_intervals(
    scored: DataFrame, n_resamples: int = 1_000, seed: int = 42
) -> DataFrame:
    """Compute each model's overall MAE with a 95% confidence interval by resampling city-hour blocks.

    Uses the Poisson bootstrap. Weights are derived from a hash of the block key and resample number, so all
    models share the same resamples and no task needs every block. Resample 0 is the original data.
    """
    is_original = col("resample") == 0
    poisson_count = sum(
        (col("draw") > threshold).cast("int") for threshold in _POISSON_CDF
    )
    weight = when(is_original, 1).otherwise(poisson_count)
    resampled_mae = when(~is_original, col("mae"))
    return (
        scored.groupBy("model", *CITY_HOUR_KEYS)
        .agg(F.sum("abs_error").alias("error"), F.count("*").alias("n_rows"))
        .repartition(
            scored.sparkSession.sparkContext.defaultParallelism, *CITY_HOUR_KEYS
        )
        .withColumn("resample", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("draw", seeded_uniform(seed, *CITY_HOUR_KEYS, "resample"))
        .groupBy("model", "resample")
        .agg(
            F.count("*").alias("n_blocks"),
            try_divide(
                F.sum(weight * col("error")), F.sum(weight * col("n_rows"))
            ).alias("mae"),
        )
        .groupBy("model")
        .agg(
            F.max("n_blocks").alias("n_blocks"),
            F.max(when(is_original, col("mae"))).alias("mae"),
            stddev(resampled_mae).alias("std_error"),
            percentile(resampled_mae, 0.025).alias("mae_low"),
            percentile(resampled_mae, 0.975).alias("mae_high"),
        )
    )


def _pivot_by_model(
    scored: DataFrame, models: Sequence[str], value_column: str
) -> DataFrame:
    """Pivot to one row per label, with its ``demand`` and each model's value in the ``by_model`` array."""
    values = [F.max(when(col("model") == model, col(value_column))) for model in models]
    return (
        scored.groupBy("id", "demand")
        .agg(array(*values).cast("array<double>").alias("by_model"))
        .drop("id")
    )
