"""Running error metrics over separate streams of predictions and labels.

A prediction and its label can arrive in either order, with unbounded delay. A stream-stream join would therefore
keep every prediction in state forever, and could not split a skewed ID. Instead, each micro-batch is joined against
stored tables, and only predictions that arrive before their label are buffered until it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sqrt

from dockcast.frames import join_large, union_all
from dockcast.functions.keys import city_key
from dockcast.functions.numbers import is_finite
from dockcast.operators.scoring import aggregate_per_city_and_overall, with_errors
from dockcast.sources.stored_tables import DELETED_COLUMN
from dockcast.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamJob,
    StreamOptions,
    start_upsert_stream,
)

_SCORE_KEYS = ["model", "city_key"]
_SUM_COLUMNS = ["abs_error", "squared_error", "demand", "prediction_clipped"]


def start_model_scores(
    predictions: DataFrame,
    labels: DataFrame,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamJob:
    """Maintain the ``scores`` table: error metrics per model and city over all finite predictions with a label.

    Predictions are not deduplicated. Each label must arrive exactly once.
    """
    store = options.tables(
        labels.sparkSession,
        output,
        scores=_SCORE_KEYS,
        labels=[],
        early_predictions=["entry"],
    )
    predictions = predictions.filter(is_finite(col("prediction"))).select(
        "id", "model", "prediction"
    )
    labels = labels.select("id", city_key(col("city")).alias("city_key"), "demand")
    is_label = col("city_key").isNotNull()

    def build_updates(batch_df: DataFrame) -> dict[str, DataFrame]:
        new_labels_df = batch_df.filter(is_label).select(labels.columns)
        new_predictions_df = batch_df.filter(~is_label).select(predictions.columns)
        known_labels_df = new_labels_df
        partial_totals = []
        tombstones = []
        if store.exists():
            known_labels_df = new_labels_df.union(
                _filter_to_id_range(store.read("labels"), new_predictions_df)
            )
            newly_matched_df = join_large(
                _filter_to_id_range(store.read("early_predictions"), new_labels_df),
                new_labels_df,
                "id",
            )
            partial_totals = [store.read("scores"), _aggregate_errors(newly_matched_df)]
            tombstones = [
                newly_matched_df.select("entry", lit(True).alias(DELETED_COLUMN))
            ]
        partial_totals.append(
            _aggregate_errors(join_large(new_predictions_df, known_labels_df, "id"))
        )
        unmatched_df = join_large(
            new_predictions_df, known_labels_df, "id", "left_anti"
        ).withColumn("entry", expr("uuid()"))
        return {
            "scores": _compute_scores(union_all(partial_totals)),
            "labels": new_labels_df,
            "early_predictions": union_all([unmatched_df, *tombstones]),
        }

    return start_upsert_stream(
        union_all([predictions, labels]),
        store,
        build_updates,
        options,
        output_mode="append",
    )


def _filter_to_id_range(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter a stored table to the incoming ID range, so Parquet predicate pushdown can skip unrelated files."""
    min_id, max_id = incoming_df.agg(F.min("id"), F.max("id")).first()
    return stored_df.filter(col("id").between(min_id, max_id))


def _aggregate_errors(matched_df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(f"sum_{name}") for name in _SUM_COLUMNS]
    return aggregate_per_city_and_overall(
        with_errors(matched_df), ["model"], count("*").alias("n_rows"), *sum_exprs
    )


def _compute_scores(totals_df: DataFrame) -> DataFrame:
    """Merge partial totals and derive the metrics. The totals are retained so the next batch can add to them."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ["n_rows", *(f"sum_{name}" for name in _SUM_COLUMNS)]
    ]
    means = {name: col(f"sum_{name}") / col("n_rows") for name in _SUM_COLUMNS}
    metrics = {
        "mae": means["abs_error"],
        "rmse": sqrt(means["squared_error"]),
        "mean_true_demand": means["demand"],
        "mean_prediction": means["prediction_clipped"],
    }
    return totals_df.groupBy(_SCORE_KEYS).agg(*sum_exprs).withColumns(metrics)
