"""Evaluation jobs that score multiple models on one dataset and tolerate individual model failures."""

import logging
import traceback
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.errors import PythonException
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType

from dockcast.checks.predictions import (
    FINITE_RULES,
    SCORING_RULES,
    audit_matched,
    describe_defects,
    match_predictions,
)
from dockcast.checks.tables import require_eval_tables
from dockcast.errors import ModelError
from dockcast.frames import create_small_df, union_all
from dockcast.models.artifacts import load_model
from dockcast.operators.scoring import leaderboard, score
from dockcast.plans.prediction import PREDICTIONS_TABLE, read_predictions
from dockcast.schema import PREDICTIONS_SCHEMA
from dockcast.session import run_concurrently
from dockcast.sources.scratch import broadcast_if_small, materialize
from dockcast.sources.tables import (
    coerce_column,
    read_written_csv,
    write_csv,
    write_report,
)
from dockcast.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

Result = TypeVar("Result")
# Each model is either an artifact path or a transformer that adds a ``prediction`` column.
Models = Mapping[str, str | Transformer]

LEADERBOARD_FILE = "leaderboard.csv"
FAILURES_FILE = "failures.csv"
SCORED_ROWS_TABLE = "scored_rows"
SCORED_ROWS_FORMATS = ("csv", "parquet")
# Stored alongside the evaluation versions: model predictions, and failure reports of runs that scored no model.
PREDICTIONS_FOLDER = "predictions"
FAILED_RUNS_FOLDER = "failed_runs"


class ScreeningResult(NamedTuple):
    """Scored rows, the accepted models they belong to, and the rejected models with a ``reason``."""

    scored: DataFrame
    accepted: DataFrame
    failures: DataFrame

    def model_names(self) -> list[str]:
        return [row["model"] for row in self.accepted.collect()]


class EvaluationResult(NamedTuple):
    """A published evaluation, read back from storage."""

    version: Version
    leaderboard: DataFrame
    failures: DataFrame
    scored_rows: DataFrame | None = None


def screen_and_score(
    predictions: DataFrame,
    labels: DataFrame,
    entered: DataFrame | None = None,
    rules: dict[str, str] = SCORING_RULES,
) -> ScreeningResult:
    """Score the models whose predictions pass validation, restricted to those in ``entered`` if provided."""
    matched = materialize(match_predictions(predictions, labels))
    audit = audit_matched(matched, labels, entered)
    if entered is not None:
        audit = audit.join(entered, "model", "left_semi")
    check_results = broadcast_if_small(
        audit.select("model", describe_defects(rules).alias("reason"))
    )
    accepted = check_results.filter(col("reason") == "").select("model")
    scored = score(
        matched.join(accepted, "model", "left_semi").select(
            "model", *labels.columns, "prediction"
        )
    )
    return ScreeningResult(scored, accepted, check_results.filter(col("reason") != ""))


def score_finite_models(predictions: DataFrame, labels: DataFrame) -> ScreeningResult:
    """Score only models with finite predictions, since one infinite value would dominate every error metric."""
    return screen_and_score(predictions, labels, rules=FINITE_RULES)


def evaluate_predictions(
    predictions: DataFrame,
    entered: DataFrame | None,
    targets: DataFrame,
    labels: DataFrame,
    output: str,
    scored_rows_format: str | None = None,
) -> EvaluationResult:
    """Publish a leaderboard for precomputed predictions, along with the reason for each rejected model.

    Set ``scored_rows_format`` to ``csv`` or ``parquet`` to also write the scored rows. If no model can be scored,
    the job publishes only the failure report, under ``<output>/failed_runs``, and raises ``ModelError``.
    """
    _, screening = run_concurrently(
        labels.sparkSession,
        [
            partial(require_eval_tables, targets, labels),
            partial(screen_and_score, predictions, labels, entered),
        ],
    )
    return _publish_evaluation(screening, output, scored_rows_format)


def evaluate_models(
    models: Models,
    targets: DataFrame,
    labels: DataFrame,
    output: str,
    scored_rows_format: str | None = None,
) -> EvaluationResult:
    """Run each model on the targets, publish the predictions under ``<output>/predictions``, and evaluate them.

    A model that raises is recorded with its ``reason`` and ``traceback``. The job fails only if every model fails.
    """
    spark = targets.sparkSession
    require_eval_tables(targets, labels)
    predictions_by_model, errors_df = run_each_model(
        spark, models, partial(answer, targets=targets)
    )
    prediction_dfs = [
        df.withColumn("model", lit(name)) for name, df in predictions_by_model.items()
    ]
    predictions = union_all(
        [create_small_df(spark, [], PREDICTIONS_SCHEMA.toDDL()), *prediction_dfs]
    )
    with VersionedFolder(spark, f"{output}/{PREDICTIONS_FOLDER}").publish() as version:
        predictions.write.parquet(version.path(PREDICTIONS_TABLE))
    entered = create_small_df(
        spark, [(name,) for name in predictions_by_model], "model string"
    )
    screening = screen_and_score(read_predictions(spark, version), labels, entered)
    return _publish_evaluation(
        screening._replace(failures=union_all([screening.failures, errors_df])),
        output,
        scored_rows_format,
    )


def write_scored_rows(
    predictions: DataFrame, entered: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Publish the per-label errors of every accepted model and return them, read back from storage."""
    screening = screen_and_score(predictions, labels, entered)
    with VersionedFolder(labels.sparkSession, output).publish() as version:
        write_report(screening.failures, version.path(FAILURES_FILE), "model")
        written_df = _write_scored_table(screening.scored, version, "parquet")
    return written_df


def answer(model: Transformer, targets: DataFrame) -> DataFrame:
    """Return a model's ``id`` and numeric ``prediction`` columns, materialized so that its errors are raised here."""
    predictions = model.transform(targets)
    return materialize(
        predictions.select(
            "id",
            coerce_column(predictions, "prediction", DoubleType()).alias("prediction"),
        )
    )


def run_each_model(
    spark: SparkSession, models: Models, func: Callable[[Transformer], Result]
) -> tuple[dict[str, Result], DataFrame]:
    """Load each model and apply ``func`` to it. Return the results by model name and a DataFrame of failures."""
    results, failures = {}, []

    def run_model(name: str, model: str | Transformer) -> None:
        try:
            results[name] = func(
                load_model(spark, model) if isinstance(model, str) else model
            )
        except Exception as error:
            # Models are third-party code and may raise any exception.
            log.warning("Model %r failed: %s", name, _format_error(error))
            failures.append((name, _format_error(error), traceback.format_exc()))

    run_concurrently(
        spark, [partial(run_model, name, model) for name, model in models.items()]
    )
    return results, create_small_df(
        spark, failures, "model string, reason string, traceback string"
    )


def _format_error(error: Exception) -> str:
    """Format an exception as one line. Python worker errors contain a full traceback, with the cause last."""
    lines = [line.strip() for line in str(error).strip().splitlines()] or [""]
    return (
        lines[-1]
        if isinstance(error, PythonException)
        else f"{type(error).__name__}: {lines[0]}"
    )


def _publish_evaluation(
    screening: ScreeningResult, output: str, scored_rows_format: str | None
) -> EvaluationResult:
    spark = screening.scored.sparkSession
    if screening.accepted.isEmpty():
        with VersionedFolder(
            spark, f"{output}/{FAILED_RUNS_FOLDER}"
        ).publish() as version:
            first_failure = write_report(
                screening.failures, version.path(FAILURES_FILE), "model"
            ).first()
        example = (
            f"{first_failure['model']} ({first_failure['reason']})"
            if first_failure
            else "None was entered"
        )
        raise ModelError(
            f"No model can be scored. {example}; all reasons are in {version.path(FAILURES_FILE)}"
        )
    with VersionedFolder(spark, output).publish() as version:
        write_tasks = [
            partial(
                write_report,
                leaderboard(screening.scored),
                version.path(LEADERBOARD_FILE),
                "row_no",
            ),
            partial(
                write_report, screening.failures, version.path(FAILURES_FILE), "model"
            ),
        ]
        if scored_rows_format is not None:
            write_tasks.append(
                partial(
                    _write_scored_table, screening.scored, version, scored_rows_format
                )
            )
        written_dfs = run_concurrently(spark, write_tasks)
    return EvaluationResult(version, *written_dfs)


def _write_scored_table(
    scored: DataFrame, version: Version, file_format: str
) -> DataFrame:
    """Write scored rows sorted by model, not partitioned by it: partition paths would not preserve exact names."""
    spark = scored.sparkSession
    path = version.path(SCORED_ROWS_TABLE)
    sorted_df = scored.sortWithinPartitions("model")
    if file_format not in SCORED_ROWS_FORMATS:
        raise ValueError(
            f"Scored rows are written as {' or '.join(SCORED_ROWS_FORMATS)}, not {file_format!r}"
        )
    if file_format == "csv":
        write_csv(sorted_df, f"{path}.csv")
        return read_written_csv(spark, f"{path}.csv", scored.schema)
    sorted_df.write.parquet(path)
    return spark.read.schema(scored.schema).parquet(path)
