"""Holdout validation on a ride log's last week or on a later batch of rides, for teams without separate labels."""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, xxhash64

from dockcast.errors import DataError
from dockcast.frames import join_large, union_all
from dockcast.functions.times import weekly_slot
from dockcast.models.baseline import BaselineModel
from dockcast.models.boosting import TreeSettings
from dockcast.models.constant import ConstantModel
from dockcast.models.training_data import TrainingData
from dockcast.operators.demand import build_training_demand
from dockcast.operators.features import BASELINE_FEATURE
from dockcast.operators.grids import build_zero_filled_panel
from dockcast.operators.keys import filter_training_rides, with_station_keys
from dockcast.operators.sampling import get_rides_after_log_end, split_last_hours
from dockcast.operators.scoring import (
    absolute_error,
    error_metrics,
    aggregate_per_city_and_overall,
    with_errors,
)
from dockcast.plans.dataset import (
    UNCAPPED_OPTIONS,
    build_evaluation_grid,
    read_labels,
    read_targets,
    write_dataset,
)
from dockcast.plans.evaluation import EvaluationResult, evaluate_models
from dockcast.plans.prediction import read_predictions, write_predictions
from dockcast.plans.training import train_forecaster
from dockcast.schema import HOUR_START_COLUMN, VALIDATION_SCORES_SCHEMA
from dockcast.session import run_concurrently
from dockcast.sources.scratch import materialize
from dockcast.sources.tables import read_written_csv, write_report
from dockcast.sources.versions import Version, VersionedFolder

HELD_OUT_HOURS = 7 * 24
SCORES_FILE = "scores.csv"


def backtest_baseline(rides: DataFrame, n_hours: int = HELD_OUT_HOURS) -> DataFrame:
    """Hold out each city's last ``n_hours``, fit a baseline on the rest, and return errors per city and overall."""
    train_df, holdout_df = split_last_hours(build_training_demand(rides), n_hours)
    labels = build_zero_filled_panel(
        build_evaluation_grid(holdout_df, UNCAPPED_OPTIONS), holdout_df
    ).withColumns(weekly_slot(col(HOUR_START_COLUMN)))
    predictions = BaselineModel.from_demand(train_df).lookup.most_specific(
        labels, "prediction"
    )
    return aggregate_per_city_and_overall(
        with_errors(predictions), [], *error_metrics()
    )


def train_and_validate(
    rides: DataFrame,
    output: str,
    settings: TreeSettings = TreeSettings(),
    n_hours: int = HELD_OUT_HOURS,
) -> DataFrame:
    """Hold out each city's last ``n_hours``, train on the rest, and compare with predicting 0 and the baseline.

    The ride log is reduced once to the training tables and the holdout rides. Stages are published under a
    folder named by a fingerprint of those tables and the settings, so a restart reuses completed stages while
    a run on different rides never does.
    """
    spark = rides.sparkSession
    train_df, holdout_df = (
        split.select(rides.columns)
        for split in split_last_hours(filter_training_rides(rides), n_hours)
    )
    data, holdout_df = run_concurrently(
        spark,
        [partial(TrainingData.from_rides, train_df), partial(materialize, holdout_df)],
    )
    if data.demand.isEmpty():
        raise DataError(
            f"There are no rides to train on before the last {n_hours} hours"
        )
    run_folder = f"{output}/run-{_compute_fingerprint([data.demand, data.stations, data.conditions, holdout_df], settings)}"

    def get_or_run_stage(name: str, publish: Callable[[str], Version]) -> Version:
        path = f"{run_folder}/{name}"
        return VersionedFolder(spark, path).latest() or publish(path)

    dataset = get_or_run_stage(
        "dataset", lambda path: write_dataset(holdout_df, path, UNCAPPED_OPTIONS)
    )
    get_or_run_stage("model", lambda path: train_forecaster(data, path, settings))
    predictions = get_or_run_stage(
        "predictions",
        lambda path: write_predictions(
            f"{run_folder}/model", read_targets(spark, dataset), path
        ),
    )
    scores = get_or_run_stage(
        "scores",
        lambda path: _write_scores(
            read_predictions(spark, predictions), read_labels(spark, dataset), path
        ),
    )
    return read_written_csv(spark, scores.path(SCORES_FILE), VALIDATION_SCORES_SCHEMA)


def rank_on_later_rides(
    rides: DataFrame,
    delivery: DataFrame,
    output: str,
    settings: TreeSettings = TreeSettings(),
) -> EvaluationResult:
    """Fit the forecaster, baseline and constant models on ``rides`` and rank them on later rides in ``delivery``.

    Writes the ``dataset``, ``models`` and ``evaluation`` folders under ``output``.
    """
    spark = rides.sparkSession
    holdout_df = materialize(get_rides_after_log_end(rides, delivery))
    dataset, data = run_concurrently(
        spark,
        [
            partial(write_dataset, holdout_df, f"{output}/dataset", UNCAPPED_OPTIONS),
            partial(TrainingData.from_rides, rides),
        ],
    )
    targets = read_targets(spark, dataset)
    labels = read_labels(spark, dataset)
    if targets.isEmpty():
        raise DataError(
            "The delivery has no later rides from which targets could be built"
        )
    artifacts = {
        name: f"{output}/models/{name}"
        for name in ("forecaster", "baseline", "constant")
    }
    # Materialize the CSV inputs during training so that they are not re-parsed by every model and check.
    train_task = partial(train_forecaster, data, artifacts["forecaster"], settings)
    _, targets, labels = run_concurrently(
        spark, [train_task, partial(materialize, targets), partial(materialize, labels)]
    )
    data.baseline.save(spark, artifacts["baseline"])
    ConstantModel().save(spark, artifacts["constant"])
    return evaluate_models(artifacts, targets, labels, f"{output}/evaluation")


def _write_scores(predictions: DataFrame, labels: DataFrame, output: str) -> Version:
    scores = aggregate_per_city_and_overall(
        join_large(with_station_keys(labels), predictions, "id"),
        [],
        count("*").alias("n_rows"),
        avg("demand").alias("zero_mae"),
        avg(absolute_error(BASELINE_FEATURE)).alias("baseline_mae"),
        avg(absolute_error("prediction")).alias("forecaster_mae"),
    )
    with VersionedFolder(labels.sparkSession, output).publish() as version:
        write_report(scores, version.path(SCORES_FILE), "city_key")
    return version


def _compute_fingerprint(tables: Sequence[DataFrame], settings: TreeSettings) -> str:
    """Hash the settings and table contents, independently of row order and partitioning."""
    row_hashes = union_all(
        table.select(xxhash64(*table.columns).alias("hash")) for table in tables
    )
    checksum = tuple(
        row_hashes.agg(count("*"), F.sum(col("hash").cast("decimal(38, 0)"))).first()
    )
    return hashlib.sha256(
        repr(([table.columns for table in tables], checksum, settings)).encode()
    ).hexdigest()[:16]
