"""Retraining and model promotion. The live forecaster is replaced only by a model that outperforms it."""

import posixpath
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_and, col, count

from dockcast.errors import ModelError
from dockcast.frames import create_small_df
from dockcast.functions.numbers import is_finite, repeatable_mean
from dockcast.models.artifacts import load_version, parts_folder
from dockcast.models.boosting import TreeSettings
from dockcast.models.training_data import TrainingData
from dockcast.operators.features import BASELINE_FEATURE
from dockcast.operators.scoring import absolute_error
from dockcast.plans.experiments import build_validation_set
from dockcast.plans.training import train_forecaster
from dockcast.session import run_concurrently
from dockcast.sources.versions import Version, VersionedFolder


class ModelRegistry:
    """Versioned store of trained forecasters, with a pointer to the live model.

    Promotion only publishes a new pointer, so an interruption leaves either the old or the new model live.
    The pointer's folder, ``live``, can be loaded like any other artifact.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._models = VersionedFolder(spark, f"{root}/models")
        self._live = VersionedFolder(spark, f"{root}/live")

    def train(
        self, rides: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> Version:
        """Train and save a candidate without promoting it."""
        return train_forecaster(
            TrainingData.from_rides(rides), self._models.root, settings
        )

    def live_version(self) -> Version | None:
        return self._live.latest()

    def promote_best(
        self, candidates: Mapping[str, Version], targets: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Score the candidates and promote the one with the lowest MAE among those with only finite predictions.

        Ties go to the first candidate, so list the current live model first.
        """
        scoring_tasks = [
            partial(self._score, version, targets, labels)
            for version in candidates.values()
        ]
        scores = dict(
            zip(candidates, run_concurrently(self.spark, scoring_tasks), strict=True)
        )
        eligible = [name for name in candidates if scores[name]["is_finite"]]
        if not eligible:
            raise ModelError(
                "No candidate gives finite predictions, so none is promoted"
            )
        best_name = min(eligible, key=lambda name: scores[name]["mae"])
        if candidates[best_name] != self.live_version():
            self._point_to(candidates[best_name], scores[best_name]["mae"])
        metrics = ["n_rides", "n_grid_rows", "n_rows", "baseline_mae", "mae"]
        return create_small_df(
            self.spark,
            [
                (name, *(score.get(metric) for metric in metrics), name == best_name)
                for name, score in scores.items()
            ],
            "candidate string, n_rides long, n_train long, n_rows long, "
            "baseline_mae double, mae double, is_live boolean",
        )

    def _point_to(self, version: Version, validation_mae: float) -> None:
        with self._live.publish(**version.details) as pointer:
            relative_parts_path = posixpath.relpath(
                parts_folder(version), pointer.folder
            )
            pointer.details.update(
                parts_folder=relative_parts_path, validation_mae=validation_mae
            )

    def _score(
        self, version: Version, targets: DataFrame, labels: DataFrame
    ) -> dict[str, Any]:
        forecaster = load_version(self.spark, version)
        metrics_df = forecaster.predict_features(
            build_validation_set(forecaster.baseline, targets, labels)
        ).agg(
            count("*").alias("n_rows"),
            avg(absolute_error(BASELINE_FEATURE)).alias("baseline_mae"),
            repeatable_mean(absolute_error("prediction")).alias("mae"),
            bool_and(is_finite(col("prediction"))).alias("is_finite"),
        )
        return version.details.get("counts", {}) | metrics_df.first().asDict()


def retrain_and_promote(
    registry: ModelRegistry,
    rides: DataFrame,
    targets: DataFrame,
    labels: DataFrame,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a new model and promote it if it outperforms the live model or no model is live yet."""
    live_version = registry.live_version()
    incumbent = {} if live_version is None else {"current": live_version}
    return registry.promote_best(
        incumbent | {"retrained": registry.train(rides, settings)}, targets, labels
    )
