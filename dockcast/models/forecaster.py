"""Demand forecaster that blends boosted trees, trained on all features, with the baseline."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.models.base import DemandModel, Settings
from dockcast.models.baseline import BaselineModel
from dockcast.models.boosting import TreeSettings
from dockcast.models.training_data import TrainingData
from dockcast.models.trees import TREE_PREDICTION, BoostedTrees
from dockcast.operators.blending import blend
from dockcast.operators.features import build_inference_features
from dockcast.operators.sampling import latest_rows


class Forecaster(DemandModel):
    """Adds the feature columns, ``tree_prediction`` and the blended ``prediction``.

    ``alpha`` is the blend weight of the trees. Even at 1 the baseline contributes, as their strongest feature.
    ``stations`` records the sites seen in training; predictions use the site attributes of the target rows.
    """

    kind = "forecaster"

    def __init__(
        self,
        trees: BoostedTrees,
        baseline: BaselineModel,
        stations: DataFrame,
        alpha: float = 1.0,
    ):
        if not 0 <= alpha <= 1:
            raise ValueError(f"The blend weight lies between 0 and 1, not at {alpha}")
        super().__init__()
        self.trees = trees
        self.baseline = baseline
        self.stations = stations
        self.alpha = alpha

    @classmethod
    def fit(
        cls,
        data: TrainingData,
        settings: TreeSettings = TreeSettings(),
        n_latest_rows: int | None = None,
    ) -> Self:
        """Fit on the full grid. ``n_latest_rows`` limits the trees, but not the baseline, to the most recent rows."""
        training_set = (
            data.tiles
            if n_latest_rows is None
            else latest_rows(data.features, n_latest_rows)
        )
        return cls(
            BoostedTrees.fit(training_set, settings), data.baseline, data.stations
        )

    def with_alpha(self, alpha: float) -> Self:
        return type(self)(self.trees, self.baseline, self.stations, alpha)

    def predict_features(self, features_df: DataFrame) -> DataFrame:
        """Score rows that already have the feature columns, such as the training rows."""
        return self.trees.predict(features_df).withColumn(
            "prediction", blend(col(TREE_PREDICTION), self.alpha)
        )

    def _transform(self, targets: DataFrame) -> DataFrame:
        return self.predict_features(
            build_inference_features(targets, self.baseline.lookup)
        )

    def write_parts(self, spark: SparkSession, folder: str) -> Settings:
        self.stations.write.parquet(f"{folder}/stations")
        return {
            "trees": self.trees.write_parts(spark, folder),
            "baseline": self.baseline.write_parts(spark, folder),
            "alpha": self.alpha,
        }

    @classmethod
    def read_parts(cls, spark: SparkSession, folder: str, settings: Settings) -> Self:
        return cls(
            BoostedTrees.read_parts(spark, folder, settings["trees"]),
            BaselineModel.read_parts(spark, folder, settings["baseline"]),
            spark.read.parquet(f"{folder}/stations"),
            settings["alpha"],
        )
