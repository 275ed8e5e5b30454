"""Cold-start model for stations and cities that have no history."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockcast.functions.numbers import clip_at_zero
from dockcast.models.base import DemandModel, Settings
from dockcast.models.boosting import TreeSettings
from dockcast.models.training_data import TrainingData
from dockcast.models.trees import TREE_PREDICTION, BoostedTrees
from dockcast.operators.features import CONTEXT_FEATURES, with_context_features
from dockcast.operators.keys import with_target_keys
from dockcast.schema import STATION_KEYS
from dockcast.sources.scratch import broadcast_if_small


class ColdStartModel(DemandModel):
    """Predicts from site, weather and time features only, and adds an ``is_new_station`` flag to each target."""

    kind = "cold_start"

    def __init__(self, trees: BoostedTrees, known_stations: DataFrame):
        super().__init__()
        self.trees = trees
        self.known_stations = known_stations

    @classmethod
    def fit(cls, data: TrainingData, settings: TreeSettings = TreeSettings()) -> Self:
        return cls(
            BoostedTrees.fit(data.features, settings, CONTEXT_FEATURES),
            data.demand.select(STATION_KEYS).distinct(),
        )

    def _transform(self, targets: DataFrame) -> DataFrame:
        known_stations = broadcast_if_small(
            self.known_stations.withColumn("is_new_station", lit(False))
        )
        flagged_targets = (
            with_target_keys(targets)
            .join(known_stations, STATION_KEYS, "left")
            .fillna({"is_new_station": True})
        )
        predictions = self.trees.predict(with_context_features(flagged_targets))
        return predictions.withColumn("prediction", clip_at_zero(col(TREE_PREDICTION)))

    def write_parts(self, spark: SparkSession, folder: str) -> Settings:
        self.known_stations.write.parquet(f"{folder}/stations")
        return self.trees.write_parts(spark, folder)

    @classmethod
    def read_parts(cls, spark: SparkSession, folder: str, settings: Settings) -> Self:
        return cls(
            BoostedTrees.read_parts(spark, folder, settings),
            spark.read.parquet(f"{folder}/stations"),
        )
