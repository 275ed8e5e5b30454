"""Load saved model artifacts of any kind."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dockcast.errors import ModelError
from dockcast.models.base import DemandModel
from dockcast.models.baseline import BaselineModel
from dockcast.models.cold_start import ColdStartModel
from dockcast.models.constant import ConstantModel
from dockcast.models.forecaster import Forecaster
from dockcast.models.plugin import PluginModel
from dockcast.sources.versions import Version, VersionedFolder

_MODEL_CLASSES_BY_KIND = {
    cls.kind: cls
    for cls in (BaselineModel, ColdStartModel, ConstantModel, Forecaster, PluginModel)
}


def load_model(spark: SparkSession, path: str) -> DemandModel:
    """Load the latest complete version of the artifact at ``path``."""
    version = VersionedFolder(spark, path).latest()
    if version is None:
        raise ModelError(f"No model has been saved in {path}")
    return load_version(spark, version)


def load_version(spark: SparkSession, version: Version) -> DemandModel:
    kind = version.details.get("kind")
    if kind not in _MODEL_CLASSES_BY_KIND:
        raise ModelError(f"{version.folder} holds no known kind of model")
    return _MODEL_CLASSES_BY_KIND[kind].read_parts(
        spark, parts_folder(version), version.details["settings"]
    )


def parts_folder(version: Version) -> str:
    """Return the folder with a version's model files: its own, unless it references another version's files."""
    return version.path(version.details.get("parts_folder", "."))


class Predictor:
    """Serves predictions from one artifact, using the loaded version until ``load`` is called again."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._model: DemandModel | None = None

    def load(self) -> Self:
        self._model = load_model(self.spark, self.path)
        return self

    def predict(self, targets: DataFrame) -> DataFrame:
        if self._model is None:
            raise ModelError(f"Load the model in {self.path} before predicting")
        return self._model.transform(targets)
