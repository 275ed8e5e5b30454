"""Base class for demand models, providing persistence as a single versioned artifact."""

from abc import abstractmethod
from typing import Any, ClassVar, Self

from pyspark.ml import Transformer
from pyspark.sql import SparkSession

from dockcast.sources.versions import Version, VersionedFolder

Settings = dict[str, Any]


class DemandModel(Transformer):
    """A fitted model that ``artifacts.load_model`` can restore by its ``kind``."""

    kind: ClassVar[str]

    def save(self, spark: SparkSession, path: str, **metadata: Any) -> Version:
        """Publish the model as the latest version of the artifact at ``path``. Nothing is published if interrupted."""
        with VersionedFolder(spark, path).publish(
            kind=self.kind, **metadata
        ) as version:
            version.details["settings"] = self.write_parts(spark, version.folder)
        return version

    @abstractmethod
    def write_parts(self, spark: SparkSession, folder: str) -> Settings:
        """Write the model's tables to ``folder`` and return its scalar settings."""

    @classmethod
    @abstractmethod
    def read_parts(cls, spark: SparkSession, folder: str, settings: Settings) -> Self:
        """Restore a model from the tables and settings produced by ``write_parts``."""
