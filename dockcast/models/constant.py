"""Constant model: a naive benchmark that every other model should outperform."""

import logging
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockcast.models.base import DemandModel, Settings

log = logging.getLogger(__name__)

DEFAULT_CONSTANT = 100.0


class ConstantModel(DemandModel):
    """Predicts the same value for every target."""

    kind = "constant"

    def __init__(self, value: float = DEFAULT_CONSTANT):
        super().__init__()
        self.value = float(value)

    @classmethod
    def fit(cls, rides: DataFrame, value: float = DEFAULT_CONSTANT) -> Self:
        """Check that the ride log is readable and return the model. The log's contents do not affect the model."""
        log.info("The ride log has %d rows", rides.count())
        return cls(value)

    def _transform(self, targets: DataFrame) -> DataFrame:
        return targets.withColumn("prediction", lit(self.value))

    def write_parts(self, spark: SparkSession, folder: str) -> Settings:
        return {"value": self.value}

    @classmethod
    def read_parts(cls, spark: SparkSession, folder: str, settings: Settings) -> Self:
        return cls(**settings)
