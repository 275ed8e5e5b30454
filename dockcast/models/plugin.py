"""Run a user-supplied pandas model on the targets, one Arrow batch at a time."""

import hashlib
import inspect
import io
import linecache
import sys
import types
from collections.abc import Iterator
from typing import BinaryIO, Protocol, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from dockcast.models.base import DemandModel, Settings
from dockcast.schema import LEAKAGE_COLUMNS
from dockcast.sources import files


class Plugin(Protocol):
    """Interface for user-supplied models. Targets arrive in batches, so rows must be scored independently."""

    def load(self, weights: BinaryIO) -> None:
        """Restore the model from its saved weights. Called once per task, before ``predict``."""

    def predict(self, targets: pd.DataFrame) -> ArrayLike:
        """Return one numeric prediction per row, in input order."""


class PluginModel(DemandModel):
    """A model defined by a Python module's source code, the name of a ``Plugin`` class in it, and its weights.

    All three are saved in the artifact, so the module doesn't need to be installed to load or run the model. The
    code runs only inside tasks and never receives label or ride-level columns. Only run code that you trust.
    """

    kind = "plugin"

    def __init__(self, code: str, class_name: str, weights: bytes):
        super().__init__()
        self.code = code
        self.class_name = class_name
        self.weights = weights

    @classmethod
    def of_class(cls, plugin_class: type[Plugin], weights: bytes) -> Self:
        """Create a model from the source of the module that defines ``plugin_class``."""
        return cls(
            inspect.getsource(inspect.getmodule(plugin_class)),
            plugin_class.__name__,
            weights,
        )

    def _transform(self, targets: DataFrame) -> DataFrame:
        targets = targets.drop("prediction")
        input_columns = [
            name for name in targets.columns if name not in LEAKAGE_COLUMNS
        ]
        code = self.code
        class_name = self.class_name
        weights = self.weights

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            plugin = getattr(_load_module_from_source(code), class_name)()
            plugin.load(io.BytesIO(weights))
            for batch in batches:
                raw_predictions = np.ravel(
                    plugin.predict(batch.select(input_columns).to_pandas())
                )
                if len(raw_predictions) != len(batch):
                    raise ValueError(
                        f"The plug-in returned {len(raw_predictions)} values for {len(batch)} rows"
                    )
                predictions = pd.to_numeric(raw_predictions, errors="coerce").astype(
                    float
                )
                if n_invalid := np.isnan(predictions).sum():
                    raise ValueError(
                        f"The plug-in returned {n_invalid} values that are NaN or no numbers"
                    )
                yield batch.append_column("prediction", pa.array(predictions))

        schema = StructType([*targets.schema, StructField("prediction", DoubleType())])
        return targets.mapInArrow(predict_batches, schema)

    def write_parts(self, spark: SparkSession, folder: str) -> Settings:
        files.write_bytes(spark, f"{folder}/weights", self.weights)
        files.write_bytes(spark, f"{folder}/plugin.py", self.code.encode())
        return {"class_name": self.class_name}

    @classmethod
    def read_parts(cls, spark: SparkSession, folder: str, settings: Settings) -> Self:
        code, weights = (
            files.read_bytes(spark, f"{folder}/{name}")
            for name in ("plugin.py", "weights")
        )
        return cls(code.decode(), settings["class_name"], weights)


def _load_module_from_source(code: str) -> types.ModuleType:
    """Execute the source as a new module and register it in ``linecache`` so tracebacks show its lines."""
    name = f"plugin_{hashlib.sha256(code.encode()).hexdigest()[:16]}"
    module = sys.modules[name] = types.ModuleType(name)
    linecache.cache[f"{name}.py"] = (
        len(code),
        None,
        code.splitlines(keepends=True),
        f"{name}.py",
    )
    exec(compile(code, f"{name}.py", "exec"), vars(module))
    return module
