"""Example plugins with JSON weights, plus two deliberately broken ones for testing evaluation error handling."""

import json
from typing import BinaryIO

import numpy as np
import pandas as pd


class UnclippedLinearPlugin:
    """Predicts ``intercept`` plus a weighted sum of columns. Non-finite values are treated as 0."""

    def load(self, weights: BinaryIO) -> None:
        self.slopes = json.load(weights)
        self.intercept = self.slopes.pop("intercept")

    def predict(self, targets: pd.DataFrame) -> np.ndarray:
        values = targets.reindex(columns=list(self.slopes)).to_numpy(dtype=float)
        terms = np.where(np.isfinite(values), values, 0.0) * list(self.slopes.values())
        return self.intercept + terms.sum(axis=1)


class LinearPlugin(UnclippedLinearPlugin):
    """Linear model that clips negative predictions to 0."""

    def predict(self, targets: pd.DataFrame) -> np.ndarray:
        return np.maximum(0.0, super().predict(targets))


class RushHourPlugin:
    """Predicts ``busy`` for the configured ``hours`` of the day and ``quiet`` otherwise."""

    def load(self, weights: BinaryIO) -> None:
        self.rule = json.load(weights)

    def predict(self, targets: pd.DataFrame) -> np.ndarray:
        return np.where(
            targets["hour"].isin(self.rule["hours"]),
            self.rule["busy"],
            self.rule["quiet"],
        )


class CrashingPlugin(RushHourPlugin):
    """Always raises an error from ``predict``."""

    def predict(self, targets: pd.DataFrame) -> np.ndarray:
        raise RuntimeError("This plug-in always fails")


class ShortPlugin(RushHourPlugin):
    """Returns one fewer prediction than there are input rows."""

    def predict(self, targets: pd.DataFrame) -> np.ndarray:
        return super().predict(targets)[:-1]
