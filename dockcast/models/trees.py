"""Gradient-boosted regression trees trained on feature DataFrames with absolute-error loss."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    trunc,
    xxhash64,
)

from dockcast.errors import DataError
from dockcast.functions.numbers import seeded_uniform
from dockcast.models.base import Settings
from dockcast.models.boosting import TreeSettings, boost, boost_tiles, is_sampled
from dockcast.models.ensemble import Ensemble, Tree
from dockcast.models.feature_grid import TiledGrid
from dockcast.operators.features import (
    FEATURES,
    HOUR_FEATURES,
    STATION_FEATURES,
    get_tree_input_columns,
)
from dockcast.schema import HOUR_START_COLUMN, STATION_HOUR_KEYS
from dockcast.sources import files
from dockcast.sources.scratch import temporary_tables

TREE_PREDICTION = "tree_prediction"
_ERROR_SUMS = "tree long, error double, n long"


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble with its input features and its total and zero-demand training row counts."""

    ensemble: Ensemble
    features: Sequence[str]
    settings: TreeSettings
    n_train: int
    n_zero_rows: int

    @classmethod
    def fit(
        cls,
        data: DataFrame | TiledGrid,
        settings: TreeSettings,
        features: Sequence[str] = FEATURES,
    ) -> Self:
        """Fit the model with ``demand`` as the label. The same data and settings yield the same trees on any cluster.

        Training on a full grid is faster when it is passed as a ``TiledGrid``.
        """
        grid = data if isinstance(data, TiledGrid) else None
        if grid:
            n_rows = grid.n_rows
            n_zero_rows = grid.n_zero_rows
        else:
            n_rows, n_zero_rows = data.agg(
                count("*"), count_if(col("demand") == 0)
            ).first()
        if n_rows == 0:
            raise DataError("There are no rows to train on")
        random_value = seeded_uniform(
            settings.seed, lit("bin borders"), *STATION_HOUR_KEYS
        )
        if grid:
            data = grid.rows_where(is_sampled(random_value, n_rows))
        examples = data.select(
            _feature_vector(features).alias("features"),
            col("demand").cast("double").alias("label"),
            random_value.alias("draw"),
            _place().alias("place"),
        )
        feature_groups = [
            [index for index, name in enumerate(features) if name in group]
            for group in (STATION_FEATURES, HOUR_FEATURES)
        ]
        with temporary_tables(data.sparkSession):
            if grid:
                ensemble = boost_tiles(
                    examples,
                    grid,
                    get_tree_input_columns(features),
                    settings,
                    feature_groups,
                )
            else:
                ensemble = boost(examples, n_rows, settings, feature_groups)
        return cls(ensemble, list(features), settings, n_rows, n_zero_rows)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the unclipped ``tree_prediction`` column to a feature DataFrame."""
        ensemble = self.ensemble

        def predict_batch(features: pa.Array) -> pa.Array:
            return pa.array(ensemble.predict(features))

        return df.withColumn(
            TREE_PREDICTION,
            arrow_udf(predict_batch, "double")(_feature_vector(self.features)),
        )

    def predict_swapped(self, df: DataFrame, replacement_col: str) -> DataFrame:
        """Score each row unchanged, then once per feature with its value taken from the ``replacement_col`` struct.

        Adds ``tree_prediction`` and ``swapped``: 0 for the unchanged row, otherwise the 1-based feature index. Rows are
        exploded after scoring, so their features are sent to Python and binned only once.
        """
        ensemble = self.ensemble

        def predict_batch(features: pa.Array, replacements: pa.Array) -> pa.Array:
            predictions = ensemble.predict_swapped(features, replacements)
            offsets = np.arange(
                0, predictions.size + 1, predictions.shape[1], dtype=np.int32
            )
            return pa.ListArray.from_arrays(offsets, predictions.ravel())

        replacement_vector = array(
            *(
                col(replacement_col)[name].cast("double")
                for name in get_tree_input_columns(self.features)
            )
        )
        predictions = arrow_udf(predict_batch, "array<double>")(
            _feature_vector(self.features), replacement_vector
        )
        return df.select("*", posexplode(predictions).alias("swapped", TREE_PREDICTION))

    def error_curve(self, data: DataFrame | TiledGrid) -> list[float]:
        """Compute the MAE after each tree in one pass over labelled data, clipping negative predictions to 0."""
        error_sums = (
            self._errors_of_tiles(data)
            if isinstance(data, TiledGrid)
            else self._errors_of_rows(data)
        )
        return [
            mae
            for _, mae in sorted(
                error_sums.groupBy("tree").agg(F.sum("error") / F.sum("n")).collect()
            )
        ]

    def _errors_of_rows(self, df: DataFrame) -> DataFrame:
        ensemble = self.ensemble

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                demand, stages = batch[
                    "demand"
                ].to_numpy(), ensemble.staged_predictions(batch["features"])
                errors = [
                    np.abs(np.maximum(predictions, 0) - demand).sum()
                    for predictions in stages
                ]
                yield _error_sums(errors, len(demand))

        return df.select(
            _feature_vector(self.features).alias("features"), "demand"
        ).mapInArrow(sum_errors, _ERROR_SUMS)

    def _errors_of_tiles(self, grid: TiledGrid) -> DataFrame:
        ensemble = self.ensemble
        layout = grid.layout
        columns = get_tree_input_columns(self.features)

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile, demand in layout.binned(batches, columns, ensemble.borders):
                predictions = np.full(tile.size, ensemble.constant)
                errors = np.zeros(len(ensemble.trees))
                for tree_index, cells, values in tile.tree_values(ensemble.trees):
                    predictions[cells] += values
                    errors[tree_index] += np.abs(
                        np.maximum(predictions[cells], 0) - demand[cells]
                    ).sum()
                yield _error_sums(errors, tile.size)

        return grid.tiles.mapInArrow(sum_errors, _ERROR_SUMS)

    def write_parts(self, spark: SparkSession, folder: str) -> Settings:
        ensemble_json = json.dumps(asdict(self.ensemble), default=np.ndarray.tolist)
        files.write_bytes(spark, f"{folder}/trees.json", ensemble_json.encode())
        row_counts = {"n_train": self.n_train, "n_zero_rows": self.n_zero_rows}
        return {
            "features": self.features,
            "growth": asdict(self.settings),
            "sizes": row_counts,
        }

    @classmethod
    def read_parts(cls, spark: SparkSession, folder: str, settings: Settings) -> Self:
        payload = json.loads(files.read_bytes(spark, f"{folder}/trees.json"))
        trees = [
            Tree(list(map(tuple, tree["splits"])), np.array(tree["leaf_values"]))
            for tree in payload["trees"]
        ]
        ensemble = Ensemble(payload["borders"], payload["constant"], trees)
        return cls(
            ensemble,
            settings["features"],
            TreeSettings(**settings["growth"]),
            **settings["sizes"],
        )


def _error_sums(errors: Sequence[float], n_rows: int) -> pa.RecordBatch:
    return pa.record_batch(
        {"tree": range(len(errors)), "error": errors, "n": len(errors) * [n_rows]}
    )


def _place() -> Column:
    """Build a sort key that clusters rows by city and month, then by station. Each key spans at most 744 hours."""
    month = trunc(col(HOUR_START_COLUMN).cast("timestamp"), "month")
    return shiftleft(xxhash64("city_key", month), 32) + shiftrightunsigned(
        xxhash64("station_key"), 32
    )


def _feature_vector(features: Sequence[str]) -> Column:
    return array(
        *(col(name).cast("double") for name in get_tree_input_columns(features))
    )
