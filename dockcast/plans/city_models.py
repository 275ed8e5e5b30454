"""Train and serve one forecaster per city, falling back to the baseline for cities with little or no history.

Each city's forecaster is a separate artifact that can be loaded, retrained and replaced independently.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from dockcast.frames import create_small_df, union_all
from dockcast.models.artifacts import load_model
from dockcast.models.baseline import BaselineModel
from dockcast.models.boosting import TreeSettings
from dockcast.models.forecaster import Forecaster
from dockcast.models.training_data import TrainingData
from dockcast.models.trees import BoostedTrees
from dockcast.operators.keys import with_station_keys
from dockcast.session import run_concurrently
from dockcast.sources.scratch import broadcast_stored_if_small, materialize_partitions
from dockcast.sources.versions import VersionedFolder

MIN_ROWS_FOR_CITY_MODEL = 1_000


def get_city_artifact_path(root: str, city: str) -> str:
    """Return a city's artifact path. Names are hashed because they may differ only in case or whitespace."""
    return f"{root}/cities/{hashlib.sha256(city.encode()).hexdigest()[:32]}"


def train_city_models(
    data: TrainingData,
    root: str,
    settings: TreeSettings = TreeSettings(),
    min_rows: int = MIN_ROWS_FOR_CITY_MODEL,
) -> list[str]:
    """Fit and save a forecaster for each city with at least ``min_rows`` grid rows, and return those cities."""
    spark = data.demand.sparkSession
    features = data.features
    city_counts = features.groupBy("city_key").count().filter(col("count") >= min_rows)
    cities = [
        row["city_key"]
        for row in city_counts.orderBy(desc("count"), "city_key").collect()
    ]

    def train_city(city: str, city_features: DataFrame) -> None:
        trees = BoostedTrees.fit(city_features, settings)
        baseline = BaselineModel(data.baseline.totals.of_city(city))
        stations = data.stations.filter(col("city_key") == city)
        Forecaster(trees, baseline, stations).save(
            spark, get_city_artifact_path(root, city), city=city
        )

    *city_dfs, _ = split_by_city(features, cities)
    run_concurrently(
        spark,
        [
            partial(train_city, city, df)
            for city, df in zip(cities, city_dfs, strict=True)
        ],
    )
    data.baseline.save(spark, f"{root}/fallback", cities=cities)
    return cities


def predict_by_city(root: str, targets: DataFrame) -> DataFrame:
    """Route each target to its city's forecaster or the fallback baseline, recording which in ``served_by``."""
    spark = targets.sparkSession
    keyed_targets = with_station_keys(targets)
    cities = VersionedFolder(spark, f"{root}/fallback").current().details["cities"]

    def load_and_predict(
        artifact_path: str, df: DataFrame, served_by: str
    ) -> DataFrame:
        predictions = load_model(spark, artifact_path).transform(df)
        return predictions.select(
            "id", "city_key", lit(served_by).alias("served_by"), "prediction"
        )

    *city_dfs, fallback_df = split_by_city(keyed_targets, cities)
    routes = [
        (get_city_artifact_path(root, city), df, "city_model")
        for city, df in zip(cities, city_dfs, strict=True)
    ]
    routes.append((f"{root}/fallback", fallback_df, "baseline"))
    return union_all(
        run_concurrently(spark, [partial(load_and_predict, *route) for route in routes])
    )


def split_by_city(df: DataFrame, cities: list[str]) -> list[DataFrame]:
    """Return one DataFrame per listed city, then one for all other rows, each scanning only its own partition."""
    city_indices = create_small_df(
        df.sparkSession, enumerate(cities), "city_no int, city_key string"
    )
    indexed_df = df.join(
        broadcast_stored_if_small(city_indices), "city_key", "left"
    ).fillna({"city_no": len(cities)})
    return materialize_partitions(indexed_df, "city_no", len(cities) + 1)
