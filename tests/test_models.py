import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit

from dockcast import array_sums
from dockcast.errors import DataError, ModelError
from dockcast.functions.numbers import is_finite
from dockcast.models import boosting
from dockcast.models.artifacts import Predictor, load_model
from dockcast.models.boosting import TreeSettings
from dockcast.models.cold_start import ColdStartModel
from dockcast.models.constant import ConstantModel
from dockcast.models.example_plugins import LinearPlugin
from dockcast.models.plugin import PluginModel
from dockcast.models.trees import BoostedTrees
from dockcast.plans.city_models import (
    get_city_artifact_path,
    predict_by_city,
    train_city_models,
)
from dockcast.plans.experiments import compute_mae
from dockcast.plans.training import train_demand_factors, train_forecaster
from dockcast.queries.inputs import table
from dockcast.schema import HOUR_START_COLUMN, STATION_KEYS
from dockcast.sources.versions import VersionedFolder
from tests.planted import SMALL_TREE_SETTINGS
from tests.plugins import FaultyPlugin
from tests.support import rows, stop_at_commit


def predictions(model, targets):
    return rows(model.transform(targets), "id", "prediction")


def make_feature_grid(spark, n_rows, **expressions):
    key_exprs = [
        "'Vorn' AS city_key",
        "string(id) AS station_key",
        f"id AS {HOUR_START_COLUMN}",
    ]
    return spark.range(n_rows).selectExpr(
        *key_exprs, *(f"{expr} AS {name}" for name, expr in expressions.items())
    )


def mae(predictions_df, labels_df):
    return (
        predictions_df.join(labels_df, "id")
        .agg(avg(F.abs(col("prediction") - col("demand"))))
        .first()[0]
    )


def test_forecaster_outperforms_baseline_on_holdout_week(planted, forecaster):
    models = forecaster, planted.data.baseline, ConstantModel(0)
    forecaster_mae, baseline_mae, zero_mae = (
        mae(model.transform(planted.targets), planted.labels) for model in models
    )
    assert forecaster_mae < 0.5 * baseline_mae < 0.5 * zero_mae


def test_predictions_are_finite_with_missing_or_non_finite_features(
    planted, forecaster
):
    non_finite_df = planted.targets.withColumns(
        {"precipitation": lit(math.nan), "start_lat": lit(-math.inf)}
    )
    minimal_df = planted.targets.select(
        "id", col("start_station_id").alias("station_id"), col("hour_ts").cast("string")
    )
    for targets in (non_finite_df, minimal_df):
        valid_df = forecaster.transform(targets).where(
            is_finite(col("prediction")) & (col("prediction") >= 0)
        )
        assert valid_df.count() == targets.count()


def test_predictions_ignore_station_id_format_row_order_and_weekday_without_hour(
    planted, forecaster
):
    modified_df = (
        planted.targets.drop("hour")
        .withColumns(
            {
                "start_station_id": concat(lit(" 0"), "start_station_id"),
                "weekday": lit(6),
            }
        )
        .repartition(3)
    )
    assert predictions(forecaster, modified_df) == predictions(
        forecaster, planted.targets
    )


def test_save_load_round_trip_preserves_predictions(spark, planted, forecaster, out):
    blended_model = forecaster.with_alpha(0.25)
    with stop_at_commit():
        blended_model.save(spark, out)
    with pytest.raises(ModelError, match="No model"):
        load_model(spark, out)
    blended_model.save(spark, out)
    assert predictions(load_model(spark, out), planted.targets) == predictions(
        blended_model, planted.targets
    )


def test_zero_alpha_matches_baseline(planted, forecaster):
    assert predictions(forecaster.with_alpha(0), planted.targets) == predictions(
        planted.data.baseline, planted.targets
    )


def test_predict_before_load_raises(spark, planted, out):
    ConstantModel.fit(planted.rides).save(spark, out)
    predictor = Predictor(spark, out)
    with pytest.raises(ModelError, match="Load"):
        predictor.predict(planted.targets)
    assert set(rows(predictor.load().predict(planted.targets), "prediction")) == {
        (100.0,)
    }


def test_latest_rows_limit_applies_only_to_tree_training(planted, out):
    counts = train_forecaster(
        planted.data, out, SMALL_TREE_SETTINGS, n_latest_rows=500
    ).details["counts"]
    grid_df = planted.data.features
    assert (counts["n_tree_rows"], counts["n_grid_rows"]) == (500, grid_df.count())
    assert (counts["n_rides"], counts["n_zero_rows"]) == (
        planted.rides.count(),
        grid_df.where("demand = 0").count(),
    )
    assert (
        counts["n_tree_zero_rows"]
        == 500 - counts["n_tree_nonzero_rows"]
        < counts["n_zero_rows"]
    )
    assert (counts["n_level_3_entries"], counts["n_level_7_entries"]) == (9, 1)


def test_fit_is_independent_of_row_order(planted, forecaster):
    grid_df = planted.data.features
    refitted_trees = BoostedTrees.fit(
        grid_df.repartition(5, "demand"), SMALL_TREE_SETTINGS
    )
    assert rows(refitted_trees.predict(grid_df)) == rows(
        forecaster.trees.predict(grid_df)
    )
    with pytest.raises(DataError, match="no rows"):
        BoostedTrees.fit(grid_df.limit(0), SMALL_TREE_SETTINGS)


def test_fit_with_sampled_bin_edges_is_independent_of_parallelism(spark, monkeypatch):
    grid_df = make_feature_grid(
        spark,
        120_000,
        rain="sin(id)",
        snowfall="cos(id * id)",
        demand="int(3 + 2 * rain + snowfall)",
    )

    def fit_and_predict(cores, fan_in):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        monkeypatch.setattr(array_sums, "FAN_IN", fan_in)
        monkeypatch.setattr(boosting, "_TREES_PER_STORE", fan_in)
        trees = BoostedTrees.fit(
            grid_df.repartition(cores),
            replace(SMALL_TREE_SETTINGS, n_trees=12),
            ["rain", "snowfall"],
        )
        return rows(
            trees.predict(grid_df.where(col(HOUR_START_COLUMN) < 5000)),
            HOUR_START_COLUMN,
            "tree_prediction",
        )

    assert fit_and_predict(cores=2, fan_in=32) == fit_and_predict(cores=7, fan_in=3)


def test_trees_learn_median_and_split_on_missing_values(spark):
    grid_df = make_feature_grid(
        spark,
        3000,
        rain="nullif(id % 3, 2)",
        demand="nvl(10 * rain, 4) + if(id % 5 = 0, 1000, 0)",
    )
    trees = BoostedTrees.fit(
        grid_df, TreeSettings(n_trees=8, depth=2, learning_rate=0.5), ["rain"]
    )
    prediction_by_rain = dict(
        rows(trees.predict(grid_df).select("rain", "tree_prediction").distinct())
    )
    assert prediction_by_rain == pytest.approx({0: 0, 1: 10, None: 4}, abs=0.05)


def test_error_curve_matches_mae_of_truncated_ensembles(planted, forecaster):
    def truncate_ensemble(n_trees):
        ensemble = forecaster.trees.ensemble
        return replace(
            forecaster.trees,
            ensemble=replace(ensemble, constant=0.0, trees=ensemble.trees[:n_trees]),
        )

    grid_df = planted.data.features
    assert (
        not truncate_ensemble(20)
        .predict(grid_df)
        .where("tree_prediction < 0")
        .isEmpty()
    )
    curve = truncate_ensemble(20).error_curve(grid_df)
    assert [curve[n - 1] for n in (1, 7, 20)] == pytest.approx(
        [compute_mae(truncate_ensemble(n), grid_df) for n in (1, 7, 20)]
    )


def test_cold_start_model_requires_no_station_history(spark, planted, out):
    ColdStartModel.fit(planted.data, SMALL_TREE_SETTINGS).save(spark, out)
    model = load_model(spark, out)
    predictions_df = model.transform(planted.targets)
    new_stations = set(
        rows(predictions_df.where("is_new_station"), "city", "start_station_id")
    )
    assert new_stations == {("Vorn", "99"), ("Newtown", "1"), (None, None)}
    assert mae(predictions_df.where("is_new_station"), planted.labels) < 0.5
    unseen_station_df = planted.targets.withColumns(
        {"city": lit("Elsewhere"), "start_station_id": lit("x")}
    )
    assert predictions(model, unseen_station_df) == rows(
        predictions_df, "id", "prediction"
    )


def test_targets_are_routed_to_independently_replaceable_city_models(
    spark, planted, out
):
    assert train_city_models(planted.data, out, SMALL_TREE_SETTINGS) == ["Vorn"]
    predictions_df = predict_by_city(out, planted.targets)
    fallback_predictions = predictions(
        planted.data.baseline, planted.targets.where("NOT city <=> 'Vorn'")
    )
    assert predictions_df.count() == planted.targets.count()
    assert (
        rows(predictions_df.where("served_by = 'baseline'"), "id", "prediction")
        == fallback_predictions
    )
    assert mae(predictions_df.where("served_by = 'city_model'"), planted.labels) < 0.4

    ConstantModel(7).save(spark, get_city_artifact_path(out, "Vorn"))
    assert (
        rows(
            predict_by_city(out, planted.targets).where("prediction != 7"),
            "id",
            "prediction",
        )
        == fallback_predictions
    )


def test_plugin_predicts_every_row_regardless_of_partitioning(spark, planted, out):
    weights = {"intercept": 1, "id": 2, "demand": 1000, "snowfall": 1000}
    PluginModel.of_class(LinearPlugin, json.dumps(weights).encode()).save(spark, out)
    leaked_label_df = planted.targets.withColumn("demand", lit(5)).repartition(5)
    assert predictions(load_model(spark, out), leaked_label_df) == [
        (n, 1 + 2 * n) for n in range(planted.targets.count())
    ]


@pytest.mark.parametrize(
    ("fault", "message"),
    [("short", "values for"), ("nan", "NaN"), ("words", "no numbers")],
)
def test_invalid_plugin_predictions_fail_the_job(planted, fault, message):
    with pytest.raises(PythonException, match=message):
        PluginModel.of_class(FaultyPlugin, fault.encode()).transform(
            planted.targets
        ).collect()


def test_multiplicative_factors_reproduce_marginal_totals(spark, odd_dir, out):
    fitted_pdf = (
        train_demand_factors(table(spark, odd_dir, "rides"), out).toArrow().to_pandas()
    )
    hour_start = fitted_pdf[HOUR_START_COLUMN].dt
    for group_keys in (
        STATION_KEYS,
        ["city_key", hour_start.weekday, hour_start.hour],
        ["city_key", "is_wet"],
    ):
        totals = fitted_pdf.groupby(group_keys)[["fitted_demand", "demand"]].sum()
        np.testing.assert_allclose(totals["fitted_demand"], totals["demand"], rtol=1e-6)
    version = VersionedFolder(spark, out).current()
    assert (
        version.details["n_iterations"] > 1
        and version.details["largest_mismatch"] <= 1e-8
    )
    assert (
        spark.read.parquet(version.path("station_factors")).count()
        == fitted_pdf.groupby(STATION_KEYS).ngroups
    )
