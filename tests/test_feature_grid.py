"""Test that jobs on the full training grid give the same results from tiles as from the materialized feature table."""

from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.sql.functions import col, month

from dockcast.functions.times import weekly_slot
from dockcast.models import boosting, feature_grid
from dockcast.models.artifacts import load_model, load_version
from dockcast.models.forecaster import Forecaster
from dockcast.models.training_data import TrainingData
from dockcast.models.trees import BoostedTrees
from dockcast.operators.features import FEATURES
from dockcast.operators.history import with_trend
from dockcast.operators.keys import get_latest_ride_keys, filter_training_rides
from dockcast.operators.sampling import latest_rows, split_last_hours
from dockcast.plans import experiments
from dockcast.plans.prediction import write_forecast
from dockcast.plans.promotion import ModelRegistry
from dockcast.plans.training import train_forecaster
from dockcast.plans.validation import rank_on_later_rides
from dockcast.queries import forecasts
from dockcast.schema import HOUR_START_COLUMN
from tests.planted import SMALL_TREE_SETTINGS
from tests.support import make_timestamp, ride, ride_log, rows

SETTINGS = replace(SMALL_TREE_SETTINGS, n_trees=4, depth=3, trees_per_pass=2)


@pytest.fixture(scope="module")
def feature_rows(planted):
    return planted.data.features


@pytest.fixture(scope="module")
def row_fit(feature_rows) -> BoostedTrees:
    return BoostedTrees.fit(feature_rows, SETTINGS)


@pytest.fixture(scope="module")
def validation(planted):
    return experiments.build_validation_set(
        planted.data.baseline, planted.targets, planted.labels
    )


@pytest.fixture
def data(planted, feature_rows, monkeypatch) -> TrainingData:
    """Return training data patched to fail the test if the full feature table is materialized."""
    monkeypatch.setattr(
        TrainingData,
        "features",
        property(lambda _: pytest.fail("All feature rows were stored")),
    )
    return planted.data


def test_forecaster_fit_does_not_materialize_features(data, row_fit):
    np.testing.assert_equal(
        asdict(Forecaster.fit(data, SETTINGS).trees), asdict(row_fit)
    )


def test_grid_rows_match_feature_table(data, feature_rows):
    assert rows(data.grid.rows, *feature_rows.columns) == rows(feature_rows)


@pytest.mark.parametrize("features", [FEATURES, ["hour_sin", "stat_baseline_pred"]])
def test_fit_is_independent_of_grid_tiling(data, feature_rows, monkeypatch, features):
    for name, value in {
        "MAX_TILE_CELLS": 700,
        "MAX_SPAN_HOURS": 90,
        "MIN_TASK_CELLS": 3000,
    }.items():
        monkeypatch.setattr(feature_grid, name, value)
    grid = data.grid.tiled()
    tile_sizes = [
        n_stations * n_hours
        for n_stations, n_hours in rows(grid.tiles, "n_stations", "n_hours")
    ]
    assert sum(tile_sizes) == feature_rows.count() > 4 * max(tile_sizes)
    monkeypatch.setattr(
        boosting, "_MIN_CELLS_COUNTED_AS_TILE", int(np.median(tile_sizes))
    )
    monkeypatch.setattr(boosting, "_TREES_PER_STORE", 2)
    from_tiles, from_rows = (
        asdict(BoostedTrees.fit(table, SETTINGS, features))
        for table in (grid, feature_rows)
    )
    np.testing.assert_equal(from_tiles, from_rows)


def test_next_week_forecast_does_not_materialize_features(planted, data, row_fit, out):
    train_forecaster(data, f"{out}/tiles", SETTINGS)
    Forecaster(row_fit, data.baseline, data.stations).save(
        planted.rides.sparkSession, f"{out}/rows"
    )
    actual, expected = (
        write_forecast(f"{out}/{fit}", planted.rides, f"{out}/{fit}-week")
        for fit in ("tiles", "rows")
    )
    assert rows(actual) == rows(expected)


def test_error_curve_is_computed_from_tiles(
    spark, data, validation, feature_rows, row_fit, out
):
    trees = replace(row_fit, ensemble=replace(row_fit.ensemble, constant=0.0))
    Forecaster(trees, data.baseline, data.stations).save(spark, out)
    curve = (
        experiments.write_error_curve(out, data, validation)
        .orderBy("n_trees")
        .collect()
    )
    assert [row["train_mae"] for row in curve] == pytest.approx(
        trees.error_curve(feature_rows), rel=1e-12
    )
    assert {row["n_train"] for row in curve} == {feature_rows.count()}


def test_feature_sets_are_fitted_from_tiles(data, validation, feature_rows):
    def with_candidate_features(df):
        return with_trend(df, data.demand).withColumn("month", month(HOUR_START_COLUMN))

    feature_names = ["station_key", "month", "trend_pred"]
    trees = BoostedTrees.fit(
        with_candidate_features(
            feature_rows.withColumns(weekly_slot(col(HOUR_START_COLUMN)))
        ),
        SETTINGS,
        feature_names,
    )
    expected = dict(
        rows(
            experiments.compute_errors_per_city(
                trees, with_candidate_features(validation)
            ),
            "city_key",
            "mae",
        )
    )
    actual = experiments.compare_feature_sets(
        data, validation, {"candidates": feature_names}, SETTINGS
    )
    assert dict(rows(actual, "city_key", "mae")) == pytest.approx(expected, rel=1e-12)


def test_hyperparameter_search_fits_and_scores_from_tiles(
    data, validation, feature_rows, out
):
    actual = experiments.search_tree_parameters(
        data, validation, out, [2], SETTINGS
    ).filter("regularisation = 'light'")
    trees = BoostedTrees.fit(feature_rows, replace(SETTINGS, depth=2, leaf_penalty=1))
    expected = [experiments.compute_mae(trees, df) for df in (feature_rows, validation)]
    assert list(actual.select("train_mae", "validation_mae").first()) == pytest.approx(
        expected, rel=1e-12
    )


def test_model_ranking_does_not_materialize_features(planted, data, out):
    splits = split_last_hours(filter_training_rides(planted.rides), 24)
    rank_on_later_rides(
        *(split.select(planted.rides.columns) for split in splits), out, SETTINGS
    )
    assert (
        len(
            load_model(
                planted.rides.sparkSession, f"{out}/models/forecaster"
            ).trees.ensemble.trees
        )
        == 4
    )


def test_candidate_retraining_does_not_materialize_features(
    spark, planted, data, row_fit, out
):
    version = ModelRegistry(spark, out).train(planted.rides, SETTINGS)
    np.testing.assert_equal(asdict(load_version(spark, version).trees), asdict(row_fit))


def test_blend_tuning_does_not_materialize_features(
    planted, data, validation, row_fit, out
):
    train_forecaster(data, out, SETTINGS)
    trees_only = (
        experiments.tune_blend(out, planted.targets, planted.labels)
        .filter("alpha = 1")
        .first()
    )
    assert trees_only["mae"] == pytest.approx(
        experiments.compute_mae(row_fit, validation), rel=1e-12
    )


def test_in_sample_prediction_does_not_materialize_features(
    spark, data, feature_rows, row_fit, out, monkeypatch
):
    model = Forecaster(row_fit, data.baseline, data.stations)
    model.save(spark, out)
    monkeypatch.setattr(forecasts, "_trained_forecaster", lambda *_: (data, out))
    predictions = forecasts.train_forecaster(spark, out)
    assert rows(predictions) == rows(
        model.predict_features(feature_rows), *predictions.columns
    )


def test_only_proper_subsets_use_row_based_fit(data, validation, row_fit, monkeypatch):
    row_counts = []

    def boost_spy(examples, n_rows, *args):
        row_counts.append(n_rows)
        return boosting.boost(examples, n_rows, *args)

    monkeypatch.setattr("dockcast.models.trees.boost", boost_spy)
    samples = {"latest": lambda grid: latest_rows(grid, 300), "all": lambda grid: grid}
    errors = experiments.compare_training_samples(data, validation, samples, SETTINGS)
    full_grid_run = errors.filter("run_name = 'all' AND city_key = 'OVERALL'").first()
    assert full_grid_run["mae"] == pytest.approx(
        experiments.compute_mae(row_fit, validation), rel=1e-12
    )
    assert row_counts == [300]


def test_tiles_are_zero_filled_even_when_they_have_no_rides(spark, monkeypatch):
    busy_rides = [
        ride("Vorn", "0", make_timestamp(0, hour))
        for hour in range(200)
        for _ in range(1 + hour % 3)
    ]
    rare_rides = [
        ride("Vorn", f"{number}.0", make_timestamp(0, number))
        for number in range(1, 30)
    ]
    sparse_data = TrainingData.from_rides(
        ride_log(
            spark,
            [*busy_rides, *rare_rides, ride("Hamlet", None, make_timestamp(1, 8))],
        )
    )
    for name, value in {"MAX_TILE_CELLS": 700, "MAX_SPAN_HOURS": 50}.items():
        monkeypatch.setattr(feature_grid, name, value)
    monkeypatch.setattr(boosting, "SAMPLE_ROWS", 2000)
    monkeypatch.setattr(
        TrainingData,
        "_stored_cells",
        lambda _: pytest.fail("Cells without a ride were stored"),
    )
    from_tiles, from_rows = (
        asdict(BoostedTrees.fit(table, SETTINGS))
        for table in (sparse_data.tiles, sparse_data.features)
    )
    np.testing.assert_equal(from_tiles, from_rows)
    assert (from_tiles["n_train"], from_tiles["n_zero_rows"]) == (
        30 * 200 + 1,
        29 * 199,
    )


def test_latest_ride_keys_keep_one_row_per_raw_station_id(spark):
    rides = [
        ride("Vorn", station, make_timestamp(0, hour, 20))
        for station in ("7", "7.0")
        for hour in range(9)
    ]
    log = ride_log(spark, [*rides, ride("Vorn", "8", None), ride("Vorn", "7", None)])
    assert rows(get_latest_ride_keys(log)) == [("Vorn", "7", make_timestamp(0, 8))] * 2
