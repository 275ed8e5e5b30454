from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, count_if, struct

from dockcast.errors import DataError, ModelError
from dockcast.models.artifacts import load_model
from dockcast.operators.features import FEATURES, get_tree_input_columns
from dockcast.operators.sampling import latest_rows
from dockcast.plans import experiments
from dockcast.plans.promotion import ModelRegistry, retrain_and_promote
from dockcast.plans.validation import backtest_baseline, train_and_validate
from tests.planted import SMALL_TREE_SETTINGS
from tests.support import collect_by_key, rows, stop_at_commit


@pytest.fixture(scope="module")
def validation(planted):
    return experiments.build_validation_set(
        planted.data.baseline, planted.targets, planted.labels
    )


def test_training_samples_are_scored_on_same_validation_rows(planted, validation):
    samples = experiments.TRAINING_SAMPLES | {
        "latest_300": partial(latest_rows, n_rows=300)
    }
    errors = experiments.compare_training_samples(
        planted.data, validation, samples, SMALL_TREE_SETTINGS
    ).collect()
    n_grid, n_zeros = planted.data.features.agg(
        count("*"), count_if(col("demand") == 0)
    ).first()
    overall = {row["run_name"]: row for row in errors if row["city_key"] == "OVERALL"}
    expected_sizes = dict.fromkeys(samples, n_grid) | {
        "balanced_100k": 2 * n_zeros,
        "latest_300": 300,
    }
    assert {name: row["n_train"] for name, row in overall.items()} == expected_sizes
    for name, total in overall.items():
        city_rows = [
            row for row in errors if row["run_name"] == name and row is not total
        ]
        assert total["n_rows"] == planted.labels.count()
        assert total["mae"] == pytest.approx(
            sum(row["mae"] * row["n_rows"] for row in city_rows) / total["n_rows"]
        )


def test_every_feature_set_outperforms_zero_prediction(planted, validation):
    errors = experiments.compare_feature_sets(
        planted.data, validation, settings=SMALL_TREE_SETTINGS
    )
    overall = errors.filter("city_key = 'OVERALL' AND mae < zero_mae / 2")
    expected_sizes = [
        ("no_baseline", 28),
        ("plus_month", 30),
        ("plus_trend", 30),
        ("standard", 29),
    ]
    assert rows(overall, "feature_set", "n_features") == expected_sizes


def test_hyperparameter_search_saves_best_model(spark, planted, validation, out):
    runs = experiments.search_tree_parameters(
        planted.data, validation, out, (1, 6), SMALL_TREE_SETTINGS
    ).collect()
    [best] = [run for run in runs if run["is_best"]]
    assert len(runs) == 4 and best["validation_mae"] == min(
        run["validation_mae"] for run in runs
    )
    saved_trees = load_model(spark, out).trees
    assert saved_trees.settings.depth == best["tree_depth"] == 6
    assert experiments.compute_mae(saved_trees, validation) == best["validation_mae"]


def test_tuning_saves_best_alpha_and_error_curve_ends_at_full_model(
    spark, planted, forecaster, validation, out
):
    forecaster.with_alpha(0.1).save(spark, out)
    steps = collect_by_key(
        experiments.tune_blend(out, planted.targets, planted.labels), "step"
    )
    [best] = [step for step in steps.values() if step["is_best"]]
    assert (
        sorted(steps) == list(range(21))
        and steps[0]["mae"] == steps[20]["baseline_mae"]
    )
    assert best["mae"] == min(step["mae"] for step in steps.values())
    assert load_model(spark, out).alpha == best["alpha"] > 0.5

    curve = collect_by_key(
        experiments.write_error_curve(out, planted.data, validation), "n_trees"
    )
    assert curve[SMALL_TREE_SETTINGS.n_trees]["validation_mae"] == pytest.approx(
        steps[20]["mae"]
    )
    assert sum(point["is_best"] for point in curve.values()) == 1
    assert len(list(Path(out).glob("error_curve/*/curve.csv/*.csv"))) == 1


def test_permutation_importance_detects_synthetic_signal_and_ignores_constants(
    forecaster, validation
):
    ranking = experiments.compute_permutation_importance(forecaster.trees, validation)
    importance = collect_by_key(ranking, "feature")
    assert set(importance) == set(FEATURES)
    assert sorted(row["importance_rank"] for row in importance.values()) == list(
        range(1, 30)
    )
    assert {
        importance[name]["importance_rank"]
        for name in ("precipitation", "stat_baseline_pred")
    } <= {1, 2, 3}
    assert importance["snowfall"]["mae_increase"] == 0
    assert rows(
        experiments.compute_permutation_importance(
            forecaster.trees, validation.repartition(3)
        )
    ) == rows(ranking)


def test_single_pass_feature_swap_matches_individual_swaps(forecaster, validation):
    trees = forecaster.trees
    columns = get_tree_input_columns(FEATURES)
    output_columns = ["id", "tree_prediction"]
    replacements = struct(*((2 - col(name)).alias(name) for name in columns))
    swapped = rows(
        trees.predict_swapped(validation.withColumn("donor", replacements), "donor"),
        "swapped",
        *output_columns,
    )
    assert len(swapped) == validation.count() * (len(FEATURES) + 1)
    variants = {0: validation} | {
        columns.index(name) + 1: validation.withColumn(name, 2 - col(name))
        for name in ("station_mean_demand", "precipitation", "stat_baseline_pred")
    }
    for position, variant in variants.items():
        assert [row[1:] for row in swapped if row[0] == position] == rows(
            trees.predict(variant), *output_columns
        )


def test_promotes_only_strictly_better_model(spark, planted, out):
    registry = ModelRegistry(spark, out)
    with pytest.raises(ModelError):
        load_model(spark, f"{out}/live")
    first_report = retrain_and_promote(
        registry,
        planted.rides,
        planted.targets,
        planted.labels,
        replace(SMALL_TREE_SETTINGS, depth=1),
    )
    assert rows(first_report, "candidate", "n_rides", "is_live") == [
        ("retrained", planted.rides.count(), True)
    ]

    weak = registry.live_version()
    strong = registry.train(planted.rides, SMALL_TREE_SETTINGS)
    with stop_at_commit():
        registry.promote_best({"strong": strong}, planted.targets, planted.labels)
    assert registry.live_version() == weak
    report = registry.promote_best(
        {"weak": weak, "strong": strong, "equal": strong},
        planted.targets,
        planted.labels,
    )
    assert rows(report.filter("is_live"), "candidate") == [("strong",)]
    assert load_model(spark, f"{out}/live").trees.settings == SMALL_TREE_SETTINGS


def test_train_and_validate_resumes_after_interruption(planted, out):
    with stop_at_commit(3):
        train_and_validate(planted.rides, out, SMALL_TREE_SETTINGS)
    scores = collect_by_key(
        train_and_validate(planted.rides.repartition(2), out, SMALL_TREE_SETTINGS),
        "city_key",
    )
    stages = sorted(
        commit.parts[-3] for commit in Path(out).glob("*/*/version-*/_COMMITTED.json")
    )
    assert stages == ["dataset", "model", "predictions", "scores"]
    overall = scores["OVERALL"]
    assert overall["forecaster_mae"] < overall["baseline_mae"] < overall["zero_mae"]
    for city, backtest in collect_by_key(
        backtest_baseline(planted.rides), "city_key"
    ).items():
        assert (scores[city]["n_rows"], scores[city]["baseline_mae"]) == pytest.approx(
            backtest[1:3]
        )


def test_train_and_validate_requires_rides_before_holdout(planted, out):
    with pytest.raises(DataError, match="no rides to train on"):
        train_and_validate(planted.rides, out, SMALL_TREE_SETTINGS, n_hours=21 * 24)
