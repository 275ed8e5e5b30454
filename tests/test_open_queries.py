"""Invariant tests for queries that have no exact expected result because they use trees, sampling or sketches.

Each query runs once on the sample data. The exact parts of its result are compared with reference SQL.
"""

import functools
import threading
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from dockcast.models.artifacts import load_model
from dockcast.operators.features import FEATURES
from dockcast.queries import (
    baselines,
    datasets,
    evaluation,
    features,
    forecasts,
    profiles,
)
from dockcast.queries import shared_sql as sql
from dockcast.queries.baselines_sql import BASELINE_BACKTEST
from dockcast.queries.evaluation_sql import SCORED_FINITE_MODELS_CTES
from dockcast.reports.sketches import MEASURED_COLUMNS
from dockcast.schema import HOUR_START_COLUMN, STATION_KEYS, STATION_HOUR_KEYS
from dockcast.sources.scratch import scratch_path
from tests.support import assert_approx_quantile, get_data_dir, open_duckdb

# Maps each query to its (key columns, value columns).
EXPECTED_OUTPUT_COLUMNS = {
    forecasts.train_and_validate: (
        "city_key",
        "n_rows zero_mae baseline_mae forecaster_mae",
    ),
    evaluation.forecaster_leaderboard: (
        "model city",
        "row_no n_rows mae rmse mean_true_demand mean_prediction baseline_mae",
    ),
    forecasts.train_forecaster: (
        " ".join(STATION_HOUR_KEYS),
        "demand stat_baseline_pred prediction",
    ),
    forecasts.cold_start_forecast: ("id", "is_new_station prediction"),
    forecasts.per_city_forecasters: ("id", "city_key served_by prediction"),
    forecasts.training_sample_comparison: ("run_name city_key", "n_train n_rows mae"),
    forecasts.feature_set_comparison: (
        "feature_set city_key",
        "n_features n_rows zero_mae mae",
    ),
    forecasts.tree_parameter_search: (
        "tree_depth regularisation",
        "n_train n_rows train_mae validation_mae is_best",
    ),
    forecasts.feature_importance: (
        "feature",
        "n_rows base_mae mae_increase importance_rank",
    ),
    forecasts.retrain_and_promote: (
        "candidate",
        "n_rides n_train n_rows baseline_mae mae is_live",
    ),
    forecasts.predict_demand: ("id", "stat_baseline_pred prediction"),
    forecasts.forecast_coming_week: (
        " ".join(STATION_HOUR_KEYS),
        "stat_baseline_pred prediction",
    ),
    forecasts.tune_forecaster_blend: ("step", "alpha n_rows baseline_mae mae is_best"),
    forecasts.boosting_error_curve: (
        "n_trees",
        "n_train n_rows train_mae validation_mae is_best",
    ),
    datasets.shuffle_targets: ("id", "row_no"),
    features.balanced_zero_sample: (" ".join(STATION_HOUR_KEYS), "demand"),
    baselines.multiplicative_demand_model: (
        " ".join(STATION_HOUR_KEYS),
        "is_wet demand fitted_demand",
    ),
    evaluation.approx_error_quantiles: (
        "model city_key",
        "n_rows p50 p90 p99 max_error",
    ),
    evaluation.bootstrap_mae_intervals: (
        "model",
        "n_blocks mae std_error mae_low mae_high",
    ),
    profiles.approx_ride_profile: (
        "city_key column_name",
        "n_values n_missing min_value p25 p50 p75 max_value",
    ),
    profiles.approx_station_coverage: (
        "city_key period_kind period_start",
        "n_rides n_stations n_station_hours",
    ),
    profiles.approx_busiest_stations: (
        " ".join(STATION_KEYS),
        "estimated_rides total_rides",
    ),
}


@pytest.fixture(scope="module")
def result(spark):
    """Return a lookup of query results, indexed and sorted by key. Queries that train the same 500 trees share one fit."""
    cached_fit = functools.cache(forecasts._trained_forecaster)
    fit_lock = threading.Lock()

    def fit_with_cache(*args):
        with fit_lock:
            data, artifact_path = cached_fit(*args)
        copy_path = scratch_path(spark, "forecaster")
        load_model(spark, artifact_path).save(spark, copy_path)
        return data, copy_path

    def run_query(query):
        df = (
            query(spark, get_data_dir("sf0.01"))
            .toArrow()
            .to_pandas(date_as_object=False)
        )
        return df.set_index(EXPECTED_OUTPUT_COLUMNS[query][0].split()).sort_index()

    with mock.patch.object(
        forecasts, "_trained_forecaster", fit_with_cache
    ), ThreadPoolExecutor(6) as pool:
        futures = {
            query: pool.submit(run_query, query) for query in EXPECTED_OUTPUT_COLUMNS
        }
    return lambda query: futures[query].result()


@functools.cache
def exact(
    statement: str, *key: str, definitions: str = sql.BASELINE_CTES
) -> pd.DataFrame:
    with open_duckdb(get_data_dir("sf0.01")) as connection:
        df = connection.sql(f"WITH {definitions} FROM ({statement})").df()
    return df.set_index(list(key)).sort_index() if key else df


def grid() -> pd.DataFrame:
    return exact(f"FROM {sql.with_baseline(sql.GRID_ROWS)}", *STATION_HOUR_KEYS)


def validation() -> pd.DataFrame:
    return exact(
        "FROM forecast JOIN (SELECT id, demand FROM eval_labels) USING (id)", "id"
    )


def scored() -> pd.DataFrame:
    return exact(
        f"FROM {sql.with_overall_rows('scored')}", definitions=SCORED_FINITE_MODELS_CTES
    )


def mae(predictions, labels: pd.DataFrame) -> float:
    return (predictions - labels["demand"]).abs().mean(skipna=False)


def baseline_mae() -> float:
    return mae(validation()["stat_baseline_pred"], validation())


def assert_columns_close(
    actual: pd.DataFrame, expected: pd.DataFrame, *columns: str, tolerance: float = 1e-9
) -> None:
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(
        actual[list(columns)].astype(float),
        expected[list(columns)].astype(float),
        atol=tolerance,
    )


def assert_best_has_lowest_error(df: pd.DataFrame, error_column: str) -> None:
    assert df.loc[df["is_best"], error_column].tolist() == [df[error_column].min()]


def assert_overall_aggregates_cities(df: pd.DataFrame) -> None:
    for _, run in df.groupby(level=0):
        overall = run.droplevel(0).loc["OVERALL"]
        by_city = run.droplevel(0).drop("OVERALL")
        assert (
            by_city["n_rows"].to_dict()
            == validation()["city_key"].value_counts().to_dict()
        )
        assert overall["mae"] == pytest.approx(
            np.average(by_city["mae"], weights=by_city["n_rows"])
        )


@pytest.mark.parametrize("query", EXPECTED_OUTPUT_COLUMNS)
def test_output_has_expected_columns_and_unique_key(result, query):
    df = result(query)
    assert (
        list(df) == EXPECTED_OUTPUT_COLUMNS[query][1].split()
        and df.index.is_unique
        and len(df) > 0
    )
    if "prediction" in df:
        assert np.isfinite(df["prediction"]).all() and (df["prediction"] >= 0).all()


def test_train_forecaster(result):
    fitted = result(forecasts.train_forecaster)
    assert_columns_close(fitted, grid(), "demand", "stat_baseline_pred")
    assert mae(fitted["prediction"], grid()) <= 0.85 * mae(0, grid())


def test_predict_demand(result):
    predictions = result(forecasts.predict_demand)
    assert_columns_close(predictions, validation(), "stat_baseline_pred")
    assert mae(predictions["prediction"], validation()) < min(
        mae(0, validation()), 1.1 * baseline_mae()
    )


def test_forecast_coming_week(result):
    horizon_sql = f"""(
        SELECT city_key, station_key, last + to_hours(ahead) AS {HOUR_START_COLUMN},
            hour({HOUR_START_COLUMN}) AS hour, isodow({HOUR_START_COLUMN}) - 1 AS weekday
        FROM (SELECT DISTINCT city_key, station_key, max({HOUR_START_COLUMN}) OVER (PARTITION BY city_key) AS last FROM keyed),
            range(1, 169) AS steps(ahead)
    )"""
    expected = exact(f"FROM {sql.with_baseline(horizon_sql)}", *STATION_HOUR_KEYS)
    labels = exact(
        "FROM demand",
        *STATION_HOUR_KEYS,
        definitions=sql.demand_ctes("(SELECT DISTINCT * FROM new_rides)"),
    )
    forecast = result(forecasts.forecast_coming_week)
    labels = labels.reindex(expected.index, fill_value=0)
    assert_columns_close(forecast, expected, "stat_baseline_pred")
    assert mae(forecast["prediction"], labels) <= 1.1 * mae(
        forecast["stat_baseline_pred"], labels
    )


def test_forecaster_leaderboard(result):
    later_rides_sql = """(
        SELECT DISTINCT delivered.* FROM new_rides AS delivered
        WHERE ride_seq NOT IN (SELECT ride_seq FROM rides) AND date_trunc('hour', hour_ts) > ALL (
            SELECT date_trunc('hour', hour_ts) FROM rides
            WHERE hour_ts IS NOT NULL AND city IS NOT DISTINCT FROM delivered.city
        )
    )"""
    labels_sql = f"""(
        WITH {sql.demand_ctes(later_rides_sql)}, {sql.active_window_ctes(0)}
        SELECT *, hour({HOUR_START_COLUMN}) AS hour, isodow({HOUR_START_COLUMN}) - 1 AS weekday
        FROM active_panel WHERE hour BETWEEN 6 AND 22
    )"""
    predictions_sql = f"""(
        SELECT city_key, demand, unnest(['constant', 'baseline']) AS model, unnest([100, stat_baseline_pred]) AS answer
        FROM {sql.with_baseline(labels_sql)}
    )"""
    statement = f"SELECT model, city_key, {sql.error_metrics('answer')} FROM {sql.with_overall_rows(predictions_sql)} GROUP BY ALL"
    expected = exact(statement, "model", "city_key")
    leaderboard = result(evaluation.forecaster_leaderboard)
    assert_columns_close(
        leaderboard.drop("forecaster"), expected, *expected, tolerance=1e-6
    )
    assert (
        leaderboard.loc["forecaster", "baseline_mae"].tolist()
        == leaderboard.loc["baseline", "mae"].tolist()
    )
    overall_mae = leaderboard.xs("OVERALL", level="city").sort_values("row_no")["mae"]
    assert (
        overall_mae.is_monotonic_increasing
        and overall_mae["forecaster"] <= 1.1 * overall_mae["baseline"]
    )


def test_train_and_validate(result):
    backtest = exact(BASELINE_BACKTEST, "city_key")
    expected = backtest.rename(
        columns={"mae": "baseline_mae", "mean_true_demand": "zero_mae"}
    )
    scores = result(forecasts.train_and_validate)
    assert_columns_close(scores, expected, "n_rows", "zero_mae", "baseline_mae")
    assert scores.loc["OVERALL", "forecaster_mae"] < scores.loc["OVERALL", "zero_mae"]


def test_tune_forecaster_blend(result):
    steps = result(forecasts.tune_forecaster_blend)
    assert steps["alpha"].tolist() == [step / 20 for step in range(21)]
    assert [steps["mae"][0], *steps["baseline_mae"]] == pytest.approx(
        22 * [baseline_mae()]
    )
    assert steps["mae"][20] < min(mae(0, validation()), 1.1 * baseline_mae())
    assert_best_has_lowest_error(steps, "mae")


def test_boosting_error_curve(result):
    curve = result(forecasts.boosting_error_curve)
    assert list(curve.index) == list(range(1, 501))
    assert set(zip(curve["n_train"], curve["n_rows"])) == {
        (len(grid()), len(validation()))
    }
    assert curve["train_mae"][500] < min(curve["train_mae"][1], mae(0, grid()))
    assert curve["validation_mae"][500] < mae(0, validation())
    assert_best_has_lowest_error(curve, "validation_mae")


def test_cold_start_forecast(result):
    predictions = result(forecasts.cold_start_forecast)
    assert (
        predictions["is_new_station"].to_dict()
        == (validation()["baseline_level"] > 3).to_dict()
    )
    assert mae(predictions["prediction"], validation()) < mae(
        grid()["demand"].mean(), validation()
    )


def test_per_city_forecasters(result):
    predictions = result(forecasts.per_city_forecasters)
    city_counts = grid().groupby("city_key").size()
    has_model = validation()["city_key"].isin(city_counts.index[city_counts >= 1000])
    assert (predictions["served_by"] == "city_model").to_dict() == has_model.to_dict()
    np.testing.assert_allclose(
        predictions["prediction"][~has_model],
        validation()["stat_baseline_pred"][~has_model],
    )
    assert mae(predictions["prediction"], validation()) <= 1.1 * baseline_mae()


def test_training_sample_comparison(result):
    metrics = result(forecasts.training_sample_comparison)
    overall = metrics.xs("OVERALL", level="city_key")
    n_minority = (grid()["demand"] > 0).value_counts().min()
    expected_sizes = dict.fromkeys(
        ["all", "latest_300k", "latest_900k"], len(grid())
    ) | {"balanced_100k": 2 * n_minority}
    assert overall["n_train"].to_dict() == expected_sizes and overall["mae"][
        "all"
    ] < mae(0, validation())
    assert_overall_aggregates_cities(metrics)


def test_feature_set_comparison(result):
    metrics = result(forecasts.feature_set_comparison)
    overall = metrics.xs("OVERALL", level="city_key")
    assert overall["n_features"].to_dict() == {
        "standard": 29,
        "no_baseline": 28,
        "plus_month": 30,
        "plus_trend": 30,
    }
    assert (
        overall["mae"]["standard"]
        < overall["zero_mae"]["standard"]
        == pytest.approx(mae(0, validation()))
    )
    assert_overall_aggregates_cities(metrics)


def test_tree_parameter_search(result):
    runs = result(forecasts.tree_parameter_search)
    assert list(runs.index) == [
        (4, "light"),
        (4, "strong"),
        (6, "light"),
        (6, "strong"),
    ]
    assert runs["train_mae"].max() < mae(0, grid()) and runs[
        "validation_mae"
    ].min() < mae(0, validation())
    assert_best_has_lowest_error(runs, "validation_mae")


def test_feature_importance(result):
    ranking = result(forecasts.feature_importance).sort_values("importance_rank")
    assert set(ranking.index) == set(FEATURES) and ranking[
        "importance_rank"
    ].tolist() == list(range(1, 30))
    assert (
        ranking["mae_increase"].is_monotonic_decreasing
        and ranking["base_mae"].nunique() == 1
    )
    assert ranking.head(3).loc["stat_baseline_pred", "mae_increase"] > 0


def test_retrain_and_promote(result):
    models = result(forecasts.retrain_and_promote)
    expected = [grid()["demand"].sum(), len(grid()), len(validation()), baseline_mae()]
    assert models.loc["current"].tolist()[:4] == pytest.approx(expected)
    assert list(models.index[models["is_live"]]) == [models["mae"].idxmin()]
    assert models["mae"].min() < mae(0, validation())


def test_shuffle_targets(result):
    positions = result(datasets.shuffle_targets)["row_no"]
    n = len(validation())
    assert list(positions.index) == list(validation().index) and sorted(
        positions
    ) == list(range(n))
    assert (
        abs(np.corrcoef(range(n), positions)[0, 1]) < 4 / n**0.5
        and (positions.diff() == 1).sum() < 5 + 0.05 * n
    )


def test_balanced_zero_sample(result):
    sample = result(features.balanced_zero_sample)
    n = (grid()["demand"] > 0).value_counts().min()
    assert_columns_close(sample, grid().loc[sample.index], "demand")
    for is_zero in (True, False):
        sample_counts, grid_counts = (
            df[(df["demand"] == 0) == is_zero].groupby("city_key").size()
            for df in (sample, grid())
        )
        assert (
            sample_counts.sum() == n
            and (sample_counts / n)
            .sub(grid_counts / grid_counts.sum(), fill_value=0)
            .abs()
            .max()
            <= 3 / n**0.5
        )


def test_multiplicative_demand_model(result):
    weather_sql = f"SELECT city_key, {HOUR_START_COLUMN}, {sql.first_non_null(['precipitation'])} FROM trained GROUP BY ALL"
    statement = f"SELECT *, coalesce(precipitation > 0, false) AS is_wet FROM grid NATURAL JOIN ({weather_sql})"
    expected = exact(statement, *STATION_HOUR_KEYS)
    fitted = result(baselines.multiplicative_demand_model)
    assert_columns_close(fitted, expected, "is_wet", "demand")
    for group_keys in (
        STATION_KEYS,
        ["city_key", expected["weekday"], expected["hour"]],
        ["city_key", "is_wet"],
    ):
        totals = fitted.groupby(group_keys).sum()
        np.testing.assert_allclose(totals["fitted_demand"], totals["demand"], rtol=1e-4)


def test_approx_error_quantiles(result):
    quantiles = result(evaluation.approx_error_quantiles)
    groups = scored().groupby(["model", "city_key"])
    assert len(quantiles) == len(groups)
    for key, group in groups:
        errors = np.sort(group["abs_error"])
        actual = quantiles.loc[key]
        assert (actual["n_rows"], actual["max_error"]) == (len(errors), errors[-1])
        for percentile in (50, 90, 99):
            assert_approx_quantile(errors, actual[f"p{percentile}"], percentile / 100)


def test_bootstrap_mae_intervals(result):
    intervals = result(evaluation.bootstrap_mae_intervals)
    assert set(intervals.index) == set(scored()["model"])
    for model, group in scored().query("city_key != 'OVERALL'").groupby("model"):
        blocks = group.groupby(["city_key", HOUR_START_COLUMN])["abs_error"]
        actual = intervals.loc[model]
        mean = group["abs_error"].mean()
        std_error = np.linalg.norm(blocks.sum() - mean * blocks.size()) / len(group)
        assert (actual["n_blocks"], actual["mae"]) == pytest.approx(
            (blocks.ngroups, mean)
        )
        assert actual["std_error"] == pytest.approx(std_error, rel=0.2)
        assert (mean - actual["mae_low"], actual["mae_high"] - mean) == pytest.approx(
            2 * (1.96 * std_error,), abs=std_error
        )


def test_approx_ride_profile(result):
    profile = result(profiles.approx_ride_profile)
    rides = exact(f"FROM {sql.with_keys('rides')}")
    assert len(profile) == rides["city_key"].nunique() * len(MEASURED_COLUMNS)
    for (city, column_name), actual in profile.iterrows():
        column = rides.loc[rides["city_key"] == city, column_name].to_numpy(
            float, na_value=np.nan
        )
        values = np.sort(column[np.isfinite(column)])
        assert (actual["n_values"], actual["n_missing"]) == (
            len(values),
            len(column) - len(values),
        )
        for percentile in (25, 50, 75) if len(values) else ():
            assert_approx_quantile(values, actual[f"p{percentile}"], percentile / 100)
            assert (actual["min_value"], actual["max_value"]) == (values[0], values[-1])


def test_approx_station_coverage(result):
    statement = f"""
        SELECT city_key, kind, date_trunc(kind, {HOUR_START_COLUMN})::DATE AS start, count(*) AS n_rides,
            count(DISTINCT station_key) AS n_stations, count(DISTINCT (station_key, {HOUR_START_COLUMN})) AS n_station_hours
        FROM keyed, unnest(['day', 'week', 'month']) AS kinds(kind) GROUP BY ALL"""
    expected = exact(statement, "city_key", "kind", "start")
    estimates = result(profiles.approx_station_coverage)
    assert_columns_close(estimates, expected, "n_rides")
    assert estimates.to_numpy() == pytest.approx(expected.to_numpy(), rel=0.05, abs=2)


def test_approx_busiest_stations(result):
    estimates = result(profiles.approx_busiest_stations)
    counts = exact(f"FROM {sql.with_keys('rides')}").groupby(STATION_KEYS).size()
    error_bound = counts.sum() / 1000
    assert (
        set(counts.index[counts >= 2 * error_bound])
        <= set(estimates.index)
        <= set(counts.index[counts >= error_bound])
    )
    assert (
        estimates["estimated_rides"] - counts[estimates.index]
    ).abs().max() <= error_bound
    assert set(estimates["total_rides"]) == {counts.sum()}
