import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from dockcast.frames import create_small_df
from dockcast.models.baseline import BaselineModel
from dockcast.operators import grids
from dockcast.operators.attributes import station_metadata, training_station_table
from dockcast.operators.demand import build_demand_table
from dockcast.operators.features import get_training_conditions
from dockcast.operators.history import with_leave_one_out_baseline, with_recent_mean
from dockcast.operators.keys import get_keyed_rides
from dockcast.operators.levels import GridTotals
from dockcast.schema import CITY_HOUR_KEYS, HOUR_START_COLUMN
from tests.support import (
    SAMPLE_RIDES,
    make_timestamp,
    collect_by_key,
    ride,
    ride_log,
    rows,
)


@pytest.fixture(scope="module")
def rides(spark):
    return ride_log(spark, SAMPLE_RIDES)


@pytest.fixture(scope="module")
def demand(rides):
    return build_demand_table(rides)


def get_row_count_and_total_demand(grid, demand):
    return tuple(
        grids.build_zero_filled_panel(grid, demand)
        .agg(count("*"), F.sum("demand"))
        .first()
    )


@pytest.mark.parametrize(
    ("make_grid", "n_rows"),
    [(grids.observed_grid, 5), (grids.training_grid, 8), (grids.full_grid, 10)],
)
def test_every_grid_preserves_total_demand(demand, make_grid, n_rows):
    assert get_row_count_and_total_demand(make_grid(demand), demand) == (n_rows, 6)


@pytest.mark.parametrize(("min_hours", "n_rows"), [(1, 7), (2, 8), (4, 10), (72, 10)])
def test_windows_are_padded_to_min_hours_within_city_time_range(
    demand, min_hours, n_rows
):
    grid = grids.build_active_window_grid(
        demand, grids.ActiveWindowConfig(0, 0, min_hours)
    )
    assert get_row_count_and_total_demand(grid, demand) == (n_rows, 6)


def test_odd_padding_adds_extra_hour_at_window_end(demand):
    window = collect_by_key(
        grids.compute_active_windows(demand, grids.ActiveWindowConfig(0, 0, 2)),
        "station_key",
    )["station_303"]
    assert (window["window_start"], window["window_end"]) == (
        make_timestamp(3, 9),
        make_timestamp(3, 10),
    )


def test_station_table_filters_grid_but_preserves_city_time_range(spark, demand):
    stations = create_small_df(
        spark, [("city 1", "station_303")] * 2, "city_key string, station_key string"
    )
    assert get_row_count_and_total_demand(
        grids.build_active_window_grid(demand, stations=stations), demand
    ) == (4, 1)


@pytest.mark.parametrize("arguments", [(-1, 0, 1), (0, -1, 1), (0, 0, 0)])
def test_rejects_invalid_window_config(arguments):
    with pytest.raises(ValueError):
        grids.ActiveWindowConfig(*arguments)


@pytest.mark.parametrize(
    ("hours", "expected"), [(None, (10, 6)), ([], (0, None)), ([8, 8, 23], (3, 3))]
)
def test_filters_grid_by_hour_list(demand, hours, expected):
    assert (
        get_row_count_and_total_demand(
            grids.keep_hours(grids.full_grid(demand), hours), demand
        )
        == expected
    )


def test_per_station_windows_do_not_reshuffle_panel(demand, capsys):
    panel = grids.build_training_panel(demand)
    n_shuffles = []
    for df in (panel, with_recent_mean(panel)):
        df.explain()
        n_shuffles.append(capsys.readouterr().out.count("Exchange hashpartitioning"))
    assert n_shuffles[0] == n_shuffles[1]


def test_station_metadata_skips_nulls_but_training_table_keeps_them(rides):
    keyed_rides = get_keyed_rides(rides.orderBy(desc("ride_seq")))
    metadata = collect_by_key(station_metadata(keyed_rides), "station_key")["101"]
    assert (metadata["start_station_id"], metadata["start_lat"]) == ("101", 32.08)
    assert (
        collect_by_key(training_station_table(keyed_rides), "station_key")["101"][
            "start_lat"
        ]
        is None
    )


def test_station_metadata_is_deterministic_without_order_column(rides):
    unordered = rides.drop("ride_seq")
    reordered = unordered.orderBy(desc("started_at")).repartition(3)
    assert rows(station_metadata(get_keyed_rides(unordered))) == rows(
        station_metadata(get_keyed_rides(reordered))
    )


def test_calendar_flags_are_shared_between_cities_unless_keyed_by_city(spark):
    keyed_rides = get_keyed_rides(
        ride_log(
            spark,
            [
                ride("a", "1", make_timestamp(0, 8), holiday=1),
                ride("b", "1", make_timestamp(0, 8), holiday=0),
            ],
        )
    )
    assert rows(get_training_conditions(keyed_rides), "city_key", "holiday") == [
        ("a", 1),
        ("b", 1),
    ]
    assert rows(
        get_training_conditions(keyed_rides, CITY_HOUR_KEYS), "city_key", "holiday"
    ) == [("a", 1), ("b", 0)]


def test_baseline_falls_back_to_coarser_levels(spark, rides):
    cases = [
        ("city 1", "101.0", 8, 3, 1, 2.0),
        ("city 1", "101", 9, 3, 1, 0.0),
        ("city 1", "101", 8, 4, 2, 2.0),
        ("city 1", "101", 8, 7, 2, 2.0),
        ("city 1", "station_303", 10, 3, 3, 1 / 3),
        ("city 1", "station_303", None, None, 3, 1 / 3),
        ("city 1", "999", 8, 3, 4, 1.0),
        ("city 1", "999", 9, 4, 5, 0.5),
        ("city 4", "999", 11, 3, 6, 0.5),
        (None, None, 3, 0, 7, 0.75),
    ]
    schema = "city string, start_station_id string, hour int, weekday int, level int, mean double"
    for row in (
        BaselineModel.fit(rides)
        .transform(create_small_df(spark, cases, schema))
        .collect()
    ):
        assert (row["baseline_level"], row["prediction"]) == (row["level"], row["mean"])


def test_baseline_without_history_predicts_null(spark):
    baseline = BaselineModel.fit(
        ride_log(spark, [ride(None, "1", make_timestamp(0, 8)), ride("a", "1", None)])
    )
    targets = create_small_df(
        spark,
        [("1", make_timestamp(0, 8))],
        f"station_id string, {HOUR_START_COLUMN} timestamp_ntz",
    )
    assert baseline.levels.isEmpty()
    assert rows(baseline.transform(targets), "baseline_level", "prediction") == [
        (None, None)
    ]


def test_leave_one_out_baseline_is_null_for_single_row_grid(spark):
    demand = build_demand_table(ride_log(spark, [ride("a", "1", make_timestamp(0, 8))]))
    result = with_leave_one_out_baseline(
        grids.build_training_panel(demand), GridTotals.from_demand(demand)
    )
    assert rows(result, "baseline_level", "baseline_without_row") == [(None, None)]
