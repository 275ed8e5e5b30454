import collections

import pytest

from dockcast.checks.tables import require_eval_tables
from dockcast.errors import DataError
from dockcast.operators.grids import ActiveWindowConfig
from dockcast.operators.keys import ARRIVALS, LogColumns, get_keyed_rides
from dockcast.plans.dataset import (
    UNCAPPED_OPTIONS,
    DatasetOptions,
    build_panel_with_ids,
    read_labels,
    read_targets,
    write_dataset,
)
from dockcast.queries.datasets import build_eval_dataset
from dockcast.queries.inputs import table
from dockcast.schema import CITY_HOUR_KEYS, STATION_HOUR_KEYS, TARGETS_SCHEMA
from dockcast.sources.tables import format_time_columns
from dockcast.sources.versions import VersionedFolder
from tests.support import (
    SAMPLE_RIDES,
    make_timestamp,
    get_data_dir,
    parquet_table_sizes,
    ride,
    ride_log,
    rows,
    stop_at_commit,
)

RIDE_WITHOUT_HOUR = ride("city 1", "101", None, started_at=make_timestamp(3, 8))


def test_writes_targets_labels_and_quarantine(spark, out):
    dataset = write_dataset(ride_log(spark, [*SAMPLE_RIDES, RIDE_WITHOUT_HOUR]), out)
    targets_df = read_targets(spark, dataset)
    labels_df = read_labels(spark, dataset)
    assert rows(labels_df, "id", "demand") == list(
        enumerate([2, 0, 0, 1, 0, 1, 0, 0, 1])
    )
    assert [row[1] for row in rows(targets_df, "id", "temperature_2m")] == [
        15.0,
        16.0,
        None,
        17.0,
    ] * 2 + [10.0]
    assert targets_df.schema == TARGETS_SCHEMA
    require_eval_tables(targets_df, labels_df)
    assert rows(spark.read.parquet(dataset.path("quarantine")), "ride_seq") == [(6,)]


@pytest.mark.parametrize("mode", ["active_window", "full"])
def test_range_based_grid_does_not_materialize_station_hours(spark, out, mode):
    rides_df = ride_log(
        spark,
        [
            ride("a", str(station), make_timestamp(0, hour))
            for station in range(5)
            for hour in range(6, 13)
        ],
    )
    with parquet_table_sizes(spark) as row_counts:
        dataset = write_dataset(
            rides_df, out, DatasetOptions(mode, max_hours_by_city=None)
        )
    assert max(row_counts) == 7
    assert rows(read_labels(spark, dataset), "id", "demand") == [
        (target_id, 1) for target_id in range(35)
    ]


@pytest.mark.parametrize(
    ("mode", "keyless", "spelled"),
    [
        ("active_window", {7: 2, 8: 0, 9: 1}, {8: 1, 9: 0, 10: 2}),
        ("full", {7: 2, 8: 0, 9: 1, 10: 0}, {7: 0, 8: 1, 9: 0, 10: 2}),
        ("observed_only", {7: 2, 9: 1}, {8: 1, 10: 2}),
    ],
)
def test_grid_covers_station_id_variants_duplicate_rides_and_null_keys(
    spark, out, mode, keyless, spelled
):
    rides = [
        *2 * [ride(None, None, make_timestamp(0, 7), ride_seq=0)],
        ride(None, None, make_timestamp(0, 9), ride_seq=None),
        ride(None, "7", make_timestamp(0, 8, 30)),
        ride(None, "7.0", make_timestamp(0, 10)),
        ride(None, " 007", make_timestamp(0, 10, 59)),
        ride(None, "8", None),
    ]
    options = DatasetOptions(mode, ActiveWindowConfig(0, 0, 1), max_hours_by_city=None)
    labels_df = read_labels(spark, write_dataset(ride_log(spark, rides), out, options))
    expected = [
        ("7", make_timestamp(0, hour), demand) for hour, demand in spelled.items()
    ]
    expected += [
        (None, make_timestamp(0, hour), demand) for hour, demand in keyless.items()
    ]
    assert rows(labels_df.drop("city")) == [
        (target_id, *row) for target_id, row in enumerate(expected)
    ]


def test_dataset_is_empty_without_valid_timestamps(spark, out):
    dataset = write_dataset(ride_log(spark, [RIDE_WITHOUT_HOUR]), out, UNCAPPED_OPTIONS)
    assert (
        read_targets(spark, dataset).count() == read_labels(spark, dataset).count() == 0
    )
    assert dataset.details["n_quarantined"] == 1


def test_strict_mode_raises_with_invalid_timestamp_count(spark, out):
    with pytest.raises(DataError, match="valid time: 2"):
        write_dataset(
            ride_log(spark, [*SAMPLE_RIDES, RIDE_WITHOUT_HOUR, RIDE_WITHOUT_HOUR]),
            out,
            strict=True,
        )
    assert VersionedFolder(spark, out).latest() is None


@pytest.mark.parametrize("absent", [["start_station_id"], ["hour_ts", "started_at"]])
def test_requires_station_and_timestamp_columns(spark, out, absent):
    with pytest.raises(DataError, match=absent[0]):
        write_dataset(ride_log(spark, SAMPLE_RIDES).drop(*absent), out)


@pytest.mark.parametrize(
    "options",
    [
        {"grid_mode": "dense"},
        {"keep_hours": [24]},
        {"keep_hours": [-1]},
        {"max_hours_by_city": {"city 1": 0}},
    ],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        DatasetOptions(**options)


def test_rerun_replaces_targets_and_labels_atomically(spark, out):
    def get_row_counts():
        dataset = VersionedFolder(spark, out).current()
        return read_targets(spark, dataset).count(), read_labels(spark, dataset).count()

    rides_df = ride_log(spark, SAMPLE_RIDES).select(
        "city", "start_station_id", "hour_ts"
    )
    write_dataset(rides_df, out, DatasetOptions(" Full ", keep_hours=None))
    with stop_at_commit():
        write_dataset(rides_df, out, DatasetOptions("observed_only"))
    assert get_row_counts() == (10, 10)
    write_dataset(rides_df, out, DatasetOptions(keep_hours=[]))
    assert get_row_counts() == (0, 0)


def test_supports_custom_entity_and_timestamp_columns(spark, out):
    events_df = spark.createDataFrame(
        [(4, "2025-03-08T09:15:00"), (4, "later")], "dock int, seen string"
    )
    dataset = write_dataset(
        events_df, out, columns=LogColumns(station="dock", times=("seen",))
    )
    assert [row.asDict() for row in read_targets(spark, dataset).collect()] == [
        {
            "id": 0,
            "target_hour_start": make_timestamp(5, 9),
            "start_station_id": "4",
            "date": make_timestamp(5, 9).date(),
            "weekday": 5,
            "weekend": 1,
            "hour_ts": make_timestamp(5, 9),
            "hour": 9,
        }
    ]
    assert read_labels(spark, dataset).columns == [
        "id",
        "start_station_id",
        "target_hour_start",
        "demand",
    ]
    assert rows(spark.read.parquet(dataset.path("quarantine"))) == [(4, "later")]


def test_arrival_targets_exclude_departure_features(spark, out):
    trip = ride(
        "a",
        "1",
        make_timestamp(0, 8, 50),
        end_station_id="2",
        ended_at=make_timestamp(0, 9, 10),
        start_lat=1.0,
        rain=2.0,
    )
    targets_df = read_targets(
        spark, write_dataset(ride_log(spark, [trip]), out, columns=ARRIVALS)
    )
    assert rows(targets_df, "start_station_id", "hour") == [("2", 9)]
    assert not {"start_lat", "rain"} & set(targets_df.columns)


def test_city_caps_sample_hours_deterministically_and_keep_all_stations(spark):
    keyed_df = get_keyed_rides(table(spark, get_data_dir("sf0.001"), "rides"))
    candidates = rows(
        format_time_columns(build_panel_with_ids(keyed_df, UNCAPPED_OPTIONS)),
        *STATION_HOUR_KEYS,
        "demand"
    )
    labels = rows(
        build_eval_dataset(spark, get_data_dir("sf0.001")),
        *STATION_HOUR_KEYS,
        "demand",
        "id"
    )
    sampled_city_hours = {(city, hour) for city, _, hour, *_ in labels}

    assert [row[:4] for row in labels] == [
        row for row in candidates if (row[0], row[2]) in sampled_city_hours
    ]
    assert [row[4] for row in labels] == list(range(len(labels)))
    uncapped_hour_counts = collections.Counter(
        city for city, _ in {(row[0], row[2]) for row in candidates}
    )
    caps = {"city 1": 300, "city 2": 300, "city 3": 200}
    assert (
        dict(collections.Counter(city for city, _ in sampled_city_hours))
        == dict(uncapped_hour_counts) | caps
    )

    def sample_city_hours(seed):
        panel_df = build_panel_with_ids(
            keyed_df.repartition(3), DatasetOptions(seed=seed)
        )
        return set(rows(format_time_columns(panel_df), *CITY_HOUR_KEYS))

    assert sample_city_hours(42) == sampled_city_hours != sample_city_hours(43)
