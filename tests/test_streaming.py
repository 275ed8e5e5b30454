"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest

from dockcast.errors import ModelError
from dockcast.models.baseline import BaselineModel
from dockcast.queries import streams_sql
from dockcast.queries.inputs import TABLE_SCHEMAS, table
from dockcast.sources import files, scratch
from dockcast.streaming.forecasts import start_forecast_monitor, start_request_forecasts
from dockcast.streaming.rides import (
    start_demand_counts,
    start_station_registry,
    start_zero_filled_panel,
)
from dockcast.streaming.runner import StreamOptions, read_stream
from dockcast.streaming.scores import start_model_scores
from tests.support import (
    SAMPLE_RIDES,
    assert_tables_equal,
    make_timestamp,
    open_duckdb,
    ride,
    ride_log,
    rows,
    session_settings,
    stop_at_commit,
    create_df,
)


@pytest.fixture(scope="module")
def baseline(spark, odd_dir, tmp_path_factory):
    artifact_path = str(tmp_path_factory.mktemp("baseline"))
    BaselineModel.fit(table(spark, odd_dir, "rides")).save(spark, artifact_path)
    return artifact_path


@pytest.fixture
def check_stream(spark, odd_dir, tmp_path, out):
    """Check a stream against reference SQL over three batches, interrupting once before a commit and once after."""

    def write_input_batch(input_names, batch_id):
        for name in input_names:
            full_table = pq.read_table(f"{odd_dir}/{name}.parquet")
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                full_table.take(list(range(batch_id, full_table.num_rows, 3))),
                tmp_path / name / f"{batch_id}.parquet",
            )

    def run_and_verify(start_job, input_names, output_name, expected_sql):
        def process_available_input():
            streams = [
                read_stream(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
                for name in input_names
            ]
            return start_job(*streams, output=out).wait()

        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            for batch_id in (0, 1):
                write_input_batch(input_names, batch_id)
                with stop_at_commit(batch_id + 1, after_committing=batch_id == 1):
                    process_available_input()
            write_input_batch(input_names, 2)
            store = process_available_input()
        expected = open_duckdb(odd_dir).sql(expected_sql).to_arrow_table()
        assert_tables_equal(
            store.read(output_name).select(expected.column_names).toArrow(), expected
        )
        assert [version.details["batch"] for version in store.folder.history()] == [
            "2",
            "1",
            "0",
        ]
        return store

    return run_and_verify


def test_demand_counts(spark, check_stream, odd_dir, out):
    check_stream(
        start_demand_counts,
        ["new_rides"],
        "demand",
        streams_sql.STREAM_STATION_HOUR_DEMAND,
    )
    n_null_timestamps = (
        table(spark, odd_dir, "new_rides").filter("hour_ts IS NULL").count()
    )
    assert spark.read.parquet(f"{out}/quarantine").count() == n_null_timestamps > 0


def test_station_registry(check_stream):
    check_stream(
        start_station_registry,
        ["rides"],
        "stations",
        streams_sql.STREAM_STATION_REGISTRY,
    )


def test_zero_filled_panel(check_stream):
    check_stream(
        start_zero_filled_panel,
        ["rides"],
        "panel",
        streams_sql.STREAM_ZERO_FILLED_PANEL,
    )


@pytest.fixture
def extend_panel(spark, tmp_path, out):
    """Run the panel stream on the given rides as one micro-batch and return the completed job."""

    def run_batch(rides):
        ride_log(spark, rides).coalesce(1).write.parquet(
            str(tmp_path / "rides"), "append"
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            job = start_zero_filled_panel(
                read_stream(spark, str(tmp_path / "rides"), TABLE_SCHEMAS["rides"]), out
            )
            job.wait()
        return job

    return run_batch


def test_panel_batch_updates_each_state_row_once(extend_panel):
    for _ in range(2):
        [query] = extend_panel(SAMPLE_RIDES).queries
        assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 5


def test_panel_batch_cleans_up_scratch_tables(spark, extend_panel):
    with mock.patch.object(
        scratch, "_write_and_read", wraps=scratch._write_and_read
    ) as write_spy:
        extend_panel(SAMPLE_RIDES)
    assert not any(
        files.exists(spark, call.args[1]) for call in write_spy.call_args_list
    )


def test_panel_includes_late_duplicate_and_null_key_rides(extend_panel):
    assert rows(extend_panel([ride("a", "7", None)]).tables.read("panel")) == []
    null_key_ride = ride(None, None, make_timestamp(0, 5))
    extend_panel(
        [
            ride("a", "7", make_timestamp(1, 0)),
            ride("a", "7", make_timestamp(1, 22)),
            null_key_ride,
        ]
    )
    next_rides = [
        ride("a", "7.0", ts)
        for ts in (
            make_timestamp(0, 22),
            make_timestamp(1, 21),
            make_timestamp(1, 22, 30),
            make_timestamp(2, 1),
            make_timestamp(2, 1),
        )
    ]
    panel_df = extend_panel(
        [*next_rides, null_key_ride, ride("a", "8", make_timestamp(3, 0))]
    ).tables.read("panel")
    expected_counts = {
        make_timestamp(0, 22): 1,
        make_timestamp(1, 0): 1,
        make_timestamp(1, 21): 1,
        make_timestamp(1, 22): 2,
        make_timestamp(2, 1): 2,
    }
    assert rows(panel_df) == [
        ("__missing_city__", "__missing_station__", make_timestamp(0, 5), 2),
        *(
            (
                "a",
                "7",
                make_timestamp(0, hour),
                expected_counts.get(make_timestamp(0, hour), 0),
            )
            for hour in range(22, 50)
        ),
        ("a", "8", make_timestamp(3, 0), 1),
    ]


def test_model_scores(check_stream):
    check_stream(
        start_model_scores,
        ["predictions", "eval_labels"],
        "scores",
        streams_sql.STREAM_MODEL_SCORES,
    )


def test_matched_early_predictions_and_superseded_versions_are_dropped(
    spark, tmp_path, out
):
    def append_record(name, record):
        create_df(spark, TABLE_SCHEMAS[name], [record]).coalesce(1).write.parquet(
            str(tmp_path / name), "append"
        )

    for prediction_id, label_id in zip([3, 2, 99, 0], range(4), strict=True):
        append_record(
            "predictions", {"id": prediction_id, "model": "a", "prediction": 1.0}
        )
        append_record("eval_labels", {"id": label_id, "city": "Vorn", "demand": 3})
    input_names = ["predictions", "eval_labels"]
    streams = [
        read_stream(spark, str(tmp_path / name), TABLE_SCHEMAS[name], files_per_batch=1)
        for name in input_names
    ]
    store = start_model_scores(
        *streams, out, StreamOptions(updates_per_snapshot=2, keep_snapshots=1)
    ).wait()
    assert rows(store.read("early_predictions"), "id") == [(99,)]
    assert rows(store.read("scores"), "n_rows", "mae") == [(3, 2.0), (3, 2.0)]
    assert len(list(store.folder.history())) == 2


def test_forecast_monitor(check_stream, baseline):
    start_job = partial(start_forecast_monitor, artifact=baseline)
    check_stream(
        start_job, ["new_rides"], "alerts", streams_sql.STREAM_FORECAST_MONITOR
    )


def test_every_request_is_answered_or_quarantined(
    spark, check_stream, baseline, odd_dir
):
    start_job = partial(start_request_forecasts, artifact=baseline)
    store = check_stream(
        start_job,
        ["forecast_requests"],
        "answers",
        streams_sql.STREAM_REQUEST_FORECASTS,
    )
    n_requests = (
        table(spark, odd_dir, "forecast_requests").select("id").distinct().count()
    )
    assert (
        store.read("answers").count() + store.read("quarantine").count() == n_requests
    )


def test_stream_does_not_start_when_model_is_missing(spark, tmp_path, out):
    requests_df = read_stream(spark, str(tmp_path), TABLE_SCHEMAS["forecast_requests"])
    with pytest.raises(ModelError):
        start_request_forecasts(requests_df, str(tmp_path / "absent"), out)
    assert not spark.streams.active
