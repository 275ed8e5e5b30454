from pathlib import Path

import pytest

from dockcast.cli import main
from dockcast.models.artifacts import load_model
from dockcast.models.constant import ConstantModel
from dockcast.sources.tables import write_csv
from dockcast.sources.versions import VersionedFolder
from tests.support import (
    SAMPLE_RIDES,
    make_timestamp,
    read_published_csv,
    ride_log,
    rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Write the sample rides and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    rides_df = ride_log(spark, SAMPLE_RIDES).coalesce(1)
    rides_df.write.parquet(str(tmp_path / "rides"))
    write_csv(rides_df.drop("ride_seq"), str(tmp_path / "csv"))
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_end_to_end_from_raw_csv_to_leaderboard(spark, run, tmp_path):
    assert run("check-files --csv @csv --output @checks --strict") == 0
    assert run("ingest --csv @csv --output @ingested") == 0
    assert (
        run(
            "build-dataset --ingested @ingested --output @dataset --grid-mode FULL --all-hours --caps"
        )
        == 0
    )
    assert (
        run(
            "train --csv @csv --artifact @models/trees --trees 2 --depth 1 --leaf-penalty 1"
        )
        == 0
    )
    assert run("train --rides @rides --artifact @models/constant --kind constant") == 0
    assert (
        run(
            "predict --artifact @models/constant --targets @dataset --output @predictions"
        )
        == 0
    )
    assert (
        run(
            "evaluate --models-dir @models --targets @dataset --labels @dataset --output @scores"
        )
        == 0
    )
    scores = VersionedFolder(spark, str(tmp_path / "scores")).current()
    [leaderboard] = Path(scores.path("leaderboard.csv")).glob("*.csv")
    assert leaderboard.read_text().splitlines()[1].startswith("1,trees,OVERALL,10,")


# Synthetic rides. The first row has a later local time than the second, and their latitudes conflict.
CSV_WITH_TIME_ZONES = """city,start_station_id,hour_ts,end_station_id,ended_at,start_lat
Vorn,7,2025-03-08T10:00:00Z,9,2025-03-08T11:05:00+01:00,1.5
Vorn,7,2025-03-08T09:00:00-0500,9,2025-03-08T11:30:00Z,2.5
"""
CUSTOM_MODEL_SOURCE = """
class Model:
    def load(self, weights):
        self.factor = float(weights.read())

    def predict(self, targets):
        return self.factor * targets["hour"]
"""


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        ("", [("7", "10", "1", "1.5"), ("7", "9", "1", "1.5")]),
        (
            "--station-column end_station_id --time-columns ended_at",
            [("9", "11", "1", None)],
        ),
    ],
)
def test_all_input_options_build_identical_targets(
    spark, run, tmp_path, columns, expected
):
    (tmp_path / "zoned.csv").write_text(CSV_WITH_TIME_ZONES)
    assert run("ingest --csv @zoned.csv --output @ingested") == 0
    results = []
    for source in ("--csv @zoned.csv", "--ingested @ingested", "--rides @zoned.csv"):
        assert run(f"build-dataset {source} --output @dataset {columns}") == 0
        results.append(
            sorted(
                read_published_csv(spark, tmp_path / "dataset", "public_targets.csv"),
                key=str,
            )
        )
    assert results[0] == results[1] == results[2]
    checked_columns = ["start_station_id", "hour", "weekend", "start_lat"]
    assert (
        sorted(tuple(map(record.get, checked_columns)) for record in results[0])
        == expected
    )


def test_build_dataset_publishes_nothing_without_valid_timestamps(
    spark, run, tmp_path, caplog
):
    (tmp_path / "untimed.csv").write_text("start_station_id,hour_ts\n7,soon\n")
    assert run("build-dataset --csv @untimed.csv --output @dataset") == 1
    assert (
        "without one: 1" in caplog.text
        and VersionedFolder(spark, str(tmp_path / "dataset")).latest() is None
    )


def test_train_uses_only_files_that_pass_validation(spark, run, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/bare.csv").write_text(
        "start_station_id,started_at\n8,2025-03-08 09:00:00\n"
    )
    (tmp_path / "raw/broken.csv").write_text(
        CSV_WITH_TIME_ZONES.replace("Vorn", "Hamlet") + '"unclosed\n'
    )
    assert run("train --csv @raw --artifact @baseline --kind baseline") == 1
    (tmp_path / "raw/whole.csv").write_text(CSV_WITH_TIME_ZONES)
    assert run("check-files --csv @raw --output @checks") == 0
    accepted = [
        record["trainer_accepts"]
        for record in read_published_csv(spark, tmp_path / "checks", "report.csv")
    ]
    assert accepted == ["false", "false", "true"]
    assert run("train --csv @raw --artifact @baseline --kind baseline") == 0
    assert set(
        rows(load_model(spark, str(tmp_path / "baseline")).levels, "city_key")
    ) == {(None,), ("Vorn",)}


def test_end_to_end_from_custom_plugin_to_scored_rows(spark, run, tmp_path):
    (tmp_path / "own.py").write_text(CUSTOM_MODEL_SOURCE)
    (tmp_path / "weights").write_text("0.5")
    assert (
        run("add-plugin --code @own.py --weights @weights --artifact @models/own") == 0
    )
    assert run("build-dataset --rides @rides --output @dataset") == 0
    assert (
        run("predict --artifact @models/own --targets @dataset --output @predicted")
        == 0
    )
    dataset_args = "--targets @dataset --labels @dataset"
    assert (
        run(
            f"evaluate --predictions @predicted {dataset_args} --output @out --scored-rows csv"
        )
        == 0
    )
    scored_by_id = {
        record["id"]: record
        for record in read_published_csv(spark, tmp_path / "out", "scored_rows.csv")
    }
    assert len(scored_by_id) == 9
    assert [
        scored_by_id["0"][name] for name in ("model", "prediction", "abs_error")
    ] == ["own", "4.0", "2.0"]


def test_end_to_end_from_csv_import_to_forecast(spark, run, tmp_path):
    (tmp_path / "zoned.csv").write_text(CSV_WITH_TIME_ZONES)
    assert run("import --csv @zoned.csv --output @imported --strict") == 0
    assert run("train --rides @imported --artifact @baseline --kind baseline") == 0
    assert (
        run(
            "forecast --artifact @baseline --rides @imported --hours 3 --output @forecast"
        )
        == 0
    )
    forecast_df = spark.read.parquet(
        VersionedFolder(spark, str(tmp_path / "forecast")).current().path("forecast")
    )
    assert rows(forecast_df) == [
        ("Vorn", "7", make_timestamp(5, hour), 1.0) for hour in (11, 12, 13)
    ]


def test_check_models_exits_nonzero_if_any_model_fails(spark, run, tmp_path):
    ConstantModel(1).save(spark, str(tmp_path / "models/sound"))
    ConstantModel(-1).save(spark, str(tmp_path / "models/negative"))
    assert (
        run(
            "check-models --rides @rides --models sound=@models/sound --probes 3 --output @checks"
        )
        == 0
    )
    assert run("check-models --rides @rides --models-dir @models --output @checks") == 1
    assert [
        record["passed"]
        for record in read_published_csv(spark, tmp_path / "checks", "report.csv")
    ] == ["false", "true"]


def test_live_model_can_be_tuned_then_compared_with_challenger(spark, run, tmp_path):
    validation_args = "--targets @dataset --labels @dataset"
    assert run("build-dataset --csv @csv --output @dataset --strict") == 0
    assert (
        run(
            f"retrain --rides @rides --registry @registry {validation_args} --trees 1 --depth 1"
        )
        == 0
    )
    assert run(f"tune-blend --artifact @registry/live {validation_args}") == 0
    assert (
        run(
            f"retrain --rides @rides --registry @registry {validation_args} --trees 1 --depth 1"
        )
        == 0
    )
    assert load_model(spark, str(tmp_path / "registry/live")).alpha == 0


def test_reports_are_printed(run, odd_dir, capsys):
    dataset_args = f"--targets {odd_dir}/eval_targets.parquet --labels {odd_dir}/eval_labels.parquet"
    assert (
        run(
            f"evaluate --predictions {odd_dir}/predictions.parquet {dataset_args} --output @scores"
        )
        == 0
    )
    assert "not entered" in capsys.readouterr().out
    assert (
        run(
            "validate --rides @rides --output @validation --trees 1 --depth 1 --held-out-hours 1"
        )
        == 0
    )
    assert "forecaster_mae" in capsys.readouterr().out


def test_deliver_backfill_and_stream_write_output_tables(spark, run, tmp_path):
    for _ in range(2):
        assert run("deliver --delivery @rides --store @store") == 0
    assert run("backfill --store @store --output @panel --last-day 2025-03-06") == 0
    assert (
        run("stream alerts --source @rides --artifact @store/baseline --output @alerts")
        == 0
    )
    assert VersionedFolder(spark, str(tmp_path / "alerts")).latest() is not None
    assert [partition.name for partition in tmp_path.glob("panel/*/panel/date=*")] == [
        "date=2025-03-06"
    ]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("build-dataset --rides @rides --output @out --grid-mode dense", "grid mode"),
        ("build-dataset --rides @rides --output @out --hours-before -1", "negative"),
        ("build-dataset --rides @rides --output @out --station-column dock", "dock"),
        ("train --rides @absent --artifact @out --kind constant", "absent"),
        ("stream answers --source @rides --output @out", "--artifact"),
    ],
)
def test_invalid_input_logs_error_and_exits_nonzero(run, caplog, command, message):
    assert run(command) == 1
    assert message in caplog.text
