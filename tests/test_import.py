"""Tests that an import writes valid rides once and preserves irregular records. All exports are synthetic."""

import os

import pytest

from dockcast.errors import DataError
from dockcast.plans.ingest import import_ride_export
from dockcast.sources.versions import VersionedFolder
from tests.support import (
    make_timestamp,
    parquet_table_sizes,
    rows,
    session_settings,
    stop_at_commit,
)

TIMED = "1,7,2025-03-03T08:00:00+01:00,a"
UNTIMED = "2,8,never,b"


@pytest.fixture
def import_lines(spark, tmp_path, out):
    def run_import(lines, **options):
        export_path = tmp_path / "export.csv"
        export_path.write_text(
            "\n".join(["ride_seq,start_station_id,hour_ts,note", *lines])
        )
        return import_ride_export(spark, str(export_path), out, **options)

    return run_import


def test_valid_rides_are_written_once(spark, import_lines, out):
    with parquet_table_sizes(spark) as row_counts:
        version = import_lines([*50 * [TIMED], UNTIMED])
    assert row_counts == [51, 1]
    assert spark.read.parquet(version.path("rides")).count() == 50
    assert os.listdir(out) == ["version-000001"]


def test_preserves_duplicates_and_nulls_in_rides_and_quarantine(spark, import_lines):
    version = import_lines(
        [TIMED, UNTIMED, TIMED, UNTIMED, ",,2025-03-03 09:00,", ",,,"]
    )
    rides_df, quarantine_df = (
        spark.read.parquet(version.path(name)) for name in ("rides", "quarantine")
    )
    assert rides_df.columns == [
        "ride_seq",
        "start_station_id",
        "hour_ts",
        "note",
        "utc_offset_minutes",
    ]
    assert quarantine_df.schema == rides_df.schema
    assert rows(rides_df) == [
        (None, None, make_timestamp(0, 9), None, None),
        *2 * [(1, "7", make_timestamp(0, 8), "a", 60)],
    ]
    assert rows(quarantine_df) == [5 * (None,), *2 * [(2, "8", None, "b", None)]]
    assert version.details["n_quarantined"] == 3


def test_valid_export_has_empty_quarantine_and_preserves_session_config(
    spark, import_lines
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with session_settings(spark, {config_key: "1"}):
        version = import_lines([TIMED], strict=True)
        assert spark.conf.get(config_key) == "1"
    assert (
        spark.read.parquet(version.path("quarantine")).count()
        == version.details["n_quarantined"]
        == 0
    )


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        ([], "without one: 0"),
        (2 * [UNTIMED], "without one: 2"),
        ([TIMED, UNTIMED], "time: 1"),
    ],
)
def test_rejected_export_leaves_no_files(import_lines, tmp_path, lines, reason):
    with pytest.raises(DataError, match=reason):
        import_lines(lines, strict=True)
    assert not list(tmp_path.glob("out/*"))


def test_interrupted_import_keeps_previous_version(spark, import_lines, out):
    import_lines([TIMED])
    with stop_at_commit():
        import_lines(2 * [TIMED])
    assert (
        spark.read.parquet(VersionedFolder(spark, out).current().path("rides")).count()
        == 1
    )
