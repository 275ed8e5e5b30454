import gzip

import pytest

from dockcast.checks.ride_files import publish_file_report
from dockcast.errors import DataError
from dockcast.operators.attributes import station_metadata
from dockcast.operators.keys import get_keyed_rides
from dockcast.plans.dataset import (
    UNCAPPED_OPTIONS,
    read_labels,
    read_targets,
    write_dataset_from_csv,
)
from dockcast.plans.ingest import (
    import_ride_export,
    ingest_folder,
    ingest_ride_files,
    read_ingested_log,
)
from dockcast.sources import ride_csv
from dockcast.sources.ride_csv import build_ride_log, parse_ride_files, read_lines
from tests.support import (
    make_timestamp,
    read_published_csv,
    rows,
    session_settings,
    stop_at_commit,
)

# Synthetic test files, including deliberately malformed lines.
CSV_FILES = {
    "full.csv": (
        "\ufeffcity,start_station_id,hour_ts,started_at,holiday\r\n"
        '"Vorn, East",7.0,2025-03-03 08:00:00,,1.0\r\n'
        "\r\n"
        "Vorn,7,,2025-03-03 08:10:00\r\n"
        "Vorn,7,2025-03-03 08:00:00,,0,surplus\r\n"
        '"Vorn,7,2025-03-03 08:00:00\r\n'
    ),
    "bare file.csv": "started_at,start_station_id\n2025-03-03T09:30:00.5,8\n",
    "no_station.csv": "city,hour_ts\nVorn,2025-03-03 08:00:00\n",
}


@pytest.fixture
def folder(tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name, text in CSV_FILES.items():
        (input_dir / name).write_bytes(text.encode())
    return input_dir


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    text = "".join(f"{line_no}\n" for line_no in range(1, 3001))
    (tmp_path / "large.csv").write_text(text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = rows(read_lines(spark, str(tmp_path)), "line_no", "line_text")
    assert lines == [
        (line_no, str(line_no)) for line_no in range(1, 3001) for _ in range(2)
    ]


def test_parses_files_by_header_and_reports_errors(spark, folder, out):
    tables = ingest_ride_files(read_lines(spark, str(folder)), out)
    assert rows(tables.read("rides"), "city", "line_no", "hour_ts", "holiday") == [
        (None, 2, None, None),
        ("Vorn", 4, None, None),
        ("Vorn, East", 2, make_timestamp(0, 8), 1),
    ]
    assert rows(tables.read("malformed_lines"), "line_no", "defect") == [
        (5, "surplus fields"),
        (6, "unclosed quote"),
    ]
    [(path, missing_columns)] = rows(
        tables.read("rejected_files"), "file_path", "lacks"
    )
    assert path.endswith("no_station.csv") and missing_columns == "start_station_id"
    assert rows(
        read_ingested_log(spark, out).filter("hour_ts IS NOT NULL"), "city"
    ) == [("Vorn, East",), ("__all_cities__",)]


def test_ingestion_is_idempotent_across_reruns_and_restarts(spark, folder, out):
    def ingest():
        return ingest_folder(spark, str(folder), out)

    ingest()
    (folder / "added.csv").write_text(CSV_FILES["bare file.csv"])
    (folder / "no_station.csv").write_text(CSV_FILES["bare file.csv"])
    with stop_at_commit():
        ingest()
    for rerun in (
        ingest,
        ingest,
        lambda: ingest_ride_files(read_lines(spark, str(folder)), out),
    ):
        tables = rerun()
        assert [
            tables.read(name).count()
            for name in ("rides", "malformed_lines", "rejected_files")
        ] == [5, 2, 0]


def test_skips_already_ingested_files(spark, folder, out):
    gzip_path = folder / "packed.csv.gz"
    gzip_path.write_bytes(gzip.compress(CSV_FILES["bare file.csv"].encode()))
    ingest_folder(spark, str(folder), out)
    gzip_path.write_bytes(b"unreadable as gzip")
    assert ingest_folder(spark, str(folder), out).read("rides").count() == 4


def test_timestamp_and_city_columns_are_resolved_per_file(spark, folder, out):
    dataset = write_dataset_from_csv(
        read_lines(spark, str(folder)), out, UNCAPPED_OPTIONS
    )
    labels = rows(read_labels(spark, dataset), "city", "target_hour_start", "demand")
    assert labels == [
        ("Vorn, East", make_timestamp(0, 8), 1),
        ("__all_cities__", make_timestamp(0, 9), 1),
    ]
    error_tables = ["quarantine", "malformed_lines", "rejected_files"]
    assert [
        spark.read.parquet(dataset.path(name)).count() for name in error_tables
    ] == [1, 2, 1]


def test_strict_validation_reports_errors_for_every_file(spark, folder, out):
    for i in range(300):
        (folder / f"wrong{i:03d}.csv").write_text(CSV_FILES["no_station.csv"])
    with pytest.raises(
        DataError, match="refused: 302.*malformed lines: 2, bad times: 1"
    ):
        write_dataset_from_csv(read_lines(spark, str(folder)), out, strict=True)
    reasons = [
        record["reason"]
        for record in read_published_csv(spark, f"{out}/file_checks", "report.csv")
    ]
    assert reasons == [
        "malformed lines: 2, bad times: 1",
        *301 * ["lacks start_station_id"],
        "",
    ]
    publish_file_report(
        read_lines(spark, str(folder / "bare file.csv")), out, strict=True
    )


def test_omits_columns_missing_from_all_headers_and_derives_weekend_per_file(
    spark, tmp_path, out
):
    (tmp_path / "bare.csv").write_text(
        "started_at,start_station_id\n2025-03-08 09:30:00,8\n"
    )
    (tmp_path / "flagged.csv").write_text(
        "hour_ts,start_station_id,weekend\n2025-03-08 10:00:00,8,0\n"
    )
    for pattern, expected in ("bare.csv", [(9, 1)]), ("*.csv", [(9, 1), (10, 0)]):
        targets_df = read_targets(
            spark,
            write_dataset_from_csv(read_lines(spark, f"{tmp_path}/{pattern}"), out),
        )
        assert (
            len(targets_df.columns) == 8
            and rows(targets_df, "hour", "weekend") == expected
        )


@pytest.mark.parametrize("name", ["one", "two", "three"])
def test_first_value_follows_file_name_order_regardless_of_directory_name(
    spark, tmp_path, name
):
    (tmp_path / name).mkdir()
    for file_no in (3, 1, 2):
        lines = [
            "start_station_id,hour_ts,start_lat",
            *(f"7,2025-03-03 08:00:00,{file_no + offset}" for offset in (0, -9)),
        ]
        (tmp_path / name / f"{file_no}.csv").write_text("\n".join(lines))
    parsed = parse_ride_files(read_lines(spark, str(tmp_path / name)))
    assert rows(
        station_metadata(get_keyed_rides(build_ride_log(parsed.rides, parsed.headers))),
        "start_lat",
    ) == [(1.0,)]


def test_ingests_new_files_in_bounded_batches(spark, folder, out, monkeypatch):
    ingest_folder(spark, str(folder), out)
    for i in range(4):
        (folder / f"added{i}.csv").write_text(CSV_FILES["bare file.csv"])
    monkeypatch.setattr(ride_csv, "FILES_PER_BATCH", 3)
    tables = ingest_folder(spark, str(folder), out)
    assert (tables.read("rides").count(), len(list(tables.folder.history()))) == (7, 3)


def test_export_with_utc_offsets_preserves_local_times(spark, tmp_path, out):
    header = "ride_seq,start_station_id,hour_ts\n"
    export_path = tmp_path / "export.csv"
    records = [
        '5,"a\nb",2025-03-03T08:00:00-05:00',
        '6,"",2025-03-03 09:00:00',
        "7,x,2025-03-03T08:00+25",
    ]
    export_path.write_text(header + "\n".join(records))
    version = import_ride_export(spark, str(export_path), out)
    assert rows(spark.read.parquet(version.path("rides"))) == [
        (5, "a\nb", make_timestamp(0, 8), -300),
        (6, None, make_timestamp(0, 9), None),
    ]
    assert version.details["n_quarantined"] == 1
    with pytest.raises(DataError, match="valid time: 1"):
        import_ride_export(spark, str(export_path), out, strict=True)
    export_path.write_text(f"{header}7,x,never\n")
    with pytest.raises(DataError, match="No ride has a valid time"):
        import_ride_export(spark, str(export_path), out)
