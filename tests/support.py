"""Test helpers for building small inputs and comparing results."""

import csv
import datetime
import io
import itertools
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from dockcast.frames import create_small_df
from dockcast.queries.inputs import TABLE_SCHEMAS
from dockcast.schema import RIDES_SCHEMA
from dockcast.sources import files
from dockcast.sources.versions import VersionedFolder

# A Monday at midnight.
START_TIME = datetime.datetime(2025, 3, 3)


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_timestamp(day: int, hour: int, minute: int = 0) -> datetime.datetime:
    """Return a timestamp offset from START_TIME, where day 0 is a Monday."""
    return START_TIME + datetime.timedelta(days=day, hours=hour, minutes=minute)


def create_df(
    spark: SparkSession, schema: StructType, records: list[dict]
) -> DataFrame:
    """Create a DataFrame with the given schema, filling missing fields with null."""
    return create_small_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema.toDDL(),
    )


def ride(
    city: str | None, station: str | None, time: datetime.datetime | None, **values
) -> dict:
    return {
        "city": city,
        "start_station_id": station,
        "started_at": time,
        "hour_ts": time,
        **values,
    }


SAMPLE_RIDES = [
    ride("city 1", "101", make_timestamp(3, 8, 5)),
    ride(
        "city 1",
        "101.0",
        make_timestamp(3, 8, 40),
        temperature_2m=15.0,
        start_lat=32.08,
    ),
    ride(
        "city 1",
        " 101 ",
        make_timestamp(3, 11, 10),
        temperature_2m=17.0,
        start_lat=32.09,
    ),
    ride(
        "city 1",
        "station_303",
        make_timestamp(3, 9, 30),
        temperature_2m=16.0,
        start_lat=32.79,
    ),
    ride(
        "city 2", "202", make_timestamp(5, 22, 15), temperature_2m=10.0, start_lat=31.78
    ),
    ride(
        "city 2", "202", make_timestamp(5, 23, 45), temperature_2m=9.0, start_lat=31.78
    ),
]


def ride_log(spark: SparkSession, rides: list[dict]) -> DataFrame:
    """Create a rides DataFrame, defaulting ride_seq to each record's index in the list."""
    return create_df(
        spark,
        RIDES_SCHEMA,
        [{"ride_seq": index, **values} for index, values in enumerate(rides)],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    tuples = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect the rows into a dict by key, asserting that the key is unique."""
    collected = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in collected
    }
    assert len(rows_by_key) == len(collected)
    return rows_by_key


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def deduplicated_tables(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture each DataFrame that dropDuplicates is called on within the context."""
    df_class, captured_dfs = type(spark.range(0)), []
    original_drop_duplicates = df_class.dropDuplicates

    def spy_drop_duplicates(df, *args):
        captured_dfs.append(df)
        return original_drop_duplicates(df, *args)

    with mock.patch.object(df_class, "dropDuplicates", spy_drop_duplicates):
        yield captured_dfs


@contextmanager
def parquet_table_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the row count of each Parquet table written within the context."""
    original_parquet = DataFrameWriter.parquet
    row_counts = []

    def spy_parquet(writer, path, **options):
        original_parquet(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    with mock.patch.object(DataFrameWriter, "parquet", spy_parquet):
        yield row_counts


@contextmanager
def stop_at_commit(number: int = 1, after_committing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the nth commit and assert that the block raises it."""
    original_write_bytes = files.write_bytes
    commit_counter = itertools.count(1)

    def commit_or_fail(*args):
        should_fail = next(commit_counter) == number
        if after_committing or not should_fail:
            original_write_bytes(*args)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(files, "write_bytes", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def read_published_csv(
    spark: SparkSession, output_dir: str | Path, name: str
) -> list[dict]:
    """Read a CSV table from a job's current output version, bypassing Spark's CSV reader."""
    part_files = Path(
        VersionedFolder(spark, str(output_dir)).current().path(name)
    ).glob("*.csv")
    return [
        record
        for part_file in part_files
        for record in csv.DictReader(io.StringIO(part_file.read_bytes().decode(), ""))
    ]


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that the tables are equal, ignoring row order and comparing floats within the tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if name in float_columns:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def assert_approx_quantile(
    values: np.ndarray, estimate: float, quantile: float
) -> None:
    """Assert that the estimate is one of the sorted values and its rank error is at most 0.001 * n + 1."""
    min_rank = np.searchsorted(values, estimate, "left") + 1
    max_rank = np.searchsorted(values, estimate, "right")
    rank_tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )
