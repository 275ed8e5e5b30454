"""Batch and streaming readers that load input tables from a data directory by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockcast import schema
from dockcast.sources.tables import read_table
from dockcast.streaming.runner import read_stream

TABLE_SCHEMAS = {
    "rides": schema.RIDES_SCHEMA,
    "new_rides": schema.RIDES_SCHEMA,
    "ride_csv_lines": schema.CSV_LINES_SCHEMA,
    "eval_targets": schema.TARGETS_SCHEMA,
    "eval_labels": schema.LABELS_SCHEMA,
    "submissions": schema.SUBMISSIONS_SCHEMA,
    "predictions": schema.PREDICTIONS_SCHEMA,
    "forecast_requests": schema.REQUESTS_SCHEMA,
    "probe_runs": schema.PROBE_RUNS_SCHEMA,
    "events": StructType(),
}


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [table(spark, data_dir, table_name) for table_name in table_names]


def stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_stream(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )
