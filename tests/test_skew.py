"""Skew tests: no single task gets all rows of a hot key, even when the lookup side is too large to broadcast."""

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from dockcast.checks.predictions import audit_predictions, match_predictions
from dockcast.operators import grids
from dockcast.operators.numbering import with_running_offset
from dockcast.plans.city_models import split_by_city
from dockcast.queries.inputs import tables
from dockcast.sources import ride_csv, scratch
from dockcast.sources.scratch import materialize
from dockcast.sources.tables import read_csv
from tests.support import session_settings

N_ROWS = 90_000


@pytest.fixture(autouse=True)
def small_tables_count_as_large(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(ride_csv, "_LINES_PER_BLOCK", 500)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, spark_conf):
        yield


def get_max_partition_size(df, count_col: str) -> int:
    partition_sizes = df.groupBy(spark_partition_id()).agg(count(count_col)).collect()
    assert sum(size for _, size in partition_sizes) == N_ROWS
    return max(size for _, size in partition_sizes)


def test_hot_station_requests_are_spread_across_partitions(spark, forecaster):
    requests_df = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id",
        "'Vorn' AS city",
        "if(id % 3 = 0, 7, id) AS start_station_id",
        "8 AS hour",
        "0 AS weekday",
        "id AS rain",
    )
    assert (
        get_max_partition_size(forecaster.transform(requests_df), "prediction")
        < N_ROWS / 6
    )


def test_lines_of_one_file_are_spread_across_partitions(spark):
    lines_df = spark.range(N_ROWS).selectExpr(
        "id % 3 AS file_id", "id DIV 3 + 2 AS line_no", "'7,' AS line_text"
    )
    headers_df = spark.range(3).selectExpr("id", "1", "'start_station_id,hour_ts'")
    rides_df = ride_csv.parse_ride_files(materialize(lines_df.union(headers_df))).rides
    assert get_max_partition_size(rides_df, "start_station_id") < N_ROWS / 6


def test_unbounded_tables_are_not_broadcast_despite_small_files(spark, odd_dir, capsys):
    predictions_df, labels_df = tables(spark, odd_dir, "predictions", "eval_labels")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        match_predictions(predictions_df, labels_df).explain()
        audit_predictions(predictions_df, labels_df).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_running_offset_spreads_hot_leading_key_across_partitions(spark):
    df = spark.range(N_ROWS).withColumn("city", col("id") % 3)
    assert (
        get_max_partition_size(
            with_running_offset(df, ["city", "id"], "position"), "position"
        )
        < N_ROWS / 6
    )


def test_large_csv_is_read_in_splits_unless_multiline(spark, tmp_path):
    lines = ["id,name", *(f'{row_id},"a, ""b"""' for row_id in range(N_ROWS))]
    (tmp_path / "plain.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "broken.csv").write_text("\n".join([*lines, '-1,"two\nlines"']))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        plain_df, multiline_df = (
            read_csv(spark, str(tmp_path / name))
            for name in ("plain.csv", "broken.csv")
        )
        assert (
            get_max_partition_size(plain_df.filter(col("name") == 'a, "b"'), "id")
            < N_ROWS / 6
        )
        assert dict(multiline_df.groupBy("name").count().collect()) == {
            'a, "b"': N_ROWS,
            "two\nlines": 1,
        }


def test_panel_is_partitioned_by_size_and_sort_merge_joins_large_station_table(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(grids, "PANEL_ROWS_PER_PARTITION", N_ROWS // 60)
    key_exprs = "'Vorn' AS city_key", "string(id) AS station_key"
    stations_df = materialize(spark.range(N_ROWS // 90).selectExpr("id", *key_exprs))
    hour_expr = "TIMESTAMP_NTZ '2025-03-03 00:00:00' + make_dt_interval(0, int(id % 90)) AS target_hour_start"
    demand_df = stations_df.selectExpr(
        "city_key", "station_key", hour_expr, "1 AS demand"
    )
    panel_df = grids.join_station_attributes(
        grids.build_zero_filled_panel(grids.full_grid(demand_df), demand_df),
        stations_df,
    )
    assert get_max_partition_size(panel_df, "id") < N_ROWS / 25
    panel_df.explain()
    assert "HashJoin" not in capsys.readouterr().out


def test_each_city_reads_only_its_own_files(spark):
    df = spark.range(N_ROWS).selectExpr(
        "id", "array('a', 'A', 'a ')[id % 3] AS city_key"
    )
    city_dfs = split_by_city(df, ["A", "absent", "a"])
    assert [
        dict(city_df.groupBy("city_key").count().collect()) for city_df in city_dfs
    ] == [{city: N_ROWS / 3} if city else {} for city in ("A", None, "a", "a ")]
    input_files = [file for city_df in city_dfs for file in city_df.inputFiles()]
    assert len(input_files) == len(set(input_files))
