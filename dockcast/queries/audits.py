"""Data-quality reports on ride files, the ride log, evaluation tables and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockcast.checks import predictions, ride_files, ride_log
from dockcast.checks.tables import compare_ids, inspect_target_columns
from dockcast.frames import create_small_df, union_all
from dockcast.operators.keys import get_keyed_rides
from dockcast.queries.inputs import table, tables


def check_ride_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw CSV file is valid input for the strict dataset builder and the trainer."""
    return ride_files.check_ride_files(table(spark, data_dir, "ride_csv_lines")).select(
        "file_id",
        "n_lines",
        "n_malformed",
        "has_station",
        "time_column",
        "n_bad_times",
        "builder_accepts",
        "trainer_accepts",
    )


def check_target_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table has the required target columns and no label leakage."""
    table_names = [
        "eval_targets",
        "forecast_requests",
        "eval_labels",
        "rides",
        "predictions",
    ]
    results = {
        name: inspect_target_columns(table(spark, data_dir, name))
        for name in table_names
    }
    return create_small_df(
        spark,
        [(name, *result, not result.problems) for name, result in results.items()],
        "table_name string, leaked_columns string, has_id boolean, has_station boolean, "
        "has_time boolean, is_safe boolean",
    )


def check_eval_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ids of each of the two candidate target tables match the label ids one-to-one."""
    labels = table(spark, data_dir, "eval_labels")
    return union_all(
        compare_ids(table(spark, data_dir, name), labels).select(
            lit(name).alias("targets_name"), "*"
        )
        for name in ("eval_targets", "forecast_requests")
    )


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the demand table joins many-to-one to each lookup table of distinct ride attributes."""
    return ride_log.compute_lookup_cardinalities(
        get_keyed_rides(table(spark, data_dir, "rides"))
    ).drop("one_to_one")


def ride_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per city, the data-quality issues that fail the dataset build or silently change demand."""
    return ride_log.summarize_ride_quality(table(spark, data_dir, "rides"))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count groups with conflicting site, weather or calendar values, where the first value depends on row order."""
    return ride_log.count_attribute_conflicts(
        get_keyed_rides(table(spark, data_dir, "rides"))
    )


def audit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model's submitted predictions against both the scoring rules and the strict rules."""
    return predictions.audit_predictions(
        *tables(spark, data_dir, "predictions", "eval_targets", "submissions")
    )


def prediction_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, unknown and duplicate ids in each model's predictions, relative to the targets."""
    return predictions.find_id_mismatches(
        *tables(spark, data_dir, "predictions", "eval_targets")
    )


def audit_run_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model's predictions are deterministic and independent of input row order."""
    return predictions.audit_run_stability(table(spark, data_dir, "probe_runs"))
