"""Checks for target schema and label leakage, id consistency between targets and labels, and join fan-out."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, zeroifnull

from dockcast.errors import DataError
from dockcast.frames import require_columns
from dockcast.operators.keys import TARGET_STATION_COLUMNS, TARGET_TIME_COLUMNS
from dockcast.schema import LEAKAGE_COLUMNS

_ID_RULES = {
    "n_repeated_target_ids": "repeated target ids",
    "n_repeated_label_ids": "repeated label ids",
    "n_ids_without_label": "target ids without a label",
    "n_ids_without_target": "label ids without a target",
}


class TargetColumnReport(NamedTuple):
    """Result of checking a targets table's schema for leaked and required columns."""

    leaked_columns: str
    has_id: bool
    has_station: bool
    has_time: bool

    @property
    def problems(self) -> list[str]:
        checks = {
            f"leaking columns {self.leaked_columns}": bool(self.leaked_columns),
            "no id column": not self.has_id,
            f"no station column ({', '.join(TARGET_STATION_COLUMNS)})": not self.has_station,
            f"no time column ({', '.join(TARGET_TIME_COLUMNS)}, or date with hour)": not self.has_time,
        }
        return [message for message, failed in checks.items() if failed]


def inspect_target_columns(targets: DataFrame) -> TargetColumnReport:
    columns = set(targets.columns)
    return TargetColumnReport(
        leaked_columns=",".join(sorted(columns & LEAKAGE_COLUMNS)),
        has_id="id" in columns,
        has_station=not columns.isdisjoint(TARGET_STATION_COLUMNS),
        has_time=not columns.isdisjoint(TARGET_TIME_COLUMNS)
        or {"date", "hour"} <= columns,
    )


def require_safe_targets(targets: DataFrame) -> None:
    if problems := inspect_target_columns(targets).problems:
        raise DataError(
            f"The targets cannot be given to a model: {'; '.join(problems)}"
        )


def compare_ids(targets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a one-row report on whether targets and labels have the same ids, without duplicates."""
    require_columns(targets, ["id"], "the targets")
    require_columns(labels, ["id", "city", "demand"], "the labels")
    target_count = col("n_left")
    label_count = col("n_right")
    report = _count_rows_per_key(targets, labels, ["id"]).agg(
        zeroifnull(F.sum(target_count)).alias("n_targets"),
        zeroifnull(F.sum(label_count)).alias("n_labels"),
        count_if(target_count > 1).alias("n_repeated_target_ids"),
        count_if(label_count > 1).alias("n_repeated_label_ids"),
        count_if(label_count == 0).alias("n_ids_without_label"),
        count_if(target_count == 0).alias("n_ids_without_target"),
    )
    return report.withColumn("passed", greatest(*_ID_RULES) == 0)


def require_matching_ids(targets: DataFrame, labels: DataFrame) -> None:
    report = compare_ids(targets, labels).first()
    if violations := [
        f"{rule}: {report[name]}" for name, rule in _ID_RULES.items() if report[name]
    ]:
        raise DataError(
            f"Targets and labels do not belong together; {', '.join(violations)}"
        )


def require_eval_tables(targets: DataFrame, labels: DataFrame) -> None:
    """Validate all preconditions for scoring models on these targets and labels."""
    require_safe_targets(targets)
    require_matching_ids(targets, labels)


def compute_join_cardinality(
    left: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a one-row report of an inner join's fan-out, computed from per-key counts without running the join."""
    left_count = col("n_left")
    right_count = col("n_right")
    return _count_rows_per_key(left, lookup, keys).agg(
        zeroifnull(F.sum(right_count)).alias("n_lookup_rows"),
        count_if(right_count > 0).alias("n_keys"),
        count_if(right_count > 1).alias("n_repeated_keys"),
        zeroifnull(F.sum(left_count)).alias("n_left_rows"),
        zeroifnull(F.sum(left_count * right_count)).alias("n_joined_rows"),
        (count_if(right_count > 1) == 0).alias("many_to_one"),
        (count_if(greatest(left_count, right_count) > 1) == 0).alias("one_to_one"),
    )


def require_cardinality(
    left: DataFrame, lookup: DataFrame, keys: Sequence[str], expected: str
) -> None:
    """Raise ``DataError`` unless the join has the expected cardinality: ``many_to_one`` or ``one_to_one``."""
    if expected not in ("many_to_one", "one_to_one"):
        raise ValueError(f"A join is many_to_one or one_to_one, not {expected!r}")
    if not compute_join_cardinality(left, lookup, keys).first()[expected]:
        raise DataError(
            f"The join on {', '.join(keys)} is not {expected}: a key repeats"
        )


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    return tagged_keys.groupBy(*keys).agg(
        count_if("is_left").alias("n_left"), count_if(~col("is_left")).alias("n_right")
    )
