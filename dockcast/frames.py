"""Generic DataFrame helpers with no ride-specific logic."""

import functools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast.errors import DataError


def available_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in ``df``, in the given order."""
    existing = set(df.columns)
    return [name for name in names if name in existing]


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise DataError(f"Columns absent from {description}: {', '.join(missing)}")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for ``select``, ``groupBy`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def join_large(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two large DataFrames. Put the one that may have skewed keys on the left.

    Without the hint, Spark broadcasts a side whose files look small, and ids and counts compress so well
    that such files can hold tens of millions of rows.
    """
    return left.join(right.hint("merge"), on, how)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
