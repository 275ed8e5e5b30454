"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, transform

from dockcast.frames import join_large
from dockcast.sources.scratch import materialize


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambdas, so the value would otherwise be recomputed for
    every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. It sorts by id, with nulls last."""
    return struct(
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.hash("text").alias("text_hash"),
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregated lookup table of any size with one row per join key.

    Adaptive query execution splits skewed partitions only if both sides come directly from a shuffle, which is not
    the case after a final aggregation. The lookup table is therefore materialised first.
    """
    return join_large(df, materialize(lookup_df), on, how)
