"""Read Parquet and CSV tables by column name, and write CSV that round-trips without loss."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    transform,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from dockcast.functions.numbers import parse_double, parse_whole, integer_or_null
from dockcast.functions.times import format_time, parse_date, parse_time

# Use standard quoting and preserve whitespace: "city 1 " and "city 1" are different cities.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default nullValue (the empty string), the reader would also parse a quoted "" as null.
_UNUSED_NULL_MARKER = "\x00null\x00"


def coerce(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to the target type, returning null if it cannot be converted."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        if isinstance(target_type, TimestampNTZType):
            return parse_time(value)
        if isinstance(target_type, DateType):
            return parse_date(value)
        if isinstance(target_type, DoubleType):
            return parse_double(value)
        if isinstance(target_type, IntegralType):
            return parse_whole(value).try_cast(target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return integer_or_null(value).try_cast(target_type)
    return value.try_cast(target_type)


def coerce_column(df: DataFrame, name: str, target_type: DataType) -> Column:
    """Return the named column coerced to the target type."""
    return coerce(col(name), df.schema[name].dataType, target_type)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the DataFrame's columns to the types declared in the schema.

    Missing columns are not added and extra ones are not dropped, since validation needs to detect both. Columns
    that need the same cast share one expression, applied over an array of them. One expression per column would
    make the generated code too large for the JVM to compile, and several times slower.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    columns_by_cast = defaultdict(list)
    for field in schema:
        if actual_types.get(field.name, field.dataType) != field.dataType:
            columns_by_cast[actual_types[field.name], field.dataType].append(field.name)
    array_cols, cast_cols = {}, {}
    for (source_type, target_type), names in columns_by_cast.items():
        array_name = f"_converted_{len(array_cols)}"
        array_cols[array_name] = _coerce_columns(names, source_type, target_type)
        cast_cols |= {name: col(array_name)[index] for index, name in enumerate(names)}
    return (
        df.withColumns(array_cols).withColumns(cast_cols).drop(*array_cols)
        if array_cols
        else df
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, order: str | None = None
) -> DataFrame:
    """Read a file or directory and cast it to the schema: CSV if the path ends in ``.csv``, otherwise Parquet.

    If CSV input lacks the ``order`` column, one is added that sorts by file path and then by position in the file.
    """
    if not path.rstrip("/").endswith(".csv"):
        return conform_to_schema(spark.read.parquet(path), schema)
    raw_df = read_csv(spark, path)
    if order is None or order in raw_df.columns:
        return conform_to_schema(raw_df, schema)
    row_position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return conform_to_schema(
        raw_df.withColumn("_place", row_position), schema
    ).withColumnRenamed("_place", order)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings.

    A first pass checks for newlines inside quoted fields. Multiline mode needs a single task per file, so it is
    enabled only if one is found; otherwise large files remain splittable.
    """
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    has_quoted_newline = not spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()
    return _build_csv_reader(spark, whole_files=has_quoted_newline).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. Each file was written by a single task, so it does not need splitting."""
    return conform_to_schema(
        _build_csv_reader(spark, whole_files=True).csv(path), schema
    )


def format_time_columns(df: DataFrame) -> DataFrame:
    """Format dates as ``yyyy-MM-dd`` and timestamps as ``yyyy-MM-dd HH:mm:ss`` for CSV output."""
    date_cols = {
        name: col(name).cast("string") for name, dtype in df.dtypes if dtype == "date"
    }
    timestamp_cols = {
        name: format_time(col(name))
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    return df.withColumns(date_cols | timestamp_cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, one per partition, each with a header."""
    format_time_columns(df).write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def write_report(report: DataFrame, path: str, *order: Column | str) -> DataFrame:
    """Write a small summary (a few rows per model, city or file) as a single sorted CSV file and read it back."""
    write_csv(report.repartition(1).sortWithinPartitions(*order), path)
    return read_written_csv(report.sparkSession, path, report.schema)


def _build_csv_reader(spark: SparkSession, whole_files: bool) -> DataFrameReader:
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, nullValue=_UNUSED_NULL_MARKER
    )
    return reader.options(multiLine=True, lineSep="\n") if whole_files else reader


def _coerce_columns(
    names: list[str], source_type: DataType, target_type: DataType
) -> Column:
    return transform(
        array(*names), lambda value: coerce(value, source_type, target_type)
    )
