"""Read and parse raw ride CSV files, each with its own subset and order of the ride columns.

Files are represented as a table of lines: ``file_id``, ``line_no`` (the header is line 1) and ``line_text``.
Lines are joined to their header on file and block, so a large file is parsed by many tasks even when there are
too many headers to broadcast. Multiline records are not supported.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    get,
    least,
    lit,
    ltrim,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dockcast.frames import available_columns
from dockcast.functions.csv_fields import has_unclosed_quote, split_fields
from dockcast.functions.times import weekend_flag
from dockcast.operators.keys import DEPARTURES, TRAINING_COLUMNS, LogColumns
from dockcast.operators.numbering import with_running_offset
from dockcast.schema import ALL_CITIES, RIDE_FILE_SCHEMA
from dockcast.sources.scratch import broadcast_if_small, materialize
from dockcast.sources.tables import conform_to_schema

FILES_PER_BATCH = 20_000
_LINES_PER_BLOCK = 100_000
# A ride's sequence number is its file's rank times this stride, plus its line number.
_PLACES_PER_FILE = 2**36
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class ParsedFiles(NamedTuple):
    """Headers of valid files, their rides in the declared schema, and the rejected files and malformed lines."""

    headers: DataFrame
    rides: DataFrame
    rejected_files: DataFrame
    malformed_lines: DataFrame

    def training_headers(self) -> DataFrame:
        """Return the headers of the files that are eligible for training."""
        malformed_counts = self.malformed_lines.groupBy("file_id").agg(
            F.count("*").alias("n_malformed")
        )
        return (
            self.headers.join(malformed_counts, "file_id", "left")
            .filter(trainer_accepts())
            .drop("n_malformed")
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or all files in a directory, as a table of numbered lines.

    ``file_id`` is a hash of ``file_path``, so it is stable across runs.
    """
    return _add_line_numbers(spark.read.text(path, recursiveFileLookup=True))


def read_new_lines(
    spark: SparkSession, path: str, known_files: DataFrame
) -> Iterator[DataFrame]:
    """Yield the lines of files whose ``file_path`` is not in ``known_files``, in batches of ``FILES_PER_BATCH`` files.

    All other files are pruned from Spark's file listing and never opened.
    """
    text = spark.read.text(path, recursiveFileLookup=True)
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    new_files = materialize(listing.join(known_files, "file_path", "left_anti"))
    while batch_paths := [
        row["file_path"] for row in new_files.orderBy("file_path").take(FILES_PER_BATCH)
    ]:
        yield _add_line_numbers(
            text.filter(col("_metadata.file_path").isin(batch_paths))
        )
        new_files = new_files.filter(col("file_path") > batch_paths[-1])


def _add_line_numbers(text: DataFrame) -> DataFrame:
    """Number lines per file. Large files span splits, so each split is offset by the line count of earlier splits."""
    split_keys = ["file_path", "_split"]
    lines = materialize(
        text.select(
            col("_metadata.file_path"),
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_place"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("_split")
    )
    split_offsets = (
        lines.groupBy(split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("_place").alias("last_place"))
        .select(*split_keys, (cumulative_lines - col("last_place")).alias("_shift"))
    )
    return lines.join(broadcast_if_small(split_offsets), split_keys).select(
        xxhash64("file_path").alias("file_id"),
        "file_path",
        (col("_place") + col("_shift")).alias("line_no"),
        "line_text",
    )


def has_column(name: str) -> Column:
    """Check whether the ``header`` of a ``parse_file_headers`` row contains the given column."""
    return array_contains("header", name)


def trainer_accepts() -> Column:
    """Check a file's training eligibility from ``header`` and ``n_malformed``. Invalid timestamps are only skipped."""
    return least(*map(has_column, TRAINING_COLUMNS)) & (zeroifnull("n_malformed") == 0)


def parse_file_headers(lines: DataFrame, columns: LogColumns = DEPARTURES) -> DataFrame:
    """Return one row per file with its ``header``, ``time_column`` and missing required columns (``lacks``).

    A file without line 1 gets an empty header. ``lacks`` is the empty string for a valid file.
    """
    file_keys = available_columns(lines, ["file_id", "file_path"])
    header_text = when(col("line_no") == 1, ltrim("line_text", lit(_BYTE_ORDER_MARK)))
    time_column = coalesce(*(when(has_column(name), name) for name in columns.times))
    missing_columns = concat_ws(
        ", ",
        when(~has_column(columns.station), columns.station),
        when(time_column.isNull(), " or ".join(columns.times)),
    )
    return (
        lines.select(*file_keys, header_text.alias("text"))
        .distinct()
        .groupBy(file_keys)
        .agg(coalesce(split_fields(F.max("text")), array()).alias("header"))
        .withColumns({"time_column": time_column, "lacks": missing_columns})
    )


def split_records(
    lines: DataFrame, headers: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Split the given files' non-empty data lines, adding any ``defect`` and the requested field values (``texts``).

    A field value is null if it is empty, missing or truncated.
    """

    def get_field(position: Column) -> Column:
        field = get("fields", position.cast("int"))
        return when(field != "", field)

    line_text = col("line_text")
    layouts = headers.select(
        "file_id",
        size("header").alias("n_columns"),
        transform(
            lit(list(names)), lambda name: array_position("header", name) - 1
        ).alias("positions"),
    )
    parse_error = when(has_unclosed_quote(line_text), "unclosed quote").when(
        size("fields") > col("n_columns"), "surplus fields"
    )
    lines_with_block = lines.withColumn(
        "block", floor(col("line_no") / _LINES_PER_BLOCK)
    )
    join_keys = ["file_id", "block"]
    return (
        lines_with_block.filter((col("line_no") > 1) & (line_text != ""))
        .join(
            broadcast_if_small(
                lines_with_block.select(join_keys).distinct().join(layouts, "file_id")
            ),
            join_keys,
        )
        .withColumn("fields", split_fields(line_text))
        .withColumns(
            {"defect": parse_error, "texts": transform("positions", get_field)}
        )
    )


def parse_ride_files(lines: DataFrame, columns: LogColumns = DEPARTURES) -> ParsedFiles:
    """Parse lines using each file's header. Values that cannot be cast to their column's type become null."""
    headers = materialize(parse_file_headers(lines, columns))
    schema = _build_file_schema(columns)
    has_required_columns = col("lacks") == ""
    is_well_formed = col("defect").isNull()
    records = split_records(lines, headers.filter(has_required_columns), schema.names)
    raw_rides = records.filter(is_well_formed).select(
        "file_id",
        "line_no",
        *(col("texts")[index].alias(name) for index, name in enumerate(schema.names)),
    )
    return ParsedFiles(
        headers=headers.filter(has_required_columns),
        rides=conform_to_schema(raw_rides, schema),
        rejected_files=headers.filter(~has_required_columns).drop("time_column"),
        malformed_lines=records.filter(~is_well_formed).select(
            *lines.columns, "defect"
        ),
    )


def build_ride_log(
    rides: DataFrame, headers: DataFrame, columns: LogColumns = DEPARTURES
) -> DataFrame:
    """Combine the typed rides of the given files into one log, keeping the columns present in any header.

    Missing columns are handled per file: the city defaults to ``ALL_CITIES``, the first time column falls back to
    the next, and ``weekend`` is derived from the timestamp. These fallbacks do not apply to empty values in a
    column that the file has. Unless every file has the order column, rides are sequenced by path and line number.
    """
    names = [name for name in rides.columns if name not in ("file_id", "line_no")]
    n_files, *file_counts = headers.agg(
        F.count("*"), *(count_if(has_column(name)) for name in names)
    ).first()
    absent_columns = [
        name
        for name, count in zip(names, file_counts, strict=True)
        if n_files and not count
    ]
    common_columns = [
        name for name, count in zip(names, file_counts, strict=True) if count == n_files
    ]

    ranked_files = with_running_offset(
        headers, available_columns(headers, ["file_path", "file_id"]), "rank"
    )
    presence_flags = {
        name: has_column(name).alias(name)
        for name in (columns.city, "weekend", *columns.times)
    }
    file_metadata = ranked_files.select(
        "file_id",
        col("rank").alias("_rank"),
        struct(*presence_flags.values()).alias("_has"),
    )
    ride_log = rides.drop(*absent_columns).join(
        broadcast_if_small(file_metadata), "file_id"
    )
    file_has_column = col("_has")

    ride_time = columns.time_of(ride_log)
    for name in reversed(time_columns := available_columns(ride_log, columns.times)):
        ride_time = when(file_has_column[name], col(name)).otherwise(ride_time)
    column_updates = {time_columns[0]: ride_time}
    for name, fallback in {
        columns.city: lit(ALL_CITIES),
        "weekend": weekend_flag(ride_time),
    }.items():
        if name in ride_log.columns:
            column_updates[name] = when(file_has_column[name], col(name)).otherwise(
                fallback
            )
    if columns.order not in common_columns:
        column_updates[columns.order] = col("_rank") * _PLACES_PER_FILE + col("line_no")
    return ride_log.withColumns(column_updates).drop("_rank", "_has")


def _build_file_schema(columns: LogColumns) -> StructType:
    """Extend ``RIDE_FILE_SCHEMA`` with any order, city, station and time columns it does not already contain."""
    types = {
        columns.order: LongType(),
        columns.city: StringType(),
        columns.station: StringType(),
    }
    types |= dict.fromkeys(columns.times, TimestampNTZType())
    return StructType(
        [
            *RIDE_FILE_SCHEMA,
            *(
                StructField(name, types[name])
                for name in types
                if name not in RIDE_FILE_SCHEMA.names
            ),
        ]
    )
