"""Pre-flight validation of raw ride files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    map_from_arrays,
    try_element_at,
    when,
    zeroifnull,
)

from dockcast.errors import DataError
from dockcast.frames import available_columns
from dockcast.functions.times import parse_time
from dockcast.operators.keys import DEPARTURES, LogColumns
from dockcast.sources.ride_csv import (
    parse_file_headers,
    has_column,
    split_records,
    trainer_accepts,
)
from dockcast.sources.scratch import materialize
from dockcast.sources.versions import publish_report


def check_ride_files(lines: DataFrame, columns: LogColumns = DEPARTURES) -> DataFrame:
    """Report each file's line and defect counts, and whether the strict dataset builder and the trainer accept it.

    The builder requires a station column and a valid timestamp on every line. The trainer skips invalid
    timestamps, but requires the city and ``hour_ts`` columns. Both reject files with malformed lines.
    """
    headers = materialize(parse_file_headers(lines, columns))
    invalid_time_flags = [
        col("defect").isNull() & parse_time(col("texts")[i]).isNull()
        for i in range(len(columns.times))
    ]
    counts = (
        split_records(lines, headers, columns.times)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_lines"),
            count("defect").alias("n_malformed"),
            map_from_arrays(
                lit(list(columns.times)), array(*map(count_if, invalid_time_flags))
            ).alias("n_bad"),
        )
    )
    time_column = col("time_column")
    has_station = has_column(columns.station)
    n_bad_times = when(
        time_column.isNotNull(), zeroifnull(try_element_at("n_bad", time_column))
    )
    check_columns = {
        "has_station": has_station,
        "n_bad_times": n_bad_times,
        "builder_accepts": (col("n_malformed") == 0)
        & has_station
        & n_bad_times.eqNullSafe(0),
        "trainer_accepts": trainer_accepts(),
    }
    return (
        headers.join(counts, "file_id", "left")
        .fillna(0)
        .withColumns(check_columns)
        .drop("header", "n_bad")
    )


def publish_file_report(
    lines: DataFrame,
    output: str,
    columns: LogColumns = DEPARTURES,
    strict: bool = False,
) -> DataFrame:
    """Publish the per-file validation report, with rejected files first.

    If ``strict``, raise ``DataError`` after publishing when the builder rejects any file.
    """
    reason = concat_ws(
        ", ",
        when(col("lacks") != "", concat(lit("lacks "), "lacks")),
        when(col("n_malformed") > 0, concat(lit("malformed lines: "), "n_malformed")),
        when(col("n_bad_times") > 0, concat(lit("bad times: "), "n_bad_times")),
    )
    file_column = available_columns(lines, ["file_path", "file_id"])[0]
    results = check_ride_files(lines, columns).withColumn("reason", reason)
    report = publish_report(results, output, "builder_accepts", file_column)
    rejected = report.filter(~col("builder_accepts")).select(file_column, "reason")
    if strict and (n_rejected := rejected.count()):
        first_file, first_reason = rejected.first()
        raise DataError(
            f"Ride files refused: {n_rejected}, all listed in {output}. The first is {first_file} ({first_reason})"
        )
    return report
