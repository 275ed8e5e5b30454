"""Arithmetic on wall-clock timestamps.

Timestamps are ``timestamp_ntz`` and every day has 24 hours. ``date_trunc``, ``timestamp_diff`` and
``date_format`` convert through the session time zone and shift times that fall in a daylight saving gap, so
these functions use intervals and casts instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    rpad,
    translate,
    trunc,
    unix_date,
    weekday,
    when,
)

_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = _ISO_DATE + r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_UTC_OFFSET = r"Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?"
_ZONED_TIME = rf"^({_ISO_TIME})({_UTC_OFFSET})\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO date and time separated by a space or ``T``. Return null for anything else.

    A trailing ``Z`` or UTC offset is dropped without being applied, which preserves the local wall-clock time.
    """
    local_ts = when(text.rlike(rf"^{_ISO_TIME}\z"), text).otherwise(
        regexp_extract(text, _ZONED_TIME, 1)
    )
    return local_ts.try_cast("timestamp_ntz")


def utc_offset_minutes(text: Column) -> Column:
    """Return the signed UTC offset that ``parse_time`` drops, in minutes: 0 for ``Z``, null if absent."""
    suffix = regexp_extract(text, _ZONED_TIME, 2)
    hhmm = rpad(translate(suffix, "Z:", "+"), 5, "0").try_cast("int")
    return when(suffix != "", (hhmm / 100).cast("int") * 60 + hhmm % 100)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Return null for anything else."""
    return when(text.rlike(rf"^{_ISO_DATE}\z"), text.try_cast("date"))


def floor_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    origin = expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return origin + (ts - origin).cast("interval hour")


def add_hours(ts: Column, hours: Column | int) -> Column:
    return ts + lit(hours).cast("interval hour")


def hours_between(start: Column, end: Column) -> Column:
    """Return the whole hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("interval hour").cast("long")


def weeks_between(start: Column, end: Column) -> Column:
    """Return the fractional weeks from ``start`` to ``end``, negative if ``end`` is earlier."""
    seconds = (end - start).cast("decimal(20, 6)").cast("double")
    return seconds / (7 * 24 * 3600)


def timestamp_at_hour(date: Column, hour: Column) -> Column:
    """Build a timestamp from a date and an hour of the day."""
    return add_hours(date.cast("timestamp_ntz"), hour)


def epoch_day(ts: Column) -> Column:
    """Return the days since 1970-01-01, for use in day-based window frames."""
    return unix_date(ts.cast("date"))


def week_start(ts: Column) -> Column:
    """Return the Monday of the week containing the timestamp."""
    return trunc(ts.cast("date"), "week")


def month_start(ts: Column) -> Column:
    return trunc(ts.cast("date"), "month")


def weekend_flag(ts: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(ts) >= 5).cast("int")


def weekly_slot(ts: Column) -> dict[str, Column]:
    """Return the hour of the day and the weekday (Monday is 0), keyed by column name."""
    return {"hour": F.hour(ts), "weekday": weekday(ts)}


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Return the hour, weekday and date, keyed by column name."""
    return {**weekly_slot(ts), "date": ts.cast("date")}


def format_time(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only if they are non-zero.

    Timestamps on the hour get their time suffix from a lookup array, which is several times faster than formatting.
    """
    time_suffix = lit([f" {hour:02d}:00:00" for hour in range(24)])[F.hour(ts)]
    formatted_hour = concat(ts.cast("date").cast("string"), time_suffix)
    return when(ts == floor_to_hour(ts), formatted_hour).otherwise(ts.cast("string"))
