"""Arithmetic on ``timestamp_ntz`` columns.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert their argument through the session
time zone, which shifts times around DST transitions. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    date_sub,
    expr,
    hour,
    lit,
    minute,
    rint,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    weekday,
    when,
)

from slotcast.functions import ColumnOrName, as_column
from slotcast.settings import RECOVERY_MINUTES, TIME_ZONE

# The timetable database's default for a calendar day with no date.
DEFAULT_DATE = "1900-01-01"

_TIME_OF_DAY = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
_DAY_FIRST = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive Python datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def midnight(day: ColumnOrName) -> Column:
    """Return the start of the day for a date or timestamp."""
    return as_column(day).cast("date").cast("timestamp_ntz")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = as_column(timestamp).cast("date")
    return date_sub(day, weekday(day))


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    """Add ``hours``, which may be negative, to a timestamp."""
    return timestamp_add("HOUR", lit(hours), timestamp)


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add fractional seconds to a timestamp, rounding to the nearest microsecond."""
    return timestamp_add(
        "MICROSECOND", rint(as_column(seconds) * 1e6).cast("long"), timestamp
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return seconds from ``start`` to ``end`` as a decimal to avoid rounding errors in sums."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def floor_to_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes`` since midnight."""
    elapsed = hour(timestamp) * 60 + minute(timestamp)
    return timestamp_add("MINUTE", elapsed - elapsed % minutes, midnight(timestamp))


def minute_of_day(time_of_day: ColumnOrName) -> Column:
    """Parse ``H:mm`` or ``HH:mm`` as minutes since midnight; 0 for null, null for invalid text."""
    text = coalesce(time_of_day, lit("00:00"))
    hours = substring_index(text, ":", 1).try_cast("int")
    minutes = substring_index(text, ":", -1).try_cast("int")
    return when(text.rlike(_TIME_OF_DAY), hours * 60 + minutes)


def event_date(map_date: ColumnOrName) -> Column:
    """Return a calendar day's date, or the database's default if it is null."""
    return coalesce(map_date, lit(DEFAULT_DATE).cast("date"))


def event_start(map_date: ColumnOrName, start_minute: ColumnOrName) -> Column:
    """Compute an event's local start time from its calendar day and :func:`minute_of_day`."""
    return timestamp_add("MINUTE", start_minute, midnight(event_date(map_date)))


def event_finish(start: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Compute an event's local end time; null if the duration is null."""
    return timestamp_add("MINUTE", minutes, start)


def recording_end(
    finish: ColumnOrName, recovery_minutes: int = RECOVERY_MINUTES
) -> Column:
    """Compute a recording's end time, leaving the recorder time to recover for the next event."""
    return timestamp_add("MINUTE", lit(-recovery_minutes), finish)


def to_utc(local: ColumnOrName, zone: str = TIME_ZONE) -> Column:
    """Convert local time to UTC.

    A time in a DST gap uses the offset from before the transition. An ambiguous time in a DST
    overlap resolves to the earlier instant.
    """
    # Twice as fast as convert_timezone, which looks the zone up again for every row.
    local_seconds = (as_column(local) - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("long")
    utc_seconds = unix_seconds(to_utc_timestamp(timestamp_seconds(local_seconds), zone))
    return timestamp_add("SECOND", utc_seconds - local_seconds, local)


def to_local(utc: ColumnOrName, zone: str = TIME_ZONE) -> Column:
    """Convert UTC to local time."""
    return convert_timezone(lit("UTC"), lit(zone), utc)


def format_day_first(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm:ss``."""
    iso = as_column(timestamp).cast("string")
    slash = lit("/")
    day = iso.substr(9, 2)
    month = iso.substr(6, 2)
    year = iso.substr(1, 4)
    return concat(day, slash, month, slash, year, iso.substr(11, 9))


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss``, returning null for other formats and invalid dates."""
    text = as_column(text)
    dash = lit("-")
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    iso = concat(year, dash, month, dash, day, text.substr(11, 9))
    return when(text.rlike(_DAY_FIRST), iso.try_cast("timestamp_ntz"))
