"""Mixed-format timestamp parsing and UTC date arithmetic.

These expressions are independent of the session time zone, ANSI mode and the current date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    octet_length,
    substring,
    timestamp_millis,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Spark's cast also accepts strings such as '12:30' or '2025', so validate the format first.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET = r"[+-]\d\d:\d\d"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_timestamp(text: Column | str, *, epoch_seconds: bool = False) -> Column:
    """Parse a string as a timestamp, returning null if it cannot be parsed.

    Supports epoch milliseconds (13 digits), dates (midnight UTC) and ISO 8601 timestamps with `Z`,
    an offset or no zone (UTC). Ten-digit values are parsed as epoch seconds only if `epoch_seconds` is set.
    """
    text = _to_column(text)
    length = octet_length(text)
    epoch_value = text.try_cast("bigint")
    midnight_utc = timestamp_seconds(
        unix_date(text.try_cast("date")).cast("bigint") * SECONDS_PER_DAY
    )
    ten_char_timestamp = when(full_match(text, _DATE), midnight_utc)
    if epoch_seconds:
        ten_char_timestamp = ten_char_timestamp.when(
            full_match(text, r"\d+"), timestamp_seconds(epoch_value)
        )
    # Branch on length first so that most values need only one regex match.
    return (
        when(
            length == 13, when(full_match(text, r"\d+"), timestamp_millis(epoch_value))
        )
        .when(length == 10, ten_char_timestamp)
        .when(
            full_match(text, f"{_DATE_TIME}(?:Z|{_OFFSET})"), text.try_cast("timestamp")
        )
        .when(
            full_match(text, _DATE_TIME), concat(text, lit("Z")).try_cast("timestamp")
        )
    )


def parse_date(text: Column | str, *, epoch_seconds: bool = False) -> Column:
    """Parse a timestamp string to its UTC date, returning null if it cannot be parsed."""
    return utc_date(parse_timestamp(text, epoch_seconds=epoch_seconds))


def detect_time_format(text: Column | str, timestamp: Column | str) -> Column:
    """Classify the format of a timestamp string, given its `parse_timestamp` result."""
    text = _to_column(text)
    return (
        when(text.isNull(), "missing")
        .when(_to_column(timestamp).isNull(), "unreadable")
        .when(octet_length(text) == 13, "epoch_ms")
        .when(octet_length(text) == 10, "date_only")
        .when(text.endswith("Z"), "zulu")
        .when(substring(text, -6, 1).isin("+", "-"), "offset")
        .otherwise("no_zone")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the time between two timestamps in fractional days."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_DAY


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
