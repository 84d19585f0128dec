"""Helpers for dates, hours and epoch milliseconds.

Calculations use integer arithmetic in UTC, so results are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def trunc_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return trunc_div(value - F.pmod(value, F.lit(divisor)), divisor)


def ceil_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` up to the nearest multiple of ``step``."""
    return value + F.pmod(-value, F.lit(step))


def day_start_ms(day: date) -> int:
    """Return midnight UTC on ``day`` in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def arrival_ms() -> Column:
    """Convert the ``arrival_ts`` column to integer epoch milliseconds."""
    return F.unix_millis("arrival_ts")


def day_of(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(millis, DAY_MS).cast("int"))


def hour_of(millis: Column) -> Column:
    """Extract the UTC hour ('00' to '23') from epoch milliseconds."""
    return F.lpad(
        trunc_div(F.pmod(millis, F.lit(DAY_MS)), HOUR_MS).cast("string"), 2, "0"
    )


def all_hours() -> Column:
    """Return an array literal of the hours '00' to '23'."""
    return F.lit([f"{hour:02d}" for hour in range(24)])


def to_local_ms(millis: Column, time_zone: str) -> Column:
    """Shift epoch milliseconds so that ``day_of`` and ``hour_of`` return local values for ``time_zone``."""
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(millis), time_zone))


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string; null if it is malformed or not a valid calendar date."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def is_time_text(text: Column) -> Column:
    """Return whether ``text`` is a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format. Never null."""
    return (
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z")
        & day_of_text(text).isNotNull()
    )


def day_of_text(text: Column) -> Column:
    """Extract the date from a timestamp string validated by ``is_time_text``."""
    return F.substring(text, 1, 10).try_cast("date")


def hour_of_text(text: Column) -> Column:
    """Extract the hour ('00' to '23') from a timestamp string validated by ``is_time_text``."""
    return F.substring(text, 12, 2)


def millis_of_text(text: Column) -> Column:
    """Convert a timestamp string validated by ``is_time_text`` to epoch milliseconds, assuming UTC."""
    return F.unix_millis(F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"))
