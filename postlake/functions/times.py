"""UTC calendar arithmetic on the epoch offset, so that the session's time zone has no say."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    trim,
    unix_micros,
    weekday,
    when,
)

# Spans in microseconds, the unit of timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The parts of a readable posting time.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})"


def parse_time(text: Column) -> Column:
    """An ISO date or date and time as an instant, UTC unless it names a zone; null for anything else."""
    text = trim(text)
    zoned = (
        when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return zoned.try_cast("timestamp_ltz")


def floor_to(micros: Column, span: int) -> Column:
    """The greatest multiple of ``span`` that does not exceed ``micros``."""
    return micros - pmod(micros, lit(span))


def floor_div(micros: Column, span: int) -> Column:
    """How many whole spans fit in ``micros``, towards minus infinity."""
    return call_function("div", floor_to(micros, span), lit(span))


def truncate(instant: Column | str, span: int) -> Column:
    """The start of the UTC hour, day or other span that holds ``instant``."""
    return timestamp_micros(floor_to(unix_micros(instant), span))


def utc_date(instant: Column | str) -> Column:
    """The UTC date of an instant."""
    return date_from_unix_date(floor_div(unix_micros(instant), DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """The UTC hour of an instant, 0 to 23."""
    return pmod(floor_div(unix_micros(instant), HOUR), lit(24)).cast("int")


def week_start(date: Column | str) -> Column:
    """The Monday on or before ``date``."""
    return date_sub(date, weekday(date))
