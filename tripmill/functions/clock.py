"""UTC date and time helpers that are independent of the session time zone.

Dates and hours are derived from epoch seconds. This keeps results consistent across clusters
and is cheaper than Spark's time-zone-aware ``hour`` and ``to_date``.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Matches exactly yyyy-MM-dd HH:mm:ss, excluding 0000, which is not a valid calendar year.
_DATETIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_datetime(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp; return null for any other input.

    The regex check makes Spark's lenient cast strict. Together they take about half the time of
    format-based parsing and do not depend on ``spark.sql.legacy.timeParserPolicy``.
    """
    # A timestamp_ntz value is treated as UTC when converted to epoch seconds.
    epoch_seconds = F.unix_timestamp(text.try_cast("timestamp_ntz"))
    return F.when(text.rlike(_DATETIME_PATTERN), F.timestamp_seconds(epoch_seconds))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return (F.pmod(F.unix_seconds(timestamp), DAY) / HOUR).cast("int")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month").alias("month_start")


def truncate_to_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned window of ``period_seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, period_seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Return whether a date is in ``dates``. Uses string literals to support very early years."""
    return date_col.isin(sorted(map(str, dates)))


def date_or_today(day: date | None) -> date:
    """Return ``day``, defaulting to the current UTC date."""
    return day or datetime.now(UTC).date()
