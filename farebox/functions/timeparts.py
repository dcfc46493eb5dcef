"""Trip time parsing and calendar parts.

Meter times are wall-clock text with no zone, so everything here works on
``timestamp_ntz`` and no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: 'yyyy-MM-dd HH:mm:ss', or the same with 'T' for the space.
TRIP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(text) -> Column:
    """Parse trip time text to ``timestamp_ntz``; anything else gives NULL.

    The layout is checked first, so free text, other layouts and partial
    values never reach the cast; impossible dates and times (month 13,
    30 February, hour 24) fail the cast and give NULL as well.
    """
    text = _col(text)
    return F.when(text.rlike(TRIP_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def weekday_number(ts) -> Column:
    """Day of week, 0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def minutes_between(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (may be negative).

    10:00:59 to 10:01:01 is 1 and 10:00:00 to 10:00:59 is 0. Built from
    calendar parts, so daylight-saving rules never apply.
    """
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return (days * 1440
            + (F.hour(end) - F.hour(start)).cast("bigint") * 60
            + (F.minute(end) - F.minute(start)).cast("bigint"))


def wall_seconds(ts) -> Column:
    """Seconds since 1970 by the clock on the wall, whatever the session's time zone."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def month_first_day(ts) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_first_instant(ts) -> Column:
    """First instant of the month, as ``timestamp_ntz``."""
    return month_first_day(ts).cast("timestamp_ntz")


def short_day_name(d) -> Column:
    """Three-letter English day name ('Sun')."""
    return F.dayname(_col(d))


def short_month_name(d) -> Column:
    """Three-letter English month name ('Jan')."""
    return F.monthname(_col(d))


def full_month_name(d) -> Column:
    """Full English month name ('January')."""
    return F.date_format(_col(d), "MMMM")
