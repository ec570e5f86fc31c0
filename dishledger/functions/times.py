"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session
time zone, which shifts times that fall in a daylight saving gap. These helpers avoid that.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end timestamp for the current version of a record.
OPEN_END_TIMESTAMP = datetime(2099, 12, 31)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date maps to midnight at the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    return _to_column(ts).cast("date")


def month_start(ts: Column | str) -> Column:
    return F.trunc(day_of(ts), "month")


def truncate_to_seconds(ts: Column | str) -> Column:
    """Truncate fractional seconds, never rounding up."""
    origin = timestamp_literal(datetime.min)
    return origin + (_to_column(ts) - origin).cast("bigint").cast("interval second")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(20,6)")


def nth_working_day(start_date: Column, n: int) -> Column:
    """Return the ``n``-th business day (Monday to Friday) on or after ``start_date``."""
    weekday = F.weekday(start_date)
    workdays_since_monday = F.least(weekday, F.lit(5)) + (n - 1)
    weekend_days = 2 * F.floor(workdays_since_monday / 5)
    return F.date_add(
        start_date, (workdays_since_monday + weekend_days - weekday).cast("int")
    )
