"""Reporting dates and calendar arithmetic."""

import calendar
import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, when

DateLike = date | str

DEFAULT_BALANCE_DATE = "20260101"
DEFAULT_YEAR = 2025


def as_date(value: DateLike) -> date:
    """Convert a ``yyyyMMdd`` string to a date. Dates are returned unchanged."""
    if isinstance(value, date):
        return value
    if not re.fullmatch(r"[0-9]{8}", value):
        raise ValueError(f"expected a date as yyyyMMdd, got {value!r}")
    return date(int(value[:4]), int(value[4:6]), int(value[6:]))


def day(value: DateLike) -> Column:
    """Convert a date parameter to a date literal that is independent of the time zone."""
    return lit(as_date(value).isoformat()).cast("date")


def month_end(year: int, month: int) -> date:
    """Return the last day of a month. Months outside 1-12 roll over into other years."""
    years, index = divmod(month - 1, 12)
    return date(
        year + years, index + 1, calendar.monthrange(year + years, index + 1)[1]
    )


def add_months(start: DateLike, months: int) -> date:
    """Shift a date by ``months``, which may be negative. Month-end dates stay at month end."""
    start = as_date(start)
    end = month_end(start.year, start.month + months)
    is_last_day = start == month_end(start.year, start.month)
    return end if is_last_day else end.replace(day=min(start.day, end.day))


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a ``yyyyMMdd`` date, returning null if it is invalid."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
