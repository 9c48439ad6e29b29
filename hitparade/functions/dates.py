"""Date expressions over the ``yyyyMMdd`` week keys.

All of these are native Column expressions, so they stay inside whole-stage
code generation. Invalid text becomes NULL rather than failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_FORMAT = "yyyyMMdd"
MONTH_FORMAT = "yyyy-MM"
ISO_FORMAT = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_basedt(c) -> Column:
    """``yyyyMMdd`` text to a date; anything else (or an impossible date) gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, KEY_FORMAT))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date, NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, ISO_FORMAT))


def format_key(d) -> Column:
    """A date as the ``yyyyMMdd`` week key."""
    return F.date_format(_col(d), KEY_FORMAT)


def format_month(d) -> Column:
    return F.date_format(_col(d), MONTH_FORMAT)


def week_start(d) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def month_index(d) -> Column:
    """Months since year 0, so that differences count month boundaries."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def month_distance(a, b) -> Column:
    """``b - a`` in month boundaries crossed."""
    return month_index(b) - month_index(a)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text as a parameter value."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def monday_on_or_before(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the month end, like ``add_months``."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))
