"""Date columns of the operational databases.

The source systems store dates as text and use the zero date ``0000-00-00`` and
zero days such as ``2021-03-00`` for "unknown". A date is valid only when it is
written ``YYYY-MM-DD`` and names a real calendar day; anything else becomes NULL
instead of failing the read (ANSI mode makes a plain cast raise).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_column(c: Column | str) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def valid_date(text: Column | str) -> Column:
    """Calendar date of ``YYYY-MM-DD`` text, NULL for zero, impossible or other text."""
    t = as_column(text)
    # The pattern fixes the shape; the cast then rejects impossible days.
    return F.when(t.rlike(DATE_TEXT_PATTERN), t.try_cast("date"))


def date_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp; the time of day is dropped."""
    return F.to_date(as_column(ts))


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The report date: an explicit date, ISO text, or today when omitted.

    It is resolved once on the driver and used as a literal, so every figure of
    one run is computed against the same day.
    """
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def days_past_due(first_overdue: Column | str, as_of: dt.date) -> Column:
    """Whole days from the first overdue due date to ``as_of``; NULL, never 0, when none."""
    return F.datediff(F.lit(as_of), as_column(first_overdue))


def same_month_number(d: Column | str, as_of: dt.date) -> Column:
    """Same month number as ``as_of`` in any year (the report's "current month" filter)."""
    return F.month(as_column(d)) == F.lit(as_of.month)


def same_year(d: Column | str, as_of: dt.date) -> Column:
    """Date within the calendar year of ``as_of``, written as a range so it can be pushed down."""
    c = as_column(d)
    return (c >= F.lit(dt.date(as_of.year, 1, 1))) & (c < F.lit(dt.date(as_of.year + 1, 1, 1)))


def quarter_number(d: Column | str) -> Column:
    """Quarter 1-4 of a date; a NULL date counts as the fourth quarter, as the report's CASE does."""
    return F.coalesce(F.quarter(as_column(d)), F.lit(4))


def same_quarter_number(d: Column | str, as_of: dt.date) -> Column:
    """Same quarter number as ``as_of`` in any year; undated rows are fourth quarter."""
    return quarter_number(d) == F.lit((as_of.month - 1) // 3 + 1)
