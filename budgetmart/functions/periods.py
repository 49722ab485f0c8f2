"""Month periods written as a year and a month text.

A period is valid when the year is present and the month text is one or two
ASCII digits (no blanks) with a value from 1 to 12.  Valid periods map to the
last day of their month; invalid ones give a null date and the row is kept.
``make_date`` raises under ANSI mode, so it is only evaluated behind the guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z: unlike $, it does not match before a final line break.
MONTH_TEXT = r"^[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(month: Column | str) -> Column:
    """The month as an int when the text is a valid month, else null."""
    m = _col(month)
    num = F.when(m.rlike(MONTH_TEXT), m.cast("int"))
    return F.when(num.between(1, 12), num)


def is_valid_period(year: Column | str, month: Column | str) -> Column:
    """True when (year, month) names a real calendar month (never null)."""
    y = _col(year)
    return F.coalesce(y.isNotNull() & y.between(1, 9999) & month_number(month).isNotNull(), F.lit(False))


def month_end(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Last day of the month of a (year, month text) pair; null for an invalid period."""
    y = _col(year)
    m = month_number(month)
    return F.when(is_valid_period(y, month), F.last_day(F.make_date(y, m, F.lit(1))))


def period_reason(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Why a period is invalid: 'null_year', 'null_month', 'bad_month', or null when valid."""
    y, m = _col(year), _col(month)
    return (F.when(y.isNull(), F.lit("null_year"))
            .when(m.isNull(), F.lit("null_month"))
            .when(~is_valid_period(y, m), F.lit("bad_month")))


def days_after(date: Column | str, ts: Column | str) -> Column:
    """Whole days from a date to the calendar day of a timestamp."""
    return F.datediff(F.to_date(_col(ts)), _col(date))
