"""Calendar attributes of a date, as used by the date dimensions.

Names are English and spelled out by the pattern letters of ``date_format``
(Spark's ``dayname``/``monthname`` abbreviate).  Weekday numbers run Monday = 0
to Sunday = 6; week numbers follow ISO-8601.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_id(d: Column | str) -> Column:
    """yyyymmdd as an int; null for a null date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month_id(d: Column | str) -> Column:
    """yyyymm as an int; null for a null date."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_name_full(d: Column | str) -> Column:
    return F.date_format(_col(d), "MMMM")


def month_name_short(d: Column | str) -> Column:
    return F.date_format(_col(d), "MMM")


def day_name_full(d: Column | str) -> Column:
    return F.date_format(_col(d), "EEEE")


def weekday_number(d: Column | str) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(_col(d))


def is_weekend(d: Column | str) -> Column:
    return F.weekday(_col(d)).isin(5, 6)


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(_col(d))
