"""Amounts received as text.

Source databases store amounts as free text.  Only a plain decimal number
(optional sign, digits, optional fraction, surrounding blanks allowed) is an
amount; ``NA``, ``NaN``, ``n/a``, ``TBD``, ``1 250,00``, words and empty text
are not, and become null instead of failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)(\.0+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_amount(text: Column | str) -> Column:
    """Amount text to double; null unless the text is a plain decimal number."""
    t = _col(text)
    return F.when(is_plain_decimal(t), F.trim(t).cast("double"))


def parse_whole(text: Column | str, kind: str = "bigint") -> Column:
    """Text to a whole number, exact at any size; null if it isn't one or doesn't fit ``kind``.

    A fraction of zeros is allowed: a column of whole numbers with gaps is often
    stored as real numbers.
    """
    return F.regexp_extract(_col(text), WHOLE_NUMBER, 1).try_cast(kind)


def is_unparseable_amount(text: Column | str) -> Column:
    """Text that is present and not blank, yet not a number (the quarantine rule)."""
    t = _col(text)
    return t.isNotNull() & (F.trim(t) != F.lit("")) & ~is_plain_decimal(t)


def nan_to_null(value: Column | str) -> Column:
    """NaN means missing in the sources; Spark keeps NaN distinct from null."""
    return F.nanvl(_col(value), F.lit(None).cast("double"))
