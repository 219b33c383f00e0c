"""Typing rules for export text.

Every rule returns NULL for text it does not accept instead of raising, so the
same expressions work with ANSI mode on or off, and every rule is a built-in
Column expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)

# Accepted date-time layouts, tried in this order.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{3})?)?$"
_MIDNIGHT_TAIL = " 00:00:00.000"
_INTEGER_SHAPE = r"^[+-]?[0-9]+$"
_AMOUNT_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Flag spellings: the only texts read as true, and the only ones read as false.
TRUE_SPELLINGS = ("1", "true", "TRUE")
FALSE_SPELLINGS = ("0", "false", "FALSE")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS``, whole seconds or a bare date (midnight).

    Anything else, impossible calendar dates and day-first dates included, is
    NULL.  The session time zone must be UTC (see ``session.use_utc``).
    """
    text = _col(c)
    shaped = text.rlike(_TIMESTAMP_SHAPE)
    # The three accepted shapes are 10, 19 and 23 characters long; padding the
    # shorter ones with the missing ' 00:00:00.000' tail lets one parse with the
    # longest layout handle all of them.
    padded = F.concat(text, F.lit(_MIDNIGHT_TAIL).substr(F.length(text) - 9, F.lit(len(_MIDNIGHT_TAIL))))
    return F.when(shaped, F.try_to_timestamp(padded, F.lit(TIMESTAMP_FORMATS[0])))


def parse_int(c, wide: bool = False) -> Column:
    """Optionally signed digits after trimming blanks; else NULL (``'1.5'`` too)."""
    text = F.trim(_col(c))
    target = "bigint" if wide else "int"
    return F.when(text.rlike(_INTEGER_SHAPE), text.try_cast(target))


def parse_long(c) -> Column:
    return parse_int(c, wide=True)


def parse_money(c, precision: int = 19, scale: int = 4) -> Column:
    """A plain number with ``.`` as decimal point, rounded half-up to ``scale``.

    ``'n/a'``, ``'12,50'``, exponents and empty text are NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(_AMOUNT_SHAPE), text.try_cast(DecimalType(precision, scale)))


def parse_flag(c) -> Column:
    """Exactly six spellings count; ``'True'``, ``'yes'`` and the rest are NULL."""
    text = _col(c)
    return (F.when(text.isin(*TRUE_SPELLINGS), F.lit(True))
            .when(text.isin(*FALSE_SPELLINGS), F.lit(False)))


def export_date(c) -> Column:
    """The export day in a path such as ``exports/2025-01-01/Customer.csv``."""
    day = F.regexp_extract(_col(c), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")
