"""Parsing published figures held as text.

Figures arrive as text such as ``'412'``, ``' 12 '``, ``'12.0'``, ``'1,234'``,
``'*'`` or ``'n/a'``.  Two readings are needed:

* strict (``strict_int``): a decimal number, truncated toward zero, that fits
  in 32 bits, else null.  Models and totals use it, so an unreadable figure
  stays visibly missing.
* lenient (``lenient_long`` / ``coerce_count``): the same number, but 0 when
  the text is not a number.  Charts use it, where a gap would break a line.

Everything is built from Spark SQL expressions, so it runs inside
whole-stage code generation and never throws under ANSI mode (casts are
``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits, optional fraction ("12", "-3", "12.70").
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The whole-number part of such a number, sign included: truncation toward zero.
_INTEGER_PART = r"^([+-]?[0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\r\x0b\x0c"


def trimmed(c: Column | str) -> Column:
    """The text without white space at its ends: spaces, tabs and line ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_decimal_text(c: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """True when the text, trimmed of white space, is a decimal number; false for null."""
    return F.coalesce(trimmed(c).rlike(pattern), F.lit(False))


def _integer_part(c: Column | str, pattern: str) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(pattern), F.regexp_extract(t, _INTEGER_PART, 1))


def strict_int(c: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """Decimal text truncated toward zero to int; null when unreadable or out of range."""
    return _integer_part(c, pattern).try_cast(T.IntegerType())


def lenient_long(c: Column | str) -> Column:
    """Decimal text truncated toward zero to bigint; 0 when null, unreadable or too large."""
    return F.coalesce(_integer_part(c, DECIMAL_PATTERN).try_cast(T.LongType()), F.lit(0).cast("long"))


def coerce_count(c: Column | str) -> Column:
    """The strict int reading widened to bigint, with 0 where it is null."""
    return F.coalesce(strict_int(c).cast("long"), F.lit(0).cast("long"))


def to_int(c: Column | str) -> Column:
    """Any text to a 32-bit integer: whole or decimal numbers truncated, else null.

    Unlike ``strict_int`` this also accepts the forms Spark reads as numbers
    (``'1e3'``, ``'1d'``); it is the general-purpose cast for untyped columns.
    """
    t = trimmed(c)
    return F.coalesce(t.try_cast("int"), t.try_cast("double").try_cast("int"))


def row_total(*cols: Column | str) -> Column:
    """Sum of integer columns within a row, widened to bigint; null if any is null."""
    total = None
    for c in cols:
        term = _col(c).cast("long")
        total = term if total is None else total + term
    return total


def is_missing(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """True when a value is missing: null; for text also '' or a NaN spelling.

    A NaN spelling is text that reads as NaN as a number ('NaN', 'nan').  For
    floating-point columns NaN itself counts as missing.  Never throws under
    ANSI mode: the numeric test uses ``try_cast``.
    """
    col = _col(c)
    if dtype is None or isinstance(dtype, T.StringType):
        as_double = col.try_cast("double")
        return col.isNull() | (col == "") | F.coalesce(F.isnan(as_double), F.lit(False))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()
