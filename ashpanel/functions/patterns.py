"""Case-sensitive regular-expression tests on text (Java regex syntax).

``contains`` finds the pattern anywhere; ``matches`` anchors it at the start
only, so ``Male`` matches ``Males`` but not ``Female`` or ``male``.  Null
never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains(c: Column | str, pattern: str) -> Column:
    """True when the pattern occurs anywhere in the text; false for null."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def matches(c: Column | str, pattern: str) -> Column:
    """True when the text starts with the pattern; false for null."""
    return F.coalesce(_col(c).rlike(f"^(?:{pattern})"), F.lit(False))
