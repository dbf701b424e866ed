"""Column expressions: number parsing, missing-value and pattern tests, hash splits."""

from ashpanel.functions.parsing import (
    DECIMAL_PATTERN,
    coerce_count,
    is_decimal_text,
    is_missing,
    lenient_long,
    row_total,
    strict_int,
    to_int,
    trimmed,
)
from ashpanel.functions.patterns import contains, matches
from ashpanel.functions.hashing import split_fraction, split_label

__all__ = [
    "DECIMAL_PATTERN",
    "coerce_count",
    "contains",
    "is_decimal_text",
    "is_missing",
    "lenient_long",
    "matches",
    "row_total",
    "split_fraction",
    "split_label",
    "strict_int",
    "to_int",
    "trimmed",
]
