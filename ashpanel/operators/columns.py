"""Column-level operators: choosing, renaming and filtering columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores, keeping case.

    Raises when two names would collide, since a silent rename would hide a column.
    """
    new = [c.replace(" ", "_") for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide after replacing spaces: {new}")
    return df.toDF(*new)


def select_by_type(df: DataFrame, types: Iterable[str]) -> DataFrame:
    """Keep the columns whose Spark type name is one of ``types`` (e.g. 'int')."""
    wanted = set(types)
    return df.select(*[f.name for f in df.schema.fields if f.dataType.simpleString() in wanted])


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the columns with a numeric type, decided from the schema."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the numeric columns, decided from the schema (never from a row)."""
    return df.select(*numeric_columns(df))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``; written on the raw column so it reaches the scan."""
    return df.filter(F.col(col).between(lo, hi))


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows equal to every given value (case-sensitive; null never matches)."""
    cond = F.lit(True)
    for name, value in conditions.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or a floating NaN) in any of ``subset`` (default all)."""
    return df.na.drop("any", subset=list(subset) if subset else None)
