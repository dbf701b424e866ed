"""Long-to-wide and wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def widen(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    names: Mapping[str, str],
) -> DataFrame:
    """Long to wide with inner-join semantics: one slice per category value.

    Each entry of ``names`` maps a category value to an output column.  A key
    appears only when every category has a row for it; repeated rows for a
    key multiply, as an inner join of the slices would.  Null categories never
    match.  Use ``pivot_unique`` when the keys are known to be unique per
    category: it needs one shuffle instead of one per slice.
    """
    keys = list(keys)
    out = None
    for cat, name in names.items():
        part = df.filter(F.col(category) == F.lit(cat)).select(*keys, F.col(value).alias(name))
        out = part if out is None else out.join(part, keys, "inner")
    return out


def pivot_unique(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    names: Mapping[str, str],
    require_all: bool = True,
) -> DataFrame:
    """Long to wide for data with at most one row per key and category.

    One hash aggregation with a conditional value per category.  A key is
    kept when it has a row for every category (``require_all``), judged by row
    presence, so a row whose value is null still counts.
    """
    keys = list(keys)
    aggs, present = [], []
    for cat, name in names.items():
        hit = F.col(category) == F.lit(cat)
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
        flag = f"_has_{len(present)}"
        aggs.append(F.max(F.when(hit, F.lit(1)).otherwise(F.lit(0))).alias(flag))
        present.append(flag)
    out = df.filter(F.col(category).isin(list(names))).groupBy(*keys).agg(*aggs)
    if require_all:
        for flag in present:
            out = out.filter(F.col(flag) == 1)
    return out.drop(*present)


def long_form(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Wide to long: one row per input row and listed column (nulls kept).

    ``names`` optionally relabels the columns in ``name_col``.  Runs as a
    projection with ``inline`` over an array of structs: no shuffle.
    """
    names = dict(names or {})
    pairs = F.array(
        *[
            F.struct(F.lit(names.get(c, c)).alias(name_col), F.col(c).alias(value_col))
            for c in columns
        ]
    )
    return df.select(*ids, F.inline(pairs))
