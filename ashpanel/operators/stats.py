"""Statistics as single aggregations: correlations, profiles, counts.

Every statistic here is an ordinary Spark aggregate, so a whole set of them
(a full correlation matrix, a profile of every column) is computed in one
pass with partial aggregation on each partition; only one small row per
group reaches the final step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null when fewer than two such rows or when either side has zero variance
    there (never a division error under ANSI mode).
    """
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(denom > 0, F.regr_sxy(y, x) / denom)


def pair_count(y: Column | str, x: Column | str) -> Column:
    """Rows where both are non-null."""
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    return F.regr_count(y, x)


def _pair_correlations(cells: Column, keys: Sequence[str], wanted: list[tuple], df: DataFrame) -> DataFrame:
    """Explode one (keys..., x, y) struct per pair and aggregate per pair.

    Every pair of ``wanted`` has a row, also when ``df`` has none.

    Grouping by the pair keeps the aggregate narrow (four accumulators),
    so generated code stays small however many pairs there are, and partial
    aggregation leaves one row per pair per partition before the shuffle.
    """
    long = df.select(F.inline(cells))
    found = long.groupBy(*keys).agg(
        pair_count("y", "x").alias("pairs"),
        pearson("y", "x").alias("correlation"),
    )
    names = df.sparkSession.createDataFrame(wanted, ", ".join(f"{k} string" for k in keys))
    return names.join(found, list(keys), "left").select(*keys, F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "correlation")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of ``columns``.

    One row per pair, ``column_a`` before ``column_b`` in binary text order,
    with ``pairs`` (rows where both are non-null) and ``correlation``.
    """
    names = sorted(columns, key=lambda s: s.encode("utf-8"))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                F.col(a).cast("double").alias("x"),
                F.col(b).cast("double").alias("y"),
            )
            for a, b in pairs
        ]
    )
    return _pair_correlations(cells, ["column_a", "column_b"], pairs, df)


def target_correlations(df: DataFrame, target: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Correlation of ``target`` with each numeric column (itself included)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("double").alias("x"),
                F.col(target).cast("double").alias("y"),
            )
            for c in columns
        ]
    )
    return _pair_correlations(cells, ["column_name"], [(c,) for c in columns], df).select("column_name", "correlation", "pairs")


def column_profile(df: DataFrame, columns: Sequence[str], cast: str | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max of each column; one row per column.

    All columns are summarised by one aggregation.  ``cast`` optionally casts
    min and max (for example to 'bigint' or 'double').
    """
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"c{i}"),
            F.avg(col).alias(f"m{i}"),
            F.stddev_samp(col).alias(f"s{i}"),
            F.min(col).alias(f"lo{i}"),
            F.max(col).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)

    def bound(name: str) -> Column:
        return F.col(name).cast(cast) if cast else F.col(name)

    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").alias("count"),
                F.col(f"m{i}").cast("double").alias("mean"),
                # stddev_samp is NaN for one value; report null instead
                F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                bound(f"lo{i}").alias("min"),
                bound(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(cells))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column in one pass; only columns with at least one null are listed."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
            for c in df.columns
        ]
    )
    return (
        wide.select(F.inline(cells))
        .filter(F.col("null_count") > 0)
        .select(F.lit(table_name).alias("table_name"), "column_name", "null_count")
    )


def value_counts(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """Rows per distinct non-null value of ``col`` (partially aggregated before shuffle)."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
