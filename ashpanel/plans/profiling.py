"""Profiles of the input tables: types, nulls and summary statistics.

A table's whole profile is one aggregation (every statistic of every column
side by side), turned into one row per column by ``inline``; the number of
Spark jobs does not grow with the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ashpanel.operators.quantiles import exact_quantiles
from ashpanel.operators.stats import column_profile
from ashpanel.plans.ingest import CLEAN_RECORD_COLUMNS, validate_records
from ashpanel.plans.panel import INDICATOR_NAMES, current_readings
from ashpanel.sources import load
from ashpanel.sources.tables import INDICATOR_COLUMNS
from ashpanel.storage import work_root


def indicator_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of year and each indicator (current readings)."""
    cur = current_readings(load(spark, data_dir, "indicator_readings"))
    named = cur.select(
        F.col("year").alias("Year"), *[F.col(c).alias(INDICATOR_NAMES[c]) for c in INDICATOR_COLUMNS]
    )
    return column_profile(named, named.columns, cast="bigint")


def _type_name(dtype: T.DataType) -> str:
    # timestamps without a time zone are reported with the plain timestamp name
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dtype.simpleString()


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, rows, nulls, mean and stddev (numbers), min and max as text."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(F.min(c).alias(f"lo{i}"))
        aggs.append(F.max(c).alias(f"hi{i}"))
        if isinstance(field.dataType, T.NumericType):
            aggs.append(F.avg(c).alias(f"m{i}"))
            aggs.append(F.stddev_samp(c).alias(f"s{i}"))
    wide = df.agg(*aggs)

    def as_text(name: str, dtype: T.DataType) -> Column:
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return F.substring(F.col(name).cast("string"), 1, 19)
        return F.col(name).cast("string")

    cells = []
    for i, field in enumerate(df.schema.fields):
        numeric = isinstance(field.dataType, T.NumericType)
        non_null = F.col("_rows") - F.col(f"n{i}")
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(_type_name(field.dataType)).alias("data_type"),
                F.col(f"n{i}").cast("long").alias("null_count"),
                (F.col(f"m{i}").cast("double") if numeric else F.lit(None).cast("double")).alias("mean"),
                (
                    F.when(non_null >= 2, F.col(f"s{i}")) if numeric else F.lit(None).cast("double")
                ).alias("stddev"),
                as_text(f"lo{i}", field.dataType).alias("min_value"),
                as_text(f"hi{i}", field.dataType).alias("max_value"),
            )
        )
    return wide.select(F.col("_rows").alias("row_count"), F.inline(F.array(*cells))).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "position",
        "data_type",
        "row_count",
        "null_count",
        "mean",
        "stddev",
        "min_value",
        "max_value",
    )


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles of the raw death records and indicator readings."""
    return table_profile(load(spark, data_dir, "death_records"), "death_records").unionByName(
        table_profile(load(spark, data_dir, "indicator_readings"), "indicator_readings")
    )


def exact_death_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact quartiles of all valid published figures per metric; each is a figure that occurs."""
    work_root(spark)
    valid = validate_records(load(spark, data_dir, "death_records").select(*CLEAN_RECORD_COLUMNS)).where("reason IS NULL")
    found = exact_quantiles(valid.withColumnRenamed("metric", "Metric"), "Metric", "parsed_value", [0.25, 0.5, 0.75])
    quartiles = [F.col("quantiles")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])]
    return found.select("Metric", "n", *quartiles)
