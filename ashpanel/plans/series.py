"""Chart-ready series in long form: one row per point.

These are the tables behind line and scatter charts.  They are built with a
projection and ``inline`` (wide to long) and never leave Spark; a chart tool
reads the (ordered, if needed) result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashpanel.functions import lenient_long, strict_int
from ashpanel.operators.breaks import trend_breaks
from ashpanel.operators.reshape import long_form
from ashpanel.operators.versions import latest_per_key
from ashpanel.plans.panel import (
    ALL_DEATHS,
    ATTRIBUTABLE,
    INDICATOR_NAMES,
    RECORD_ORDER,
    TOTAL_DEATHS,
    build_panel,
    current_readings,
)
from ashpanel.sources import load
from ashpanel.sources.tables import INDICATOR_COLUMNS

# Price and affordability indicators charted against total deaths.
RESPONSE_FEATURES = [
    "Retail_Prices_Index",
    "Tobacco_Price_Index_Relative_to_Retail_Price_Index",
    "Tobacco_Price_Index",
    "Affordability_of_Tobacco_Index",
]


def segment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributable all-cause deaths over time for the male and female segments.

    Segments are chosen by case-sensitive patterns on the text as stored
    (sex starting with 'Male' or 'Female', cause type starting with
    'All deaths', metric containing 'Attributable number'); values are read
    leniently, so an unreadable figure plots as 0.  Every row counts, copies
    included.
    """
    records = load(spark, data_dir, "death_records")
    # plain text tests, which reach the Parquet scan
    male, female = F.col("sex").startswith("Male"), F.col("sex").startswith("Female")
    chosen = records.filter(F.col("metric").contains(ATTRIBUTABLE) & F.col("diagnosis_type").startswith(ALL_DEATHS) & (male | female))
    return (
        chosen.withColumn("segment", F.when(male, F.lit("Male")).otherwise(F.lit("Female")))
        .select(
            "segment",
            "record_id",
            F.col("area_code").alias("Area_Code"),
            F.col("year").alias("Year"),
            lenient_long("value").alias("value"),
        )
    )


def indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indicator of the current readings over time per area, nulls left out."""
    cur = current_readings(load(spark, data_dir, "indicator_readings"))
    points = long_form(
        cur.withColumnsRenamed({"area_code": "Area_Code", "year": "Year"}),
        ["Area_Code", "Year"],
        INDICATOR_COLUMNS,
        "indicator",
        "value",
        names=INDICATOR_NAMES,
    )
    return points.filter(F.col("value").isNotNull())


def feature_response_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total deaths paired with each price and affordability indicator, per panel row."""
    panel = build_panel(spark, data_dir).withColumnRenamed(TOTAL_DEATHS, "response")
    points = long_form(panel, ["Area_Code", "Year", "response"], RESPONSE_FEATURES, "feature", "feature_value")
    return points.select("Area_Code", "Year", "feature", "response", "feature_value")


BREAK = ["break_year", "slope_before", "slope_after"]


def _breaks(years: pd.Series, deaths: pd.Series) -> pd.Series:
    found = [trend_breaks(x.tolist(), y.tolist()) for x, y in zip(years, deaths, strict=True)]
    return pd.Series([[dict(zip(BREAK, b, strict=True)) for b in breaks] for breaks in found])


def death_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years in which the trend of an area's attributable deaths, both sexes together, changes.

    Each area's current figures are cut into runs of at least five with a straight line
    each; more runs must fit clearly better.  A row gives the first year of a run and the
    slopes, in deaths per year, before and after.
    """
    figures = load(spark, data_dir, "death_records").where(
        (F.col("metric") == ATTRIBUTABLE) & (F.col("diagnosis_type") == ALL_DEATHS) & F.col("sex").isNull()
    )
    current = latest_per_key(figures.withColumn("deaths", strict_int("value")), ["area_code", "year"], RECORD_ORDER, ["deaths"])
    # one figure per year: an area's series is short
    points = F.sort_array(F.collect_list(F.struct("year", "deaths"))).alias("points")
    series = current.where("deaths IS NOT NULL").groupBy(F.col("area_code").alias("Area_Code")).agg(points)
    breaks = F.pandas_udf(_breaks, "array<struct<break_year:int,slope_before:double,slope_after:double>>")
    return series.select("Area_Code", F.inline(breaks("points.year", "points.deaths")))
