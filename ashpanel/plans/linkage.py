"""Jobs that link death records to other tables where no plain key does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashpanel.functions import trimmed
from ashpanel.operators.asof import join_as_of
from ashpanel.operators.copies import drop_copies
from ashpanel.operators.spelling import closest_names
from ashpanel.plans.panel import INDICATOR_NAMES, KEY_NAMES, PANEL_INDICATORS, READING_ORDER
from ashpanel.sources import load
from ashpanel.sources.tables import INDICATOR_COLUMNS
from ashpanel.storage import work_root


def panel_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered figure beside its area's indicators as published when it was loaded.

    Analyses of the result use no knowledge from after a figure's delivery: a reading
    published later never changes its row.  A reading's missing values stay missing.
    """
    columns = ["record_id", *KEY_NAMES, "value", "loaded_at"]
    records = drop_copies(load(spark, data_dir, "death_records").select(*columns), "record_id", ["record_id"])
    indicators = INDICATOR_COLUMNS[:7]
    readings = load(spark, data_dir, "indicator_readings").select("area_code", "year", *reversed(READING_ORDER), *indicators)
    known = join_as_of(records, "loaded_at", readings.dropDuplicates(["reading_id"]), READING_ORDER, ["area_code", "year"])
    named = known.withColumnsRenamed(KEY_NAMES | INDICATOR_NAMES | {"value": "Value"})
    return named.select(
        "record_id", *KEY_NAMES.values(), "Value", "loaded_at", "reading_id", "published_at", *PANEL_INDICATORS
    )


def _plain_name(column: str):
    """A name as compared: lower case, without outer white space."""
    return F.lower(trimmed(F.coalesce(column, F.lit(""))))


def match_unknown_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record with an unregistered area code, the registered area with the closest name.

    ``distance`` counts the edits between the names, whose case and outer white space do
    not matter.  Of several areas as close (``candidates``) one in the record's region
    wins, then the smallest code.
    """
    work_root(spark)
    areas = load(spark, data_dir, "areas").select("area_code", "area_name", "region_code")
    records = load(spark, data_dir, "death_records").select("record_id", "area_code", "area_name", "region_code")
    unknown = records.join(areas, "area_code", "left_anti").dropDuplicates(["record_id"]).withColumn("name", _plain_name("area_name"))
    register = areas.withColumn("known_name", _plain_name("area_name"))
    names = unknown.select("name").distinct().checkpoint()
    pairs = closest_names(names, register.select("known_name").distinct()).checkpoint()

    close = pairs.join(register, "known_name")
    match = F.min(F.struct("area_code", "area_name"))
    anywhere = close.groupBy("name", "distance").agg(F.count(F.lit(1)).alias("candidates"), match.alias("first"))
    in_region = close.groupBy("name", "region_code").agg(match.alias("regional"))
    found = unknown.join(anywhere, "name", "left").join(in_region, ["name", "region_code"], "left")
    matched = F.coalesce("regional", "first")
    return found.select(
        "record_id",
        F.col("area_code").alias("Area_Code"),
        F.col("area_name").alias("delivered_name"),
        F.col("region_code").alias("Region_Code"),
        matched["area_code"].alias("matched_area_code"),
        matched["area_name"].alias("matched_name"),
        "distance",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
    )
