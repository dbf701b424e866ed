"""What differs, what failed and what can be estimated: jobs that follow up on the ingests and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashpanel.operators.columns import select_by_type
from ashpanel.operators.regression import PREDICTION, fit_linear, with_vector
from ashpanel.plans.ingest import CLEAN_RECORD_COLUMNS, METRICS, UPLOAD_COLUMNS, validate_records
from ashpanel.plans.models import model_rows
from ashpanel.plans.panel import (
    FEATURES,
    FEMALE,
    FEMALE_DEATHS,
    INDICATOR_NAMES,
    MALE,
    MALE_DEATHS,
    READING_ORDER,
    TOTAL_DEATHS,
    build_panel,
    current_readings,
)
from ashpanel.sources import load
from ashpanel.sources.uploads import parse_typed_lines


def indicator_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator value that a later publication of the same area and year changed."""
    readings = load(spark, data_dir, "indicator_readings").distinct()
    indicators = [c for c in select_by_type(readings, ["int"]).columns if c != "year"]
    publications = Window.partitionBy("area_code", "year").orderBy(*READING_ORDER)
    before = F.lag(F.struct(F.lit(1).alias("seen"), *indicators)).over(publications)
    later = readings.withColumn("before", before).where("before IS NOT NULL")
    cells = [F.struct(F.lit(INDICATOR_NAMES[c]).alias("indicator"), F.col("before")[c].alias("old_value"), F.col(c).alias("new_value")) for c in indicators]
    values = later.select("reading_id", "area_code", "year", "published_at", F.inline(F.array(*cells)))
    changed = values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    change = F.col("new_value").cast("long") - F.col("old_value")
    return changed.select(
        "reading_id", F.col("area_code").alias("Area_Code"), F.col("year").alias("Year"), "indicator", "old_value", "new_value",
        change.alias("change"), "published_at",
    )


def indicator_upload_vs_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded indicator values that differ from the published reading of the same area and year."""
    uploaded = parse_typed_lines(load(spark, data_dir, "indicator_uploads"), UPLOAD_COLUMNS).where("reason IS NULL")
    uploaded = uploaded.select("upload_id", "line_no", "area_code", F.col("Year").alias("year"), F.struct(*UPLOAD_COLUMNS[1:]).alias("uploaded_row"))
    both = uploaded.join(current_readings(load(spark, data_dir, "indicator_readings")), ["area_code", "year"])
    cells = [F.struct(F.lit(name).alias("indicator"), F.col("uploaded_row")[name].alias("uploaded"), F.col(c).alias("published")) for c, name in INDICATOR_NAMES.items()]
    values = both.select("upload_id", "line_no", F.col("area_code").alias("Area_Code"), F.col("year").alias("Year"), F.inline(F.array(*cells)))
    differing = values.where(~F.col("uploaded").eqNullSafe(F.col("published")))
    return differing.withColumn("difference", F.col("uploaded").cast("long") - F.col("published"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the record and upload ingests reject, per batch or file and reason."""
    records = validate_records(load(spark, data_dir, "death_records").select(*CLEAN_RECORD_COLUMNS)).where("reason IS NOT NULL")
    record_reason = (
        F.when(~F.coalesce(F.col("metric").isin(*METRICS), F.lit(False)), "metric")
        .when(F.col("sex").isNotNull() & ~F.col("sex").isin(MALE, FEMALE), "sex")
        .when(F.col("parsed_value").isNull(), "value")
        .otherwise("range")
    )
    lines = parse_typed_lines(load(spark, data_dir, "indicator_uploads"), UPLOAD_COLUMNS).where("reason IS NOT NULL")
    line_reason = (
        F.when(F.col("reason") == "no_header", "header")
        .when(F.col("reason") == "field_count", "fields")
        .when(F.col("Year").isNull(), "year")
        .otherwise("indicator")
    )
    rejected = records.select(F.lit("death_records").alias("source"), "batch_id", record_reason.alias("reason")).unionByName(
        lines.select(F.lit("indicator_uploads").alias("source"), F.col("upload_id").alias("batch_id"), line_reason.alias("reason"))
    )
    return rejected.groupBy("source", "batch_id", "reason").agg(F.count(F.lit(1)).alias("failed_rows"))


def estimate_missing_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear fit's estimate for panel rows whose total is missing but whose features are all there."""
    model = fit_linear(model_rows(spark, data_dir))
    rows = build_panel(spark, data_dir).where(F.col(TOTAL_DEATHS).isNull()).na.drop("any", subset=FEATURES)
    scored = model.transform(with_vector(rows.withColumn("features", F.array(*[F.col(c).cast("double") for c in FEATURES]))))
    return scored.select("Area_Code", "Year", MALE_DEATHS, FEMALE_DEATHS, PREDICTION)
