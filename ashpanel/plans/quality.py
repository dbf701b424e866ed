"""Data-quality audits of the deliveries: counts, spellings, orphans, lateness.

Audits that look for rare problems filter first and de-duplicate after, so
the expensive shuffle only ever sees the (few) problem rows.  Lookups against
the small registers (areas, batches) are equi-joins that Spark broadcasts
when the register's measured size is under the broadcast threshold, and
shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashpanel.functions import is_missing, trimmed
from ashpanel.operators.stats import null_counts as null_count_table
from ashpanel.operators.stats import value_counts
from ashpanel.plans.panel import ALL_DEATHS, ATTRIBUTABLE, FEMALE, MALE, NATURAL_KEY
from ashpanel.sources import load


def diagnosis_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per diagnosis type (exact text), largest first, with a tie-sharing rank.

    The rank window runs over the aggregated counts, one row per distinct
    type, never over the records themselves.
    """
    counts = value_counts(load(spark, data_dir, "death_records"), "diagnosis_type")
    order = Window.orderBy(F.col("rows").desc())
    return counts.select(
        F.col("diagnosis_type").alias("Diagnosis_Type"),
        "rows",
        F.rank().over(order).cast("int").alias("rank"),
    )


def diagnosis_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosis type's percentage of rows, rounded half up to two decimals.

    The rounding is done in integer arithmetic (no intermediate rounding):
    ``floor((20000 * rows + total) / (2 * total))`` hundredths of a percent.
    """
    counts = value_counts(load(spark, data_dir, "death_records"), "diagnosis_type")
    total = F.sum("rows").over(Window.partitionBy())
    hundredths = F.floor((F.col("rows") * 20000 + total) / (total * 2))
    return counts.select(
        F.col("diagnosis_type").alias("Diagnosis_Type"),
        "rows",
        (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)").alias("share_pct"),
    )


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids delivered more than once, with their number of copies."""
    records = load(spark, data_dir, "death_records")
    return (
        records.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("batch_id").alias("batch_id"), F.max("loaded_at").alias("loaded_at"))
        .filter(F.col("copies") > 1)
    )


def first_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five records with the smallest ids that hold a null, nullable columns only.

    ``orderBy().limit()`` plans as a top-k: each partition keeps its five
    smallest and only those are merged.
    """
    records = load(spark, data_dir, "death_records")
    nullable = ["region_code", "sex", "value", "note"]
    any_null = F.lit(False)
    for c in nullable:
        any_null = any_null | F.col(c).isNull()
    return (
        records.filter(any_null)
        .orderBy("record_id")
        .limit(5)
        .select(
            "record_id",
            F.col("region_code").alias("Region_Code"),
            F.col("sex").alias("Sex"),
            F.col("value").alias("Value"),
            "note",
        )
    )


def missing_sex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, all-cause attributable records whose sex is missing (null, '' or NaN)."""
    records = load(spark, data_dir, "death_records").filter(
        (F.col("metric") == ATTRIBUTABLE) & (F.col("diagnosis_type") == ALL_DEATHS)
    )
    return records.groupBy(F.col("year").alias("Year")).agg(
        F.count_if(is_missing("sex")).alias("missing"),
        F.count_if(F.col("sex").isNull()).alias("null_only"),
        F.count_if(F.col("sex") == "").alias("blank_only"),
        F.count(F.lit(1)).alias("total"),
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the raw records and readings; columns without nulls omitted."""
    return null_count_table(load(spark, data_dir, "death_records"), "death_records").unionByName(
        null_count_table(load(spark, data_dir, "indicator_readings"), "indicator_readings")
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose area is not registered, or whose region disagrees with the register."""
    records = load(spark, data_dir, "death_records").select("record_id", "area_code", "region_code")
    areas = load(spark, data_dir, "areas").select("area_code", F.col("region_code").alias("register_region"))
    joined = records.join(areas, "area_code", "left")
    registered = F.col("register_region").isNotNull()
    problem = (
        F.when(~registered, F.lit("unknown_area"))
        .when(F.col("region_code").isNotNull() & (F.col("region_code") != F.col("register_region")), F.lit("region_mismatch"))
    )
    flagged = joined.withColumn("problem", problem).filter(F.col("problem").isNotNull())
    return flagged.dropDuplicates(["record_id"]).select(
        "record_id",
        F.col("area_code").alias("Area_Code"),
        F.col("region_code").alias("Region_Code"),
        "register_region",
        "problem",
    )


def area_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered area names that differ from the register's name for the same code."""
    pairs = load(spark, data_dir, "death_records").groupBy("area_code", "area_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    areas = load(spark, data_dir, "areas").select("area_code", F.col("area_name").alias("register_name"))
    joined = pairs.join(areas, "area_code", "inner").filter(F.col("area_name") != F.col("register_name"))
    folded = F.lower(trimmed("area_name")) == F.lower(trimmed("register_name"))
    return joined.select(
        F.col("area_code").alias("Area_Code"),
        F.col("area_name").alias("delivered_name"),
        "register_name",
        "rows",
        folded.alias("same_when_folded"),
    )


def late_record_rows(records: DataFrame) -> DataFrame:
    """Records loaded on or after 1 January of year + 2, with the delay in whole days.

    The delay counts from 1 January of year + 1 at midnight; because that is
    a midnight, whole days elapsed equal the calendar-date difference.
    """
    year_end = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    late_from = F.make_date(F.col("year") + 2, F.lit(1), F.lit(1))
    late = records.filter(F.to_date("loaded_at") >= late_from)
    return late.select(
        "record_id",
        F.col("area_code").alias("Area_Code"),
        F.col("year").alias("Year"),
        F.col("metric").alias("Metric"),
        "loaded_at",
        F.datediff(F.to_date("loaded_at"), year_end).cast("int").alias("delay_days"),
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records loaded more than a year after the end of the year they describe."""
    records = load(spark, data_dir, "death_records")
    return late_record_rows(records).dropDuplicates(["record_id"])


def sex_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stray spellings of sex: any non-null value other than exactly 'Male' or 'Female'."""
    records = load(spark, data_dir, "death_records").filter(
        F.col("sex").isNotNull() & ~F.col("sex").isin(MALE, FEMALE)
    )
    return records.groupBy(F.col("sex").alias("Sex")).agg(F.count(F.lit(1)).alias("rows")).select(
        "Sex", F.lower(trimmed("Sex")).alias("folded"), "rows"
    )


def indicator_gap_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years without any reading inside each area's first-to-last published range."""
    readings = load(spark, data_dir, "indicator_readings").select("area_code", "year")
    span = readings.groupBy("area_code").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    expected = span.select("area_code", F.explode(F.sequence("lo", "hi")).alias("year"))
    present = readings.distinct()
    return expected.join(present, ["area_code", "year"], "left_anti").select(
        F.col("area_code").alias("Area_Code"), F.col("year").alias("Year")
    )


def batch_delivery_counts(records: DataFrame) -> DataFrame:
    """Rows and distinct record ids delivered per batch."""
    return records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_distinct("record_id").alias("distinct_records"),
    )


def validate_delivery_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's declared row count against the rows actually delivered."""
    batches = load(spark, data_dir, "delivery_batches")
    counts = batch_delivery_counts(load(spark, data_dir, "death_records"))
    joined = batches.join(counts, "batch_id", "left")
    delivered = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("long")
    return joined.select(
        "batch_id",
        "source_file",
        "status",
        "declared_rows",
        delivered.alias("delivered_rows"),
        F.coalesce(F.col("distinct_records"), F.lit(0)).cast("long").alias("distinct_records"),
        (F.col("declared_rows") == delivered).alias("matches"),
    )


def approx_distinct_keys_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct natural keys and exact rows, per region.

    HyperLogLog++ sketches (relative error 1%) are built per partition and
    merged, so the cost is one pass with no shuffle of the keys themselves.
    """
    records = load(spark, data_dir, "death_records")
    key = F.struct(*[F.col(c) for c in NATURAL_KEY])
    return records.groupBy(F.col("region_code").alias("Region_Code")).agg(
        F.approx_count_distinct(key, 0.01).alias("distinct_keys"),
        F.count(F.lit(1)).alias("rows"),
    )
