"""Ingest jobs: raw deliveries to typed clean tables plus quarantines.

Each ingest validates every row and writes two tables side by side in a new run
folder: ``outcome=quarantine`` (rows that fail, with the raw text and a reason)
and ``outcome=clean`` (rows that pass, typed).  One partitioned write fills both,
so the rows are read and checked once.  A run that is whole holds ``_SUCCESS``.
The clean table is returned as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashpanel.functions import trimmed
from ashpanel.operators.copies import drop_copies
from ashpanel.plans.panel import ATTRIBUTABLE, FEMALE, INDICATOR_NAMES, MALE, OBSERVED, PROPORTION
from ashpanel.sources import load
from ashpanel.sources.tables import INDICATOR_COLUMNS
from ashpanel.sources.uploads import infer_upload_schema, parse_typed_lines
from ashpanel.storage import run_id, table_location, unsorted_parts

# A decimal figure with an optional minus sign; negative figures are rejected separately.
FIGURE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
METRICS = [ATTRIBUTABLE, OBSERVED, PROPORTION]

# Spellings of a sex that repair understands, in lower case.
SEX_SPELLINGS = {MALE: ["male", "males", "m"], FEMALE: ["female", "females", "f"]}
# Whole digits grouped in threes by commas.
GROUPED_FIGURE_PATTERN = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$"

CLEAN_RECORD_COLUMNS = {
    "record_id": "record_id",
    "area_code": "Area_Code",
    "area_name": "Area_Name",
    "region_code": "Region_Code",
    "year": "Year",
    "icd10_code": "ICD10_Code",
    "icd10_diagnosis": "ICD10_Diagnosis",
    "diagnosis_type": "Diagnosis_Type",
    "metric": "Metric",
    "sex": "Sex",
    "value": "Value",
    "batch_id": "batch_id",
    "loaded_at": "loaded_at",
}


def validate_records(records: DataFrame) -> DataFrame:
    """One row per record id with its parsed value and a failure ``reason`` (null if valid)."""
    rows = drop_copies(records, "record_id")
    text = trimmed("value")
    number = F.when(text.rlike(FIGURE_PATTERN), text.try_cast("double"))
    reason = (
        F.when(F.col("sex").isNotNull() & ~F.col("sex").isin(MALE, FEMALE), F.lit("bad_sex"))
        .when(~F.coalesce(F.col("metric").isin(*METRICS), F.lit(False)), F.lit("bad_metric"))
        .when(number.isNull(), F.lit("value_not_a_number"))
        .when(number < 0, F.lit("value_negative"))
        .when((F.col("metric") == PROPORTION) & (number > 1), F.lit("proportion_above_one"))
    )
    return rows.withColumn("parsed_value", number).withColumn("reason", reason)


def write_outcomes(df: DataFrame, location: str, clean_cols: list, quarantine_cols: list) -> DataFrame:
    """Write quarantined and clean rows as two tables side by side; return the clean one."""
    run = f"{location}/run={run_id()}"
    rows = df.select(*dict.fromkeys([*clean_cols, *quarantine_cols]))
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    with unsorted_parts(df.sparkSession, 2):
        rows.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(run)
    # with its schema declared, a run without a clean row reads as an empty table
    schema = rows.withColumn("outcome", F.lit("clean")).schema
    return df.sparkSession.read.schema(schema).parquet(run).where("outcome = 'clean'").select(*clean_cols)


def _clean_names(checked: DataFrame) -> DataFrame:
    """Validated records under the clean table's names, the parsed figure as ``Value``."""
    named = checked.withColumnsRenamed({src: dst for src, dst in CLEAN_RECORD_COLUMNS.items() if src != "value"})
    return named.withColumnRenamed("value", "raw_value").withColumnRenamed("parsed_value", "Value")


def ingest_death_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered record; write clean and quarantine tables; return the clean one."""
    records = load(spark, data_dir, "death_records").select(*CLEAN_RECORD_COLUMNS)
    clean_cols = list(CLEAN_RECORD_COLUMNS.values())
    quarantine_cols = ["record_id", "raw_value", "reason", "batch_id", "loaded_at"]
    location = table_location(spark, "ingest_death_records", data_dir)
    return write_outcomes(_clean_names(validate_records(records)), location, clean_cols, quarantine_cols)


def repair_records(records: DataFrame) -> DataFrame:
    """Records with misspelt sexes and grouped digits put right, and what was repaired.

    Adds ``delivered_sex`` and ``delivered_value``, the texts before repair, and the
    booleans ``sex_repaired`` and ``value_repaired``.  A record that is valid as
    delivered has nothing to repair and stays as it is.
    """
    spelt = F.lower(trimmed("sex"))
    sex = F.col("sex")
    for name, spellings in SEX_SPELLINGS.items():
        sex = F.when(spelt.isin(spellings), F.lit(name)).otherwise(sex)
    figure = trimmed("value")
    value = F.when(figure.rlike(GROUPED_FIGURE_PATTERN), F.replace(figure, F.lit(","))).otherwise(F.col("value"))
    repaired = records.withColumns({"delivered_sex": F.col("sex"), "delivered_value": F.col("value"), "sex": sex, "value": value})
    return repaired.withColumns(
        {
            "sex_repaired": ~F.col("sex").eqNullSafe(F.col("delivered_sex")),
            "value_repaired": ~F.col("value").eqNullSafe(F.col("delivered_value")),
        }
    )


def repair_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that pass validation only after repair, with what was repaired.

    This writes a new clean table, which holds the repaired records beside those that
    were valid as delivered, and a quarantine of what still fails, with the reason.
    """
    records = repair_records(load(spark, data_dir, "death_records").select(*CLEAN_RECORD_COLUMNS))
    clean_cols = [*CLEAN_RECORD_COLUMNS.values(), "sex_repaired", "value_repaired"]
    quarantine_cols = ["record_id", "delivered_sex", "delivered_value", "reason", "batch_id", "loaded_at"]
    location = table_location(spark, "repaired_death_records", data_dir)
    clean = write_outcomes(_clean_names(validate_records(records)), location, clean_cols, quarantine_cols)
    return clean.where("sex_repaired OR value_repaired")


UPLOAD_COLUMNS = ["Year", *[INDICATOR_NAMES[c] for c in INDICATOR_COLUMNS]]


def ingest_indicator_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded indicator files into typed yearly rows; quarantine bad lines."""
    lines = load(spark, data_dir, "indicator_uploads")
    return ingest_upload_lines(lines, table_location(spark, "ingest_indicator_uploads", data_dir))


def ingest_upload_lines(lines: DataFrame, location: str) -> DataFrame:
    """Type the lines of whole files into clean and quarantine tables; return the clean one."""
    parsed = parse_typed_lines(lines, UPLOAD_COLUMNS).withColumnRenamed("line", "text")
    clean_cols = ["upload_id", "line_no", "area_code", "received_at", *UPLOAD_COLUMNS]
    return write_outcomes(parsed, location, clean_cols, ["upload_id", "line_no", "text", "reason"])


def upload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and inferred types of every uploaded file."""
    return infer_upload_schema(load(spark, data_dir, "indicator_uploads"))
