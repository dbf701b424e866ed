"""The yearly panel: one row per area and year of deaths beside indicators.

Raw death records are long (area x year x cause x metric x sex, with copies
and revisions); indicator readings are wide but republished.  The panel keeps
the current version of each figure, takes smoking-attributable all-cause
deaths for each sex, widens them to male, female and total columns, and joins
the area's current indicator reading for the same year.

Plan shape (see ``explain``): the year, metric, cause-type and sex filters are
pushed into the Parquet scan of ``death_records``; version choice and the
male/female widening happen in one hash aggregation per (area, year),
partially aggregated before its shuffle; current readings are one more
aggregation; the two meet in an equi-join on (area, year), which adaptive
execution turns into a broadcast join when the readings side is measured
small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashpanel.functions import row_total, strict_int
from ashpanel.operators.columns import filter_equals, filter_range
from ashpanel.operators.versions import latest_per_key, latest_pivot
from ashpanel.sources import load
from ashpanel.sources.tables import INDICATOR_COLUMNS
from ashpanel.storage import table_location, write_run_table

# Natural key of a published figure; a null sex (both sexes) is a key value of its own.
NATURAL_KEY = ["area_code", "year", "icd10_code", "diagnosis_type", "metric", "sex"]
# Output names of the natural key columns.
KEY_NAMES = {
    "area_code": "Area_Code",
    "year": "Year",
    "icd10_code": "ICD10_Code",
    "diagnosis_type": "Diagnosis_Type",
    "metric": "Metric",
    "sex": "Sex",
}
# Latest load wins; ties go to the larger record id.
RECORD_ORDER = ["loaded_at", "record_id"]
# Latest publication wins; ties go to the larger reading id.
READING_ORDER = ["published_at", "reading_id"]

ATTRIBUTABLE = "Attributable number"
OBSERVED = "Observed number"
PROPORTION = "Attributable proportion"
ALL_DEATHS = "All deaths"
MALE, FEMALE = "Male", "Female"
PANEL_FIRST_YEAR, PANEL_LAST_YEAR = 2004, 2014

# Indicator columns under their delivered header names, spaces replaced by underscores.
INDICATOR_NAMES = {
    "tobacco_price_index": "Tobacco_Price_Index",
    "retail_prices_index": "Retail_Prices_Index",
    "tobacco_price_index_relative_to_retail_price_index": "Tobacco_Price_Index_Relative_to_Retail_Price_Index",
    "real_households_disposable_income": "Real_Households_Disposable_Income",
    "affordability_of_tobacco_index": "Affordability_of_Tobacco_Index",
    "household_expenditure_on_tobacco": "Household_Expenditure_on_Tobacco",
    "household_expenditure_total": "Household_Expenditure_Total",
    "expenditure_on_tobacco_as_a_percentage_of_expenditure": "Expenditure_on_Tobacco_as_a_Percentage_of_Expenditure",
}
# The panel keeps the first seven indicators; the percentage share is dropped.
PANEL_INDICATORS = [INDICATOR_NAMES[c] for c in INDICATOR_COLUMNS[:7]]
MALE_DEATHS, FEMALE_DEATHS, TOTAL_DEATHS = (
    "Number_of_Male_Deaths",
    "Number_of_Female_Deaths",
    "Total_Number_of_Deaths",
)
PANEL_COLUMNS = ["Area_Code", "Year", MALE_DEATHS, FEMALE_DEATHS, TOTAL_DEATHS, *PANEL_INDICATORS]
# Model features, in order: the year, then the seven panel indicators.
FEATURES = ["Year", *PANEL_INDICATORS]


def current_records(
    records: DataFrame, carry: tuple[str, ...] = ("value",), versions: bool = False
) -> DataFrame:
    """Current version of every published figure (per natural key)."""
    return latest_per_key(
        records, NATURAL_KEY, RECORD_ORDER, carry=carry, versions_of="record_id" if versions else None
    )


def current_readings(
    readings: DataFrame, versions: bool = False, columns: list[str] | tuple[str, ...] = tuple(INDICATOR_COLUMNS)
) -> DataFrame:
    """Current indicator reading per (area, year), nulls kept (a later null still wins).

    ``columns`` limits the indicators carried, so the scan reads only those.
    """
    return latest_per_key(
        readings,
        ["area_code", "year"],
        READING_ORDER,
        carry=list(columns),
        versions_of="reading_id" if versions else None,
    )


def panel_from(
    records: DataFrame, readings: DataFrame, first_year: int = PANEL_FIRST_YEAR, last_year: int = PANEL_LAST_YEAR
) -> DataFrame:
    """Build the panel plan of some years from the two raw tables (nothing is executed)."""
    measure = filter_equals(
        filter_range(records, "year", first_year, last_year),
        {"metric": ATTRIBUTABLE, "diagnosis_type": ALL_DEATHS},
    )
    # an area's year has one figure per sex, whatever cause code a revision carries;
    # parsing before the version choice is equivalent (the parse depends only on
    # the chosen row) and keeps the aggregation buffer fixed-width, so Spark can
    # hash-aggregate instead of sorting
    deaths = latest_pivot(
        measure.withColumn("deaths", strict_int("value")),
        ["area_code", "year"],
        "sex",
        {MALE: MALE_DEATHS, FEMALE: FEMALE_DEATHS},
        RECORD_ORDER,
        "deaths",
    ).filter(F.col(f"_has_{MALE_DEATHS}") & F.col(f"_has_{FEMALE_DEATHS}"))
    deaths = deaths.select("area_code", "year", MALE_DEATHS, FEMALE_DEATHS)
    readings_now = current_readings(
        filter_range(readings, "year", first_year, last_year), columns=INDICATOR_COLUMNS[:7]
    )
    joined = deaths.join(readings_now, ["area_code", "year"], "inner")
    return joined.select(
        F.col("area_code").alias("Area_Code"),
        F.col("year").alias("Year"),
        F.col(MALE_DEATHS),
        F.col(FEMALE_DEATHS),
        row_total(MALE_DEATHS, FEMALE_DEATHS).alias(TOTAL_DEATHS),
        *[F.col(c).alias(INDICATOR_NAMES[c]) for c in INDICATOR_COLUMNS[:7]],
    )


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel as a lazy plan over the tables in ``data_dir``."""
    return panel_from(load(spark, data_dir, "death_records"), load(spark, data_dir, "indicator_readings"))


def yearly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel and write it as a table; returns the written table.

    The table goes to a new run folder under the session's checkpoint folder,
    so downstream jobs can start from files instead of re-running the joins.
    """
    location = table_location(spark, "yearly_panel", data_dir)
    return write_run_table(build_panel(spark, data_dir), location)


def complete_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with no missing value in any of the twelve columns."""
    return build_panel(spark, data_dir).na.drop("any")


def load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count after each cleaning step, from raw records to the complete panel.

    Record-side counts come from one pass over the distinct natural keys and
    one over the raw records; readings likewise.  The panel counts reuse the
    panel plan.  Results are unioned into one small table.
    """
    records = load(spark, data_dir, "death_records")
    readings = load(spark, data_dir, "indicator_readings")

    raw = records.agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_distinct("record_id").alias("distinct_records"),
    )
    # every stage condition is on key columns, so counting distinct natural
    # keys (a hash aggregation) is enough; the latest row itself is not needed
    current = records.select(*NATURAL_KEY).distinct()
    in_years = F.col("year").between(PANEL_FIRST_YEAR, PANEL_LAST_YEAR)
    measure = in_years & (F.col("metric") == ATTRIBUTABLE) & (F.col("diagnosis_type") == ALL_DEATHS)
    staged = current.agg(
        F.count(F.lit(1)).alias("current_records"),
        F.count_if(in_years).alias("panel_years"),
        F.count_if(measure).alias("panel_measure"),
        F.count_if(measure & (F.col("sex") == MALE)).alias("male"),
        F.count_if(measure & (F.col("sex") == FEMALE)).alias("female"),
    )
    reading_counts = readings.agg(
        F.count(F.lit(1)).alias("raw_readings"),
        F.count_distinct("area_code", "year").alias("current_readings"),
    )
    panel = panel_from(records, readings)
    complete = F.lit(True)
    for c in panel.columns:
        complete = complete & F.col(c).isNotNull()
    panel_counts = panel.agg(F.count(F.lit(1)).alias("panel"), F.count_if(complete).alias("panel_complete"))

    def stages(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "stage", "rows")

    parts = [stages(raw), stages(staged), stages(reading_counts), stages(panel_counts)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("rows").cast("long"))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered area: expected panel years, years reaching the panel, complete years."""
    areas = load(spark, data_dir, "areas").select("area_code", "region_code", "first_year")
    panel = build_panel(spark, data_dir)
    complete = F.lit(True)
    for c in PANEL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    per_area = panel.groupBy(F.col("Area_Code").alias("area_code")).agg(
        F.count(F.lit(1)).cast("int").alias("panel_years"),
        F.count_if(complete).cast("int").alias("complete_years"),
    )
    start = F.greatest(F.col("first_year"), F.lit(PANEL_FIRST_YEAR))
    expected = F.greatest(F.lit(PANEL_LAST_YEAR) - start + 1, F.lit(0)).cast("int")
    out = areas.join(per_area, "area_code", "left").select(
        "area_code",
        "region_code",
        expected.alias("expected_years"),
        F.coalesce("panel_years", F.lit(0)).cast("int").alias("panel_years"),
        F.coalesce("complete_years", F.lit(0)).cast("int").alias("complete_years"),
    )
    return out.withColumn(
        "coverage", F.try_divide(F.col("panel_years").cast("double"), F.col("expected_years").cast("double"))
    )
