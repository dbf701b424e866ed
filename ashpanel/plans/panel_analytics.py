"""Analyses of the yearly panel: rates, ranks, changes, bands, correlations.

Every job starts from the lazy panel plan (``panel.build_panel``) so Spark
optimises the whole chain at once: filters and column pruning reach the
Parquet scans, and each analysis adds at most one shuffle of the (small)
panel.  Windows are always partitioned by a panel key (area, or region and
year), never over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashpanel.operators.stats import correlation_matrix, pair_count, pearson, target_correlations
from ashpanel.plans.panel import (
    FEMALE_DEATHS,
    MALE_DEATHS,
    PANEL_COLUMNS,
    PANEL_FIRST_YEAR,
    PANEL_LAST_YEAR,
    TOTAL_DEATHS,
    build_panel,
    current_readings,
    panel_from,
)
from ashpanel.sources import load

TOP_AREAS = 10


def _with_region(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    areas = load(spark, data_dir, "areas").select(F.col("area_code").alias("Area_Code"), "region_code")
    return build_panel(spark, data_dir).join(areas, "Area_Code", how)


def affordability_band_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deaths and male share of panel rows, by ten-point affordability band."""
    panel = build_panel(spark, data_dir)
    band = (F.floor(F.col("Affordability_of_Tobacco_Index") / 10) * 10).cast("int")
    share = F.when(
        F.col(MALE_DEATHS).isNotNull() & F.col(FEMALE_DEATHS).isNotNull() & (F.col(TOTAL_DEATHS) > 0),
        F.col(MALE_DEATHS) / F.col(TOTAL_DEATHS),
    )
    return panel.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(TOTAL_DEATHS).alias("mean_deaths"),
        F.avg(share).alias("mean_male_share"),
    )


def approx_death_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of area totals per year, from mergeable quantile sketches.

    ``percentile_approx`` keeps a small sketch per partition and merges them,
    so no year's rows are ever sorted in one task; each answer is an actual
    total whose rank is within 1/10000 of the target rank.
    """
    panel = build_panel(spark, data_dir).filter(F.col(TOTAL_DEATHS).isNotNull())
    q = F.percentile_approx(TOTAL_DEATHS, [0.25, 0.5, 0.75], 10000)
    return panel.groupBy("Year").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "Year",
        "n",
        F.col("q")[0].cast("long").alias("q1"),
        F.col("q")[1].cast("long").alias("median"),
        F.col("q")[2].cast("long").alias("q3"),
    )


def deaths_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributable deaths per 100,000 residents, per panel area and year."""
    areas = load(spark, data_dir, "areas").select(F.col("area_code").alias("Area_Code"), "population")
    panel = build_panel(spark, data_dir).join(areas, "Area_Code", "inner")
    rate = F.try_divide(F.col(TOTAL_DEATHS).cast("double") * 100000.0, F.col("population").cast("double"))
    return panel.select("Area_Code", "Year", TOTAL_DEATHS, "population", rate.alias("rate"))


def deaths_rank_within_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each area's total within its region and year (ties share the smallest rank).

    The distinct totals are ranked, not the areas, and the rank is joined back, so a
    large region's areas are never sorted in one task.
    """
    panel = _with_region(spark, data_dir, "inner").select("region_code", "Year", "Area_Code", TOTAL_DEATHS)
    group = Window.partitionBy("region_code", "Year")
    above = group.orderBy(F.col("total").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    totals = panel.groupBy("region_code", "Year", F.col(TOTAL_DEATHS).alias("total")).agg(F.count(F.lit(1)).alias("areas"))
    totals = totals.select(
        F.col("region_code").alias("r"),
        F.col("Year").alias("y"),
        "total",
        F.when(F.col("total").isNotNull(), F.coalesce(F.sum("areas").over(above), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum("areas").over(group).alias("areas_in_group"),
    )
    same = F.col("region_code").eqNullSafe(F.col("r")) & (F.col("Year") == F.col("y")) & F.col(TOTAL_DEATHS).eqNullSafe(F.col("total"))
    return panel.join(totals, same).select("region_code", "Year", "Area_Code", TOTAL_DEATHS, "rank", "areas_in_group")


def deaths_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in an area's total from its panel row of the previous calendar year.

    A lag over the area's rows ordered by year, accepted only when that row is
    exactly one year earlier, so gaps are not bridged.
    """
    panel = build_panel(spark, data_dir).select("Area_Code", "Year", F.col(TOTAL_DEATHS).alias("total"))
    by_area = Window.partitionBy("Area_Code").orderBy("Year")
    prev_year = F.lag("Year").over(by_area)
    prev_total = F.when(prev_year == F.col("Year") - 1, F.lag("total").over(by_area))
    out = panel.withColumn("previous_total", prev_total)
    change = F.col("total") - F.col("previous_total")
    return out.select(
        "Area_Code",
        "Year",
        "total",
        "previous_total",
        change.alias("change"),
        F.try_divide(change.cast("double") * 100.0, F.col("previous_total").cast("double")).alias("pct_change"),
    )


def lagged_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows beside the area's previous-year price and affordability readings.

    The previous year's reading is looked up among all current readings, so
    it is found even when that year did not make it into the panel.
    """
    records = load(spark, data_dir, "death_records")
    readings = load(spark, data_dir, "indicator_readings")
    panel = panel_from(records, readings)
    previous = current_readings(
        readings.filter(F.col("year").between(PANEL_FIRST_YEAR - 1, PANEL_LAST_YEAR - 1))
    ).select(
        F.col("area_code").alias("Area_Code"),
        (F.col("year") + 1).alias("Year"),
        F.col("tobacco_price_index").alias("previous_price"),
        F.col("affordability_of_tobacco_index").alias("previous_affordability"),
    )
    return panel.join(previous, ["Area_Code", "Year"], "left").select(
        "Area_Code",
        "Year",
        TOTAL_DEATHS,
        "Tobacco_Price_Index",
        "previous_price",
        "Affordability_of_Tobacco_Index",
        "previous_affordability",
    )


def sex_ratio_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male to female attributable deaths over all panel areas, per year."""
    panel = build_panel(spark, data_dir).filter(
        F.col(MALE_DEATHS).isNotNull() & F.col(FEMALE_DEATHS).isNotNull()
    )
    out = panel.groupBy("Year").agg(
        F.sum(F.col(MALE_DEATHS).cast("long")).alias("male"),
        F.sum(F.col(FEMALE_DEATHS).cast("long")).alias("female"),
        F.count(F.lit(1)).alias("areas"),
    )
    return out.select(
        "Year",
        "male",
        "female",
        F.try_divide(F.col("male").cast("double"), F.col("female").cast("double")).alias("ratio"),
        "areas",
    )


def panel_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the eleven numeric panel columns, in one pass."""
    return correlation_matrix(build_panel(spark, data_dir), PANEL_COLUMNS[1:])


def target_correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of total deaths with every numeric panel column, itself included."""
    return target_correlations(build_panel(spark, data_dir), TOTAL_DEATHS, PANEL_COLUMNS[1:])


def price_death_correlation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation across areas of total deaths and the tobacco price index, per year."""
    panel = build_panel(spark, data_dir)
    return panel.groupBy("Year").agg(
        pair_count(TOTAL_DEATHS, "Tobacco_Price_Index").alias("pairs"),
        pearson(TOTAL_DEATHS, "Tobacco_Price_Index").alias("correlation"),
    )


def top_areas_by_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten areas with the most deaths per year (ties by area code).

    ``row_number() <= 10`` over a per-year window lets Spark insert a partial
    group limit before the shuffle, so each partition sends at most ten rows
    per year.
    """
    panel = build_panel(spark, data_dir).filter(F.col(TOTAL_DEATHS).isNotNull())
    order = Window.partitionBy("Year").orderBy(F.col(TOTAL_DEATHS).desc(), F.col("Area_Code").asc())
    ranked = panel.select("Year", "Area_Code", TOTAL_DEATHS, F.row_number().over(order).alias("rank"))
    return ranked.filter(F.col("rank") <= TOP_AREAS).select(
        "Year", F.col("rank").cast("int").alias("rank"), "Area_Code", TOTAL_DEATHS
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total deaths by region and year, with region subtotals and a grand total."""
    panel = _with_region(spark, data_dir, "left")
    out = panel.rollup("region_code", "Year").agg(
        F.grouping_id().alias("_level"),
        F.sum(TOTAL_DEATHS).alias("total_deaths"),
        F.count_distinct("Area_Code").alias("areas"),
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("region_year"))
        .when(F.col("_level") == 1, F.lit("region"))
        .otherwise(F.lit("all"))
    )
    return out.select(level.alias("level"), "region_code", "Year", "total_deaths", "areas")


def country_year_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributable deaths and deaths per 100,000 residents by country and year.

    Panel rows take their area's population and region from the area
    register and the region's country from the region register (inner
    joins; both registers are small and broadcast on their measured size).
    ``total_deaths`` sums every non-null total; the rate uses only rows with
    both a total and a population, so areas without a population do not
    dilute it.
    """
    areas = load(spark, data_dir, "areas").select(
        F.col("area_code").alias("Area_Code"), "region_code", "population"
    )
    regions = load(spark, data_dir, "regions").select("region_code", F.col("country_name").alias("Country_Name"))
    rows = build_panel(spark, data_dir).join(areas, "Area_Code", "inner").join(regions, "region_code", "inner")
    both = F.col(TOTAL_DEATHS).isNotNull() & F.col("population").isNotNull()
    out = rows.groupBy("Country_Name", "Year").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum(TOTAL_DEATHS).alias("total_deaths"),
        F.sum(F.when(both, F.col(TOTAL_DEATHS))).alias("_rated_deaths"),
        F.sum(F.when(both, F.col("population"))).alias("population"),
    )
    rate = F.try_divide(F.col("_rated_deaths").cast("double") * 100000.0, F.col("population").cast("double"))
    return out.select("Country_Name", "Year", "areas", "total_deaths", "population", rate.alias("rate_per_100k"))
