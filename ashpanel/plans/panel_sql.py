"""Plain SQL statements of the panel jobs, for checking the Spark plans.

Each constant is a self-contained query over views named like the input
tables (``death_records``, ``indicator_readings``, ``areas``).  They are
written for DuckDB and compute the same rows as the Spark jobs in
``ashpanel.plans.panel`` and ``ashpanel.plans.panel_analytics`` by the most
direct route (window ranking, self-joins), not the scalable one.
"""

# Strict parse of a figure's text: trimmed decimal number truncated toward zero, else null.
STRICT_INT_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
    "THEN TRY_CAST(regexp_extract(trim({c}), '^[+-]?[0-9]+') AS INTEGER) END"
)


def strict_int_sql(column: str) -> str:
    """The strict figure reading of ``column`` as a DuckDB expression."""
    return STRICT_INT_SQL.format(c=column)


CURRENT_RECORDS_CTE = """
current_records AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY area_code, year, icd10_code, diagnosis_type, metric, sex
      ORDER BY loaded_at DESC, record_id DESC) AS rn
    FROM death_records)
  WHERE rn = 1
)"""

CURRENT_READINGS_CTE = """
current_readings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY area_code, year ORDER BY published_at DESC, reading_id DESC) AS rn
    FROM indicator_readings)
  WHERE rn = 1
)"""

PANEL_CTE = (
    CURRENT_RECORDS_CTE
    + ","
    + CURRENT_READINGS_CTE
    + """,
measure AS (
  SELECT * FROM death_records
  WHERE year BETWEEN 2004 AND 2014 AND metric = 'Attributable number' AND diagnosis_type = 'All deaths'
  QUALIFY row_number() OVER (PARTITION BY area_code, year, sex ORDER BY loaded_at DESC, record_id DESC) = 1
),
male AS (SELECT area_code, year, value FROM measure WHERE sex = 'Male'),
female AS (SELECT area_code, year, value FROM measure WHERE sex = 'Female'),
panel AS (
  SELECT m.area_code AS Area_Code, m.year AS Year,
    """
    + strict_int_sql("m.value")
    + """ AS Number_of_Male_Deaths,
    """
    + strict_int_sql("f.value")
    + """ AS Number_of_Female_Deaths,
    CAST(Number_of_Male_Deaths AS BIGINT) + CAST(Number_of_Female_Deaths AS BIGINT) AS Total_Number_of_Deaths,
    r.tobacco_price_index AS Tobacco_Price_Index,
    r.retail_prices_index AS Retail_Prices_Index,
    r.tobacco_price_index_relative_to_retail_price_index AS Tobacco_Price_Index_Relative_to_Retail_Price_Index,
    r.real_households_disposable_income AS Real_Households_Disposable_Income,
    r.affordability_of_tobacco_index AS Affordability_of_Tobacco_Index,
    r.household_expenditure_on_tobacco AS Household_Expenditure_on_Tobacco,
    r.household_expenditure_total AS Household_Expenditure_Total
  FROM male m
  JOIN female f ON m.area_code = f.area_code AND m.year = f.year
  JOIN current_readings r ON r.area_code = m.area_code AND r.year = m.year
)"""
)

YEARLY_PANEL_SQL = "WITH " + PANEL_CTE + "\nSELECT * FROM panel"

COMPLETE_PANEL_ROWS_SQL = (
    "WITH "
    + PANEL_CTE
    + """
SELECT * FROM panel
WHERE Number_of_Male_Deaths IS NOT NULL AND Number_of_Female_Deaths IS NOT NULL
  AND Total_Number_of_Deaths IS NOT NULL AND Tobacco_Price_Index IS NOT NULL
  AND Retail_Prices_Index IS NOT NULL AND Tobacco_Price_Index_Relative_to_Retail_Price_Index IS NOT NULL
  AND Real_Households_Disposable_Income IS NOT NULL AND Affordability_of_Tobacco_Index IS NOT NULL
  AND Household_Expenditure_on_Tobacco IS NOT NULL AND Household_Expenditure_Total IS NOT NULL"""
)

_PANEL_NUMERIC = [
    "Year",
    "Number_of_Male_Deaths",
    "Number_of_Female_Deaths",
    "Total_Number_of_Deaths",
    "Tobacco_Price_Index",
    "Retail_Prices_Index",
    "Tobacco_Price_Index_Relative_to_Retail_Price_Index",
    "Real_Households_Disposable_Income",
    "Affordability_of_Tobacco_Index",
    "Household_Expenditure_on_Tobacco",
    "Household_Expenditure_Total",
]
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in ["Area_Code", *_PANEL_NUMERIC])


def _corr_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0 "
        f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END"
    )


LOAD_STAGE_COUNTS_SQL = (
    "WITH "
    + PANEL_CTE
    + f"""
SELECT 'raw_records' AS stage, count(*) AS rows FROM death_records
UNION ALL SELECT 'distinct_records', count(DISTINCT record_id) FROM death_records
UNION ALL SELECT 'current_records', count(*) FROM current_records
UNION ALL SELECT 'panel_years', count(*) FROM current_records WHERE year BETWEEN 2004 AND 2014
UNION ALL SELECT 'panel_measure', count(*) FROM measure
UNION ALL SELECT 'male', count(*) FROM measure WHERE sex = 'Male'
UNION ALL SELECT 'female', count(*) FROM measure WHERE sex = 'Female'
UNION ALL SELECT 'raw_readings', count(*) FROM indicator_readings
UNION ALL SELECT 'current_readings', count(*) FROM current_readings
UNION ALL SELECT 'panel', count(*) FROM panel
UNION ALL SELECT 'panel_complete', count(*) FROM panel WHERE {_COMPLETE}"""
)

PANEL_COVERAGE_SQL = (
    "WITH "
    + PANEL_CTE
    + f"""
SELECT a.area_code, a.region_code,
  CAST(greatest(2014 - greatest(a.first_year, 2004) + 1, 0) AS INTEGER) AS expected_years,
  CAST(count(p.Area_Code) AS INTEGER) AS panel_years,
  CAST(count(CASE WHEN {_COMPLETE.replace('Area_Code IS', 'p.Area_Code IS')} THEN 1 END) AS INTEGER) AS complete_years,
  CASE WHEN greatest(2014 - greatest(a.first_year, 2004) + 1, 0) > 0
    THEN count(p.Area_Code)::DOUBLE / greatest(2014 - greatest(a.first_year, 2004) + 1, 0)::DOUBLE END AS coverage
FROM areas a LEFT JOIN panel p ON p.Area_Code = a.area_code
GROUP BY a.area_code, a.region_code, a.first_year"""
)

AFFORDABILITY_BAND_DEATHS_SQL = (
    "WITH "
    + PANEL_CTE
    + """
SELECT CAST(floor(Affordability_of_Tobacco_Index / 10) * 10 AS INTEGER) AS band,
  count(*) AS rows,
  avg(Total_Number_of_Deaths) AS mean_deaths,
  avg(CASE WHEN Number_of_Male_Deaths IS NOT NULL AND Number_of_Female_Deaths IS NOT NULL
           AND Total_Number_of_Deaths > 0
      THEN Number_of_Male_Deaths::DOUBLE / Total_Number_of_Deaths::DOUBLE END) AS mean_male_share
FROM panel GROUP BY 1"""
)

DEATHS_PER_100K_SQL = (
    "WITH "
    + PANEL_CTE
    + """
SELECT p.Area_Code, p.Year, p.Total_Number_of_Deaths, a.population,
  CASE WHEN a.population <> 0
    THEN p.Total_Number_of_Deaths::DOUBLE * 100000.0::DOUBLE / a.population::DOUBLE END AS rate
FROM panel p JOIN areas a ON p.Area_Code = a.area_code"""
)

DEATHS_RANK_WITHIN_REGION_SQL = (
    "WITH "
    + PANEL_CTE
    + """
SELECT a.region_code, p.Year, p.Area_Code, p.Total_Number_of_Deaths,
  CASE WHEN p.Total_Number_of_Deaths IS NOT NULL THEN CAST(rank() OVER (
    PARTITION BY a.region_code, p.Year ORDER BY p.Total_Number_of_Deaths DESC NULLS LAST) AS INTEGER) END AS rank,
  count(*) OVER (PARTITION BY a.region_code, p.Year) AS areas_in_group
FROM panel p JOIN areas a ON p.Area_Code = a.area_code"""
)

DEATHS_YEAR_OVER_YEAR_SQL = (
    "WITH "
    + PANEL_CTE
    + """
SELECT p.Area_Code, p.Year, p.Total_Number_of_Deaths AS total, q.Total_Number_of_Deaths AS previous_total,
  p.Total_Number_of_Deaths - q.Total_Number_of_Deaths AS change,
  CASE WHEN q.Total_Number_of_Deaths <> 0
    THEN (p.Total_Number_of_Deaths - q.Total_Number_of_Deaths)::DOUBLE * 100.0::DOUBLE
         / q.Total_Number_of_Deaths::DOUBLE END AS pct_change
FROM panel p LEFT JOIN panel q ON q.Area_Code = p.Area_Code AND q.Year = p.Year - 1"""
)

LAGGED_PRICE_PANEL_SQL = (
    "WITH "
    + PANEL_CTE
    + """
SELECT p.Area_Code, p.Year, p.Total_Number_of_Deaths, p.Tobacco_Price_Index,
  r.tobacco_price_index AS previous_price, p.Affordability_of_Tobacco_Index,
  r.affordability_of_tobacco_index AS previous_affordability
FROM panel p LEFT JOIN current_readings r ON r.area_code = p.Area_Code AND r.year = p.Year - 1"""
)

SEX_RATIO_BY_YEAR_SQL = (
    "WITH "
    + PANEL_CTE
    + """
SELECT Year, CAST(sum(Number_of_Male_Deaths) AS BIGINT) AS male,
  CAST(sum(Number_of_Female_Deaths) AS BIGINT) AS female,
  CASE WHEN sum(Number_of_Female_Deaths) <> 0
    THEN sum(Number_of_Male_Deaths)::DOUBLE / sum(Number_of_Female_Deaths)::DOUBLE END AS ratio,
  count(*) AS areas
FROM panel WHERE Number_of_Male_Deaths IS NOT NULL AND Number_of_Female_Deaths IS NOT NULL
GROUP BY Year"""
)

_PAIRS = [
    (a, b)
    for i, a in enumerate(sorted(_PANEL_NUMERIC))
    for b in sorted(_PANEL_NUMERIC)[i + 1 :]
]

PANEL_CORRELATION_MATRIX_SQL = (
    "WITH "
    + PANEL_CTE
    + "\n"
    + "\nUNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b}) AS pairs, "
        f"{_corr_sql(a, b)} AS correlation FROM panel"
        for a, b in _PAIRS
    )
)

TARGET_CORRELATION_SCREEN_SQL = (
    "WITH "
    + PANEL_CTE
    + "\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, {_corr_sql('Total_Number_of_Deaths', c)} AS correlation, "
        f"regr_count(Total_Number_of_Deaths, {c}) AS pairs FROM panel"
        for c in _PANEL_NUMERIC
    )
)

PRICE_DEATH_CORRELATION_BY_YEAR_SQL = (
    "WITH "
    + PANEL_CTE
    + f"""
SELECT Year, regr_count(Total_Number_of_Deaths, Tobacco_Price_Index) AS pairs,
  {_corr_sql('Total_Number_of_Deaths', 'Tobacco_Price_Index')} AS correlation
FROM panel GROUP BY Year"""
)

TOP_AREAS_BY_DEATHS_SQL = (
    "WITH "
    + PANEL_CTE
    + """
SELECT Year, rank, Area_Code, Total_Number_of_Deaths FROM (
  SELECT Year, Area_Code, Total_Number_of_Deaths, CAST(row_number() OVER (
    PARTITION BY Year ORDER BY Total_Number_of_Deaths DESC, Area_Code ASC) AS INTEGER) AS rank
  FROM panel WHERE Total_Number_of_Deaths IS NOT NULL)
WHERE rank <= 10"""
)

REGION_ROLLUP_SQL = (
    "WITH "
    + PANEL_CTE
    + """
SELECT CASE grouping(a.region_code, p.Year) WHEN 0 THEN 'region_year' WHEN 1 THEN 'region' ELSE 'all' END AS level,
  a.region_code, p.Year, CAST(sum(p.Total_Number_of_Deaths) AS BIGINT) AS total_deaths,
  count(DISTINCT p.Area_Code) AS areas
FROM panel p LEFT JOIN areas a ON p.Area_Code = a.area_code
GROUP BY ROLLUP (a.region_code, p.Year)"""
)

COUNTRY_YEAR_DEATHS_SQL = (
    "WITH "
    + PANEL_CTE
    + """
SELECT g.country_name AS Country_Name, p.Year, count(*) AS areas,
  CAST(sum(p.Total_Number_of_Deaths) AS BIGINT) AS total_deaths,
  CAST(sum(CASE WHEN p.Total_Number_of_Deaths IS NOT NULL AND a.population IS NOT NULL THEN a.population END) AS BIGINT)
    AS population,
  CASE WHEN sum(CASE WHEN p.Total_Number_of_Deaths IS NOT NULL AND a.population IS NOT NULL THEN a.population END) <> 0
    THEN sum(CASE WHEN p.Total_Number_of_Deaths IS NOT NULL AND a.population IS NOT NULL
                  THEN p.Total_Number_of_Deaths END)::DOUBLE * 100000.0::DOUBLE
         / sum(CASE WHEN p.Total_Number_of_Deaths IS NOT NULL AND a.population IS NOT NULL
                    THEN a.population END)::DOUBLE END AS rate_per_100k
FROM panel p JOIN areas a ON p.Area_Code = a.area_code JOIN regions g ON a.region_code = g.region_code
GROUP BY 1, 2"""
)
