"""SQL statements of the linkage jobs, to compare their results with."""

PANEL_AS_KNOWN_SQL = """
WITH records AS (SELECT DISTINCT * EXCLUDE (note) FROM death_records),
readings AS (SELECT DISTINCT * FROM indicator_readings)
SELECT r.record_id, r.area_code AS Area_Code, r.year AS Year, r.icd10_code AS ICD10_Code,
       r.diagnosis_type AS Diagnosis_Type, r.metric AS Metric, r.sex AS Sex, r.value AS Value, r.loaded_at,
       i.reading_id, i.published_at, i.tobacco_price_index AS Tobacco_Price_Index,
       i.retail_prices_index AS Retail_Prices_Index,
       i.tobacco_price_index_relative_to_retail_price_index AS Tobacco_Price_Index_Relative_to_Retail_Price_Index,
       i.real_households_disposable_income AS Real_Households_Disposable_Income,
       i.affordability_of_tobacco_index AS Affordability_of_Tobacco_Index,
       i.household_expenditure_on_tobacco AS Household_Expenditure_on_Tobacco,
       i.household_expenditure_total AS Household_Expenditure_Total
FROM records r
LEFT JOIN readings i ON i.area_code = r.area_code AND i.year = r.year AND i.published_at <= r.loaded_at
QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY i.published_at DESC NULLS LAST, i.reading_id DESC) = 1
"""
