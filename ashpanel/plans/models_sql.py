"""Plain SQL statements of the deterministic model inputs, for checking.

The model rows, the hash split and the per-split label summary can be
stated in SQL; fitted models cannot, and are tested against closed forms
and brute force instead.
"""

from ashpanel.plans.panel_sql import PANEL_CTE

_FEATURES = [
    "Year",
    "Tobacco_Price_Index",
    "Retail_Prices_Index",
    "Tobacco_Price_Index_Relative_to_Retail_Price_Index",
    "Real_Households_Disposable_Income",
    "Affordability_of_Tobacco_Index",
    "Household_Expenditure_on_Tobacco",
    "Household_Expenditure_Total",
]

MODEL_ROWS_CTE = (
    PANEL_CTE
    + """,
model_rows AS (
  SELECT *, ["""
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in _FEATURES)
    + """] AS features,
    CAST(Total_Number_of_Deaths AS DOUBLE) AS label,
    CAST(('0x' || substr(md5('42:' || Area_Code || ':' || CAST(Year AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u
  FROM panel
  WHERE Total_Number_of_Deaths IS NOT NULL AND """
    + " AND ".join(f"{c} IS NOT NULL" for c in _FEATURES)
    + ")"
)

ASSEMBLE_FEATURES_SQL = "WITH " + MODEL_ROWS_CTE + "\nSELECT Area_Code, Year, features, label FROM model_rows"

TRAIN_TEST_SPLIT_SQL = (
    "WITH "
    + MODEL_ROWS_CTE
    + "\nSELECT Area_Code, Year, u, CASE WHEN u < 0.6 THEN 'train' ELSE 'test' END AS split FROM model_rows"
)

SPLIT_SUMMARY_SQL = (
    "WITH "
    + MODEL_ROWS_CTE
    + """
SELECT CASE WHEN u < 0.6 THEN 'train' ELSE 'test' END AS split, count(*) AS count, avg(label) AS mean,
  CASE WHEN count(*) >= 2 THEN stddev_samp(label) END AS stddev, min(label) AS min, max(label) AS max
FROM model_rows GROUP BY 1"""
)
