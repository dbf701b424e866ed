"""Plain SQL statements of the series and ingest jobs, for checking.

Companions of ``ashpanel.plans.series`` and ``ashpanel.plans.ingest``, for
DuckDB over views named like the input tables.
"""

from ashpanel.plans.panel_sql import CURRENT_READINGS_CTE, PANEL_CTE
from ashpanel.plans.records_sql import _INDICATORS

SEGMENT_SERIES_SQL = """
SELECT CASE WHEN starts_with(sex, 'Male') THEN 'Male' ELSE 'Female' END AS segment, record_id,
  area_code AS Area_Code, year AS Year,
  coalesce(CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(trim(value), '^[+-]?[0-9]+') AS BIGINT) END, 0) AS value
FROM death_records
WHERE contains(metric, 'Attributable number') AND starts_with(diagnosis_type, 'All deaths')
  AND (starts_with(sex, 'Male') OR starts_with(sex, 'Female'))"""

INDICATOR_SERIES_SQL = (
    "WITH "
    + CURRENT_READINGS_CTE
    + "\n"
    + "\nUNION ALL ".join(
        f"SELECT area_code AS Area_Code, year AS Year, '{n}' AS indicator, {c} AS value "
        f"FROM current_readings WHERE {c} IS NOT NULL"
        for c, n in _INDICATORS
    )
)

FEATURE_RESPONSE_SERIES_SQL = (
    "WITH "
    + PANEL_CTE
    + "\n"
    + "\nUNION ALL ".join(
        f"SELECT Area_Code, Year, '{c}' AS feature, Total_Number_of_Deaths AS response, {c} AS feature_value FROM panel"
        for c in [
            "Retail_Prices_Index",
            "Tobacco_Price_Index_Relative_to_Retail_Price_Index",
            "Tobacco_Price_Index",
            "Affordability_of_Tobacco_Index",
        ]
    )
)

INGEST_DEATH_RECORDS_SQL = """
SELECT DISTINCT record_id, area_code AS Area_Code, area_name AS Area_Name, region_code AS Region_Code,
  year AS Year, icd10_code AS ICD10_Code, icd10_diagnosis AS ICD10_Diagnosis, diagnosis_type AS Diagnosis_Type,
  metric AS Metric, sex AS Sex, TRY_CAST(trim(value) AS DOUBLE) AS Value, batch_id, loaded_at
FROM death_records
WHERE (sex IS NULL OR sex IN ('Male', 'Female'))
  AND metric IN ('Attributable number', 'Observed number', 'Attributable proportion')
  AND coalesce(regexp_full_match(trim(value), '-?[0-9]+(\\.[0-9]+)?'), false)
  AND TRY_CAST(trim(value) AS DOUBLE) >= 0
  AND (metric <> 'Attributable proportion' OR TRY_CAST(trim(value) AS DOUBLE) <= 1)"""

REPAIR_QUARANTINED_RECORDS_SQL = """
WITH delivered AS (SELECT DISTINCT * EXCLUDE (note) FROM death_records),
repaired AS (
  SELECT * REPLACE (
    CASE lower(trim(sex)) WHEN 'male' THEN 'Male' WHEN 'males' THEN 'Male' WHEN 'm' THEN 'Male'
      WHEN 'female' THEN 'Female' WHEN 'females' THEN 'Female' WHEN 'f' THEN 'Female' ELSE sex END AS sex,
    CASE WHEN regexp_full_match(trim(value), '[0-9]{1,3}(,[0-9]{3})+(\\.[0-9]+)?') THEN replace(trim(value), ',', '')
      ELSE value END AS value),
    sex AS old_sex, value AS old_value
  FROM delivered)
SELECT record_id, area_code AS Area_Code, area_name AS Area_Name, region_code AS Region_Code, year AS Year,
  icd10_code AS ICD10_Code, icd10_diagnosis AS ICD10_Diagnosis, diagnosis_type AS Diagnosis_Type, metric AS Metric,
  sex AS Sex, TRY_CAST(trim(value) AS DOUBLE) AS Value, batch_id, loaded_at,
  sex IS DISTINCT FROM old_sex AS sex_repaired, value IS DISTINCT FROM old_value AS value_repaired
FROM repaired
WHERE (sex IS DISTINCT FROM old_sex OR value IS DISTINCT FROM old_value)
  AND (sex IS NULL OR sex IN ('Male', 'Female'))
  AND metric IN ('Attributable number', 'Observed number', 'Attributable proportion')
  AND coalesce(regexp_full_match(trim(value), '-?[0-9]+(\\.[0-9]+)?'), false)
  AND TRY_CAST(trim(value) AS DOUBLE) >= 0
  AND (metric <> 'Attributable proportion' OR TRY_CAST(trim(value) AS DOUBLE) <= 1)"""

_UPLOAD_NAMES = ["Year", *[n for _, n in _INDICATORS]]


def _field(name: str) -> str:
    return f"trim(f[list_position(names, '{name}')])"


INGEST_INDICATOR_UPLOADS_SQL = (
    """
WITH h AS (
  SELECT upload_id,
    list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda x: replace(trim(x), ' ', '_')) AS names
  FROM indicator_uploads WHERE line_no = 1),
d AS (
  SELECT upload_id, line_no, area_code, received_at, regexp_replace(line, '\\r$', '') AS t
  FROM indicator_uploads WHERE line_no > 1),
k AS (
  SELECT d.*, string_split(t, ',') AS f, h.names FROM d JOIN h ON d.upload_id = h.upload_id
  WHERE trim(t) <> '' AND NOT starts_with(t, '#'))
SELECT upload_id, line_no, area_code, received_at, """
    + ", ".join(f"TRY_CAST({_field(n)} AS INTEGER) AS {n}" for n in _UPLOAD_NAMES)
    + """
FROM k
WHERE len(f) = 9 AND """
    + _field("Year")
    + """ <> ''
  AND list_bool_and(list_transform(f, lambda x: trim(x) = ''
        OR (regexp_full_match(trim(x), '[+-]?[0-9]+') AND TRY_CAST(trim(x) AS INTEGER) IS NOT NULL)))"""
)

UPLOAD_SCHEMA_INFERENCE_SQL = """
WITH h AS (
  SELECT upload_id, string_split(regexp_replace(line, '\\r$', ''), ',') AS hdr
  FROM indicator_uploads WHERE line_no = 1),
cols AS (
  SELECT upload_id, CAST(generate_subscripts(hdr, 1) AS INTEGER) AS position, unnest(hdr) AS column_name FROM h),
d AS (
  SELECT upload_id, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM indicator_uploads WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''),
cells AS (
  SELECT c.upload_id, c.position, c.column_name, d.f IS NOT NULL AS has_line, d.f[c.position] AS v
  FROM cols c LEFT JOIN d ON c.upload_id = d.upload_id)
SELECT upload_id, position, column_name,
  CASE WHEN count(*) FILTER (WHERE has_line AND v IS NOT NULL AND v <> '') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE v <> '' AND NOT (regexp_full_match(v, '[+-]?[0-9]+')
                                                  AND TRY_CAST(v AS INTEGER) IS NOT NULL)) = 0 THEN 'int'
       WHEN count(*) FILTER (WHERE v <> '' AND NOT regexp_full_match(v, '[+-]?[0-9]+(\\.[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE has_line AND (v IS NULL OR v = '')) AS empty_fields
FROM cells GROUP BY upload_id, position, column_name"""
