"""Plain SQL statements of the record, audit and profile jobs, for checking.

Companions of ``ashpanel.plans.records``, ``ashpanel.plans.quality`` and
``ashpanel.plans.profiling``, written for DuckDB over views named like the
input tables.  They state each result directly (window ranking, self-joins,
correlated lookups) rather than in the scalable form the Spark jobs use.
"""

from ashpanel.plans.panel_sql import CURRENT_READINGS_CTE, CURRENT_RECORDS_CTE, strict_int_sql
from ashpanel.sources.tables import SCHEMAS

_SI = strict_int_sql
_NULL_SAFE_SEX = "a.sex IS NOT DISTINCT FROM b.sex"
_DECIMAL = "coalesce(regexp_full_match(trim(value), '[+-]?[0-9]+(\\.[0-9]+)?'), false)"
_INDICATORS = [
    ("tobacco_price_index", "Tobacco_Price_Index"),
    ("retail_prices_index", "Retail_Prices_Index"),
    ("tobacco_price_index_relative_to_retail_price_index", "Tobacco_Price_Index_Relative_to_Retail_Price_Index"),
    ("real_households_disposable_income", "Real_Households_Disposable_Income"),
    ("affordability_of_tobacco_index", "Affordability_of_Tobacco_Index"),
    ("household_expenditure_on_tobacco", "Household_Expenditure_on_Tobacco"),
    ("household_expenditure_total", "Household_Expenditure_Total"),
    ("expenditure_on_tobacco_as_a_percentage_of_expenditure", "Expenditure_on_Tobacco_as_a_Percentage_of_Expenditure"),
]

CURRENT_DEATH_RECORDS_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + """,
v AS (
  SELECT area_code, year, icd10_code, diagnosis_type, metric, sex, count(DISTINCT record_id) AS versions
  FROM death_records GROUP BY ALL)
SELECT a.area_code AS Area_Code, a.year AS Year, a.icd10_code AS ICD10_Code, a.diagnosis_type AS Diagnosis_Type,
  a.metric AS Metric, a.sex AS Sex, a.record_id, a.value AS Value, a.loaded_at, CAST(b.versions AS INTEGER) AS versions
FROM current_records a JOIN v b
  ON a.area_code = b.area_code AND a.year = b.year AND a.icd10_code = b.icd10_code
  AND a.diagnosis_type = b.diagnosis_type AND a.metric = b.metric AND a.sex IS NOT DISTINCT FROM b.sex"""
)

CURRENT_INDICATOR_READINGS_SQL = (
    "WITH "
    + CURRENT_READINGS_CTE
    + """,
v AS (SELECT area_code, year, count(DISTINCT reading_id) AS versions FROM indicator_readings GROUP BY ALL)
SELECT a.area_code AS Area_Code, a.year AS Year, a.reading_id, """
    + ", ".join(f"a.{c} AS {n}" for c, n in _INDICATORS)
    + """, a.published_at, CAST(b.versions AS INTEGER) AS versions
FROM current_readings a JOIN v b ON a.area_code = b.area_code AND a.year = b.year"""
)

ATTRIBUTABLE_SHARE_BY_AREA_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f""",
c AS (SELECT * FROM current_records WHERE diagnosis_type = 'All deaths' AND sex IS NULL
      QUALIFY row_number() OVER (PARTITION BY area_code, year, metric ORDER BY loaded_at DESC, record_id DESC) = 1)
SELECT a.area_code AS Area_Code, a.year AS Year, {_SI('a.value')} AS attributable, {_SI('b.value')} AS observed,
  CASE WHEN {_SI('b.value')} <> 0 THEN {_SI('a.value')}::DOUBLE / {_SI('b.value')}::DOUBLE END AS share
FROM c a JOIN c b ON a.area_code = b.area_code AND a.year = b.year
WHERE a.metric = 'Attributable number' AND b.metric = 'Observed number'"""
)

ATTRIBUTABLE_EXCEEDS_OBSERVED_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f"""
SELECT a.area_code AS Area_Code, a.year AS Year, a.icd10_code AS ICD10_Code, a.diagnosis_type AS Diagnosis_Type,
  a.sex AS Sex, {_SI('a.value')} AS attributable, {_SI('b.value')} AS observed
FROM current_records a JOIN current_records b
  ON a.area_code = b.area_code AND a.year = b.year AND a.icd10_code = b.icd10_code
  AND a.diagnosis_type = b.diagnosis_type AND {_NULL_SAFE_SEX}
WHERE a.metric = 'Attributable number' AND b.metric = 'Observed number' AND {_SI('a.value')} > {_SI('b.value')}"""
)

_SEX_JOIN = """
FROM current_records m
JOIN current_records f ON m.area_code = f.area_code AND m.year = f.year AND m.icd10_code = f.icd10_code
  AND m.diagnosis_type = f.diagnosis_type AND m.metric = f.metric"""

SEX_WIDENED_DEATHS_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f"""
SELECT m.area_code AS Area_Code, m.year AS Year, m.icd10_code AS ICD10_Code, m.diagnosis_type AS Diagnosis_Type,
  m.metric AS Metric, {_SI('m.value')} AS male, {_SI('f.value')} AS female,
  CAST({_SI('m.value')} AS BIGINT) + CAST({_SI('f.value')} AS BIGINT) AS total
{_SEX_JOIN}
WHERE m.sex = 'Male' AND f.sex = 'Female' AND m.metric IN ('Attributable number', 'Observed number')"""
)

SEX_TOTAL_CHECK_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f"""
SELECT m.area_code AS Area_Code, m.year AS Year, m.icd10_code AS ICD10_Code, m.diagnosis_type AS Diagnosis_Type,
  m.metric AS Metric, {_SI('m.value')} AS male, {_SI('f.value')} AS female, {_SI('p.value')} AS persons,
  CAST({_SI('p.value')} AS BIGINT) - (CAST({_SI('m.value')} AS BIGINT) + CAST({_SI('f.value')} AS BIGINT)) AS difference
{_SEX_JOIN}
JOIN current_records p ON m.area_code = p.area_code AND m.year = p.year AND m.icd10_code = p.icd10_code
  AND m.diagnosis_type = p.diagnosis_type AND m.metric = p.metric
WHERE m.sex = 'Male' AND f.sex = 'Female' AND p.sex IS NULL AND m.metric IN ('Attributable number', 'Observed number')
  AND {_SI('m.value')} IS NOT NULL AND {_SI('f.value')} IS NOT NULL AND {_SI('p.value')} IS NOT NULL
  AND CAST({_SI('p.value')} AS BIGINT) <> CAST({_SI('m.value')} AS BIGINT) + CAST({_SI('f.value')} AS BIGINT)"""
)

DEATHS_MOVING_AVERAGE_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f""",
c AS (SELECT area_code, year, {_SI('value')} AS total FROM current_records
      WHERE metric = 'Attributable number' AND diagnosis_type = 'All deaths' AND sex IS NULL
      QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY loaded_at DESC, record_id DESC) = 1)
SELECT area_code AS Area_Code, year AS Year, total, avg(total) OVER w AS avg_3y,
  CAST(count(total) OVER w AS INTEGER) AS years_used
FROM c WINDOW w AS (PARTITION BY area_code ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""
)

DIAGNOSIS_TYPE_TREND_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f"""
SELECT diagnosis_type AS Diagnosis_Type, year AS Year, CAST(sum({_SI('value')}) AS BIGINT) AS deaths,
  count(DISTINCT area_code) AS areas, count(*) FILTER (WHERE {_SI('value')} IS NULL) AS unparsed
FROM current_records WHERE metric = 'Attributable number' AND sex IS NULL GROUP BY 1, 2"""
)

UNPARSED_VALUES_BY_AREA_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f"""
SELECT area_code AS Area_Code, year AS Year, count(*) AS figures,
  count(*) FILTER (WHERE NOT {_DECIMAL}) AS unparsed,
  (count(*) FILTER (WHERE NOT {_DECIMAL}))::DOUBLE * 100.0::DOUBLE / count(*)::DOUBLE AS unparsed_pct
FROM current_records WHERE metric IN ('Attributable number', 'Observed number') GROUP BY 1, 2"""
)

REVISION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM death_records),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY area_code, year, icd10_code, diagnosis_type, metric, sex
                       ORDER BY loaded_at, record_id) AS r_first,
    row_number() OVER (PARTITION BY area_code, year, icd10_code, diagnosis_type, metric, sex
                       ORDER BY loaded_at DESC, record_id DESC) AS r_last,
    count(*) OVER (PARTITION BY area_code, year, icd10_code, diagnosis_type, metric, sex) AS versions
  FROM d)
SELECT a.area_code AS Area_Code, a.year AS Year, a.icd10_code AS ICD10_Code, a.diagnosis_type AS Diagnosis_Type,
  a.metric AS Metric, a.sex AS Sex, CAST(a.versions AS INTEGER) AS versions,
  a.value AS first_value, a.loaded_at AS first_loaded_at, b.value AS latest_value, b.loaded_at AS latest_loaded_at,
  a.value IS DISTINCT FROM b.value AS changed
FROM r a JOIN r b ON a.area_code = b.area_code AND a.year = b.year AND a.icd10_code = b.icd10_code
  AND a.diagnosis_type = b.diagnosis_type AND a.metric = b.metric AND a.sex IS NOT DISTINCT FROM b.sex
WHERE a.r_first = 1 AND b.r_last = 1 AND a.versions >= 2"""

VALUE_PARSE_AUDIT_SQL = f"""
SELECT DISTINCT record_id, value AS value_text, {_SI('value')} AS as_int,
  coalesce(CAST({_SI('value')} AS BIGINT), 0) AS as_count, {_SI('value')} IS NOT NULL AS parsed
FROM death_records"""

DIAGNOSIS_TYPE_COUNTS_SQL = """
SELECT diagnosis_type AS Diagnosis_Type, count(*) AS rows,
  CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM death_records WHERE diagnosis_type IS NOT NULL GROUP BY 1"""

DIAGNOSIS_TYPE_SHARE_SQL = """
SELECT Diagnosis_Type, rows,
  CAST(CAST((20000 * rows + total) // (2 * total) AS DECIMAL(20, 0)) / 100 AS DECIMAL(5, 2)) AS share_pct
FROM (SELECT diagnosis_type AS Diagnosis_Type, count(*) AS rows, sum(count(*)) OVER () AS total
      FROM death_records WHERE diagnosis_type IS NOT NULL GROUP BY 1)"""

DUPLICATE_RECORD_REPORT_SQL = """
SELECT record_id, count(*) AS copies, max(batch_id) AS batch_id, max(loaded_at) AS loaded_at
FROM death_records GROUP BY 1 HAVING count(*) > 1"""

FIRST_INCOMPLETE_RECORDS_SQL = """
SELECT record_id, region_code AS Region_Code, sex AS Sex, value AS Value, note
FROM death_records
WHERE region_code IS NULL OR sex IS NULL OR value IS NULL OR note IS NULL
ORDER BY record_id LIMIT 5"""

MISSING_SEX_COUNT_SQL = """
SELECT year AS Year,
  count(*) FILTER (WHERE sex IS NULL OR sex = '' OR coalesce(isnan(TRY_CAST(sex AS DOUBLE)), false)) AS missing,
  count(*) FILTER (WHERE sex IS NULL) AS null_only,
  count(*) FILTER (WHERE sex = '') AS blank_only,
  count(*) AS total
FROM death_records WHERE metric = 'Attributable number' AND diagnosis_type = 'All deaths' GROUP BY 1"""

NULL_COUNTS_SQL = "SELECT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count FROM {t}"
    for t in ("death_records", "indicator_readings")
    for f in SCHEMAS[t].fields
) + "\n) WHERE null_count > 0"

ORPHAN_RECORDS_SQL = """
SELECT DISTINCT d.record_id, d.area_code AS Area_Code, d.region_code AS Region_Code,
  a.region_code AS register_region,
  CASE WHEN a.area_code IS NULL THEN 'unknown_area' ELSE 'region_mismatch' END AS problem
FROM death_records d LEFT JOIN areas a ON d.area_code = a.area_code
WHERE a.area_code IS NULL OR (d.region_code IS NOT NULL AND d.region_code <> a.region_code)"""

AREA_NAME_MISMATCH_SQL = """
SELECT d.area_code AS Area_Code, d.area_name AS delivered_name, a.area_name AS register_name, count(*) AS rows,
  lower(trim(d.area_name)) = lower(trim(a.area_name)) AS same_when_folded
FROM death_records d JOIN areas a ON d.area_code = a.area_code
WHERE d.area_name <> a.area_name GROUP BY d.area_code, d.area_name, a.area_name"""

LATE_RECORDS_SQL = """
SELECT DISTINCT record_id, area_code AS Area_Code, year AS Year, metric AS Metric, loaded_at,
  CAST(date_diff('day', make_date(year + 1, 1, 1), CAST(loaded_at AS DATE)) AS INTEGER) AS delay_days
FROM death_records WHERE loaded_at >= make_timestamp(year + 2, 1, 1, 0, 0, 0)"""

SEX_SPELLING_AUDIT_SQL = """
SELECT sex AS Sex, lower(trim(sex)) AS folded, count(*) AS rows
FROM death_records WHERE sex IS NOT NULL AND sex NOT IN ('Male', 'Female') GROUP BY sex"""

INDICATOR_GAP_YEARS_SQL = """
WITH span AS (SELECT area_code, min(year) AS lo, max(year) AS hi FROM indicator_readings GROUP BY 1),
expected AS (SELECT area_code, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM span)
SELECT e.area_code AS Area_Code, e.year AS Year FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM indicator_readings r WHERE r.area_code = e.area_code AND r.year = e.year)"""

VALIDATE_DELIVERY_BATCHES_SQL = """
SELECT b.batch_id, b.source_file, b.status, b.declared_rows, coalesce(c.n, 0) AS delivered_rows,
  coalesce(c.d, 0) AS distinct_records, b.declared_rows = coalesce(c.n, 0) AS matches
FROM delivery_batches b
LEFT JOIN (SELECT batch_id, count(*) AS n, count(DISTINCT record_id) AS d FROM death_records GROUP BY 1) c
  ON b.batch_id = c.batch_id"""

INDICATOR_COLUMN_PROFILE_SQL = (
    "WITH "
    + CURRENT_READINGS_CTE
    + "\n"
    + "\nUNION ALL ".join(
        f"SELECT '{n}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, "
        f"CAST(min({c}) AS BIGINT) AS min, CAST(max({c}) AS BIGINT) AS max FROM current_readings"
        for c, n in [("year", "Year"), *_INDICATORS]
    )
)


def _profile_sql(table: str) -> str:
    parts = []
    for pos, f in enumerate(SCHEMAS[table].fields, start=1):
        kind = f.dataType.simpleString()
        numeric = kind in ("int", "bigint")
        ts = kind.startswith("timestamp")
        mean = f"avg({f.name})" if numeric else "CAST(NULL AS DOUBLE)"
        std = f"CASE WHEN count({f.name}) >= 2 THEN stddev_samp({f.name}) END" if numeric else "CAST(NULL AS DOUBLE)"
        if ts:
            lo, hi = (f"strftime({agg}({f.name}), '%Y-%m-%d %H:%M:%S')" for agg in ("min", "max"))
        else:
            lo, hi = (f"CAST({agg}({f.name}) AS VARCHAR)" for agg in ("min", "max"))
        name = "timestamp" if ts else kind
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {pos} AS position, '{name}' AS data_type, "
            f"count(*) AS row_count, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
            f"{mean} AS mean, {std} AS stddev, {lo} AS min_value, {hi} AS max_value FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


PROFILE_INPUTS_SQL = _profile_sql("death_records") + "\nUNION ALL " + _profile_sql("indicator_readings")

PROPORTION_CONSISTENCY_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f""",
t AS (
  SELECT a.area_code AS Area_Code, a.year AS Year, a.icd10_code AS ICD10_Code, a.diagnosis_type AS Diagnosis_Type,
    a.sex AS Sex, {_SI('a.value')} AS attributable, {_SI('o.value')} AS observed,
    CASE WHEN coalesce(regexp_full_match(trim(p.value), '[+-]?[0-9]+(\\.[0-9]+)?'), false)
         THEN TRY_CAST(trim(p.value) AS DOUBLE) END AS proportion
  FROM current_records a
  JOIN current_records o ON a.area_code = o.area_code AND a.year = o.year AND a.icd10_code = o.icd10_code
    AND a.diagnosis_type = o.diagnosis_type AND a.sex IS NOT DISTINCT FROM o.sex
  JOIN current_records p ON a.area_code = p.area_code AND a.year = p.year AND a.icd10_code = p.icd10_code
    AND a.diagnosis_type = p.diagnosis_type AND a.sex IS NOT DISTINCT FROM p.sex
  WHERE a.metric = 'Attributable number' AND o.metric = 'Observed number' AND p.metric = 'Attributable proportion'),
u AS (SELECT *, CASE WHEN observed > 0 THEN attributable::DOUBLE / observed::DOUBLE END AS implied FROM t)
SELECT *, proportion - implied AS difference FROM u WHERE abs(proportion - implied) > 0.0005"""
)

RECOVER_MISSING_FIGURES_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f""",
f AS (
  SELECT area_code, year, icd10_code, diagnosis_type, metric, sex, CAST({_SI('value')} AS BIGINT) AS n
  FROM current_records
  WHERE metric IN ('Attributable number', 'Observed number') AND (sex IS NULL OR sex IN ('Male', 'Female'))),
g AS (
  SELECT area_code, year, icd10_code, diagnosis_type, metric, count(n) AS known,
    max(n) FILTER (sex = 'Male') AS male, max(n) FILTER (sex = 'Female') AS female, max(n) FILTER (sex IS NULL) AS persons,
    count(*) AS figures
  FROM f GROUP BY ALL)
SELECT area_code AS Area_Code, year AS Year, icd10_code AS ICD10_Code, diagnosis_type AS Diagnosis_Type, metric AS Metric,
  CASE WHEN male IS NULL THEN 'Male' WHEN female IS NULL THEN 'Female' END AS Sex,
  CASE WHEN male IS NULL THEN persons - female WHEN female IS NULL THEN persons - male ELSE male + female END AS value,
  figures = 3 AS published
FROM g WHERE known = 2 AND (persons IS NULL OR persons >= coalesce(male, female))"""
)
