"""Plain SQL statements of the streaming jobs' final tables, for checking.

Once every row has arrived, each streaming job's table equals a batch
result; these statements state that result for DuckDB over views named like
the input tables.
"""

from ashpanel.plans.panel_sql import CURRENT_RECORDS_CTE, strict_int_sql
from ashpanel.plans.records_sql import CURRENT_DEATH_RECORDS_SQL, LATE_RECORDS_SQL, SEX_WIDENED_DEATHS_SQL
from ashpanel.plans.series_sql import INGEST_INDICATOR_UPLOADS_SQL

STREAM_CURRENT_DEATH_RECORDS_SQL = CURRENT_DEATH_RECORDS_SQL
STREAM_LATE_RECORD_ALERTS_SQL = LATE_RECORDS_SQL
STREAM_INDICATOR_UPLOAD_INGEST_SQL = INGEST_INDICATOR_UPLOADS_SQL
STREAM_SEX_WIDENED_DEATHS_SQL = SEX_WIDENED_DEATHS_SQL

STREAM_REGION_YEAR_TOTALS_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f"""
SELECT region_code AS Region_Code, year AS Year, CAST(sum({strict_int_sql('value')}) AS BIGINT) AS deaths,
  count(*) AS figures
FROM current_records
WHERE metric = 'Attributable number' AND diagnosis_type = 'All deaths' AND sex IS NULL
GROUP BY 1, 2"""
)

STREAM_BATCH_COUNTS_SQL = """
SELECT b.batch_id, b.declared_rows, coalesce(c.n, 0) AS delivered_rows, b.declared_rows = coalesce(c.n, 0) AS matches
FROM delivery_batches b
LEFT JOIN (SELECT batch_id, count(*) AS n FROM death_records GROUP BY 1) c ON b.batch_id = c.batch_id"""
