"""SQL statements of the comparison jobs' results."""

from ashpanel.plans.panel import INDICATOR_NAMES
from ashpanel.plans.series_sql import INGEST_INDICATOR_UPLOADS_SQL

INDICATOR_REVISION_LOG_SQL = """
WITH publications AS (
  SELECT *, row_number() OVER (PARTITION BY area_code, year ORDER BY published_at, reading_id) AS n
  FROM (SELECT DISTINCT * FROM indicator_readings))
""" + " UNION ALL ".join(
    f"""SELECT b.reading_id, b.area_code AS Area_Code, b.year AS Year, '{name}' AS indicator, a.{column} AS old_value,
  b.{column} AS new_value, CAST(b.{column} AS BIGINT) - a.{column} AS change, b.published_at
FROM publications a JOIN publications b ON a.area_code = b.area_code AND a.year = b.year AND b.n = a.n + 1
WHERE a.{column} IS DISTINCT FROM b.{column}"""
    for column, name in INDICATOR_NAMES.items()
)

INDICATOR_UPLOAD_VS_READINGS_SQL = f"""
WITH uploaded AS ({INGEST_INDICATOR_UPLOADS_SQL}), published AS (
  SELECT * FROM indicator_readings
  QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY published_at DESC, reading_id DESC) = 1)
""" + " UNION ALL ".join(
    f"""SELECT u.upload_id, u.line_no, u.area_code AS Area_Code, u.Year, '{name}' AS indicator, u.{name} AS uploaded,
  p.{column} AS published, CAST(u.{name} AS BIGINT) - p.{column} AS difference
FROM uploaded u JOIN published p ON u.area_code = p.area_code AND u.Year = p.year WHERE u.{name} IS DISTINCT FROM p.{column}"""
    for column, name in INDICATOR_NAMES.items()
)
