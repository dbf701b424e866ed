"""SQL of the exact quartiles, to compare their result with."""

EXACT_DEATH_QUARTILES_SQL = """
WITH records AS (SELECT DISTINCT record_id, metric, sex, trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS v FROM death_records),
valid AS (
  SELECT metric AS Metric, CAST(v AS DOUBLE) AS v FROM records
  WHERE (sex IS NULL OR sex IN ('Male', 'Female'))
    AND metric IN ('Attributable number', 'Observed number', 'Attributable proportion')
    AND regexp_full_match(v, '[0-9]+([.][0-9]+)?') AND (metric <> 'Attributable proportion' OR CAST(v AS DOUBLE) <= 1)
),
placed AS (SELECT Metric, v, cume_dist() OVER (PARTITION BY Metric ORDER BY v) AS share FROM valid)
SELECT Metric, count(*) AS n, min(v) FILTER (share >= 0.25) AS q1, min(v) FILTER (share >= 0.5) AS median,
       min(v) FILTER (share >= 0.75) AS q3
FROM placed GROUP BY Metric
"""
