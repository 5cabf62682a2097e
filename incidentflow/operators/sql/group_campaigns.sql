-- group_campaigns: DuckDB SQL over the incident tables registered as views.
WITH dated AS (
  SELECT gname, country_txt, CAST(coalesce(nkill, 0) AS BIGINT) + coalesce(nwound, 0) AS harmed,
    TRY_CAST(printf('%04d-%02d-%02d', iyear, imonth, iday) AS DATE) AS day
  FROM incident_docs
  WHERE gname IS NOT NULL AND gname NOT IN ('', 'Unknown') AND iyear BETWEEN 1 AND 9999
    AND imonth BETWEEN 1 AND 12 AND iday BETWEEN 1 AND 31
),
gaps AS (
  SELECT *, day - lag(day) OVER (PARTITION BY gname ORDER BY day) AS gap FROM dated WHERE day IS NOT NULL
),
runs AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 30 THEN 1 ELSE 0 END) OVER (
    PARTITION BY gname ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS campaign FROM gaps
)
SELECT gname, CAST(campaign AS BIGINT) AS campaign, min(day) AS start_date, max(day) AS end_date, count(*) AS incidents,
  CAST(sum(harmed) AS BIGINT) AS casualties, count(DISTINCT country_txt) AS countries
FROM runs GROUP BY gname, campaign
