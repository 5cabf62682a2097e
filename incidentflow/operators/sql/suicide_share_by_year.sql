-- suicide_share_by_year: DuckDB SQL over the incident tables registered as views.
SELECT iyear, count(*) AS incidents, count(suicide) AS known,
  count(*) FILTER (WHERE suicide) AS suicide_attacks,
  CASE WHEN count(suicide) > 0 THEN count(*) FILTER (WHERE suicide) / count(suicide) END AS share
FROM incident_docs WHERE iyear IS NOT NULL GROUP BY iyear
