-- attack_outcome_rates: DuckDB SQL over the incident tables registered as views.
SELECT attacktype1_txt, count(*) AS incidents,
  CASE WHEN count(success) > 0 THEN count(*) FILTER (WHERE success) / count(success) END AS success_rate,
  CASE WHEN count(suicide) > 0 THEN count(*) FILTER (WHERE suicide) / count(suicide) END AS suicide_rate
FROM incident_docs WHERE attacktype1_txt IS NOT NULL GROUP BY attacktype1_txt
