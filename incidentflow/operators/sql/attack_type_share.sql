-- attack_type_share: DuckDB SQL over the incident tables registered as views.
WITH top AS (
  WITH g AS (
    SELECT attacktype1_txt, count(*) AS incidents FROM incident_docs
    WHERE attacktype1_txt IS NOT NULL GROUP BY attacktype1_txt
  )
  SELECT attacktype1_txt, incidents, CAST(row_number() OVER (ORDER BY incidents DESC, attacktype1_txt) AS INTEGER) AS rank
  FROM g ORDER BY incidents DESC, attacktype1_txt LIMIT 8
)
SELECT attacktype1_txt, incidents, round(100.0 * incidents / sum(incidents) OVER (), 1) AS pct, rank
FROM top ORDER BY rank
