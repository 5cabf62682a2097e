-- deadliest_attack_types: DuckDB SQL over the incident tables registered as views.
WITH docs AS (SELECT *, (coalesce(CAST(nkill AS BIGINT), 0) + coalesce(CAST(nwound AS BIGINT), 0)) AS cas FROM incident_docs),
g AS (
  SELECT attacktype1_txt, CAST(sum(cas) AS BIGINT) AS total FROM docs
  WHERE attacktype1_txt IS NOT NULL GROUP BY attacktype1_txt
)
SELECT attacktype1_txt, total, CAST(row_number() OVER (ORDER BY total DESC, attacktype1_txt) AS INTEGER) AS rank
FROM g ORDER BY total DESC, attacktype1_txt LIMIT 5
