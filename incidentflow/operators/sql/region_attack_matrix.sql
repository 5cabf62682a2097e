-- region_attack_matrix: DuckDB SQL over the incident tables registered as views.
WITH docs AS (SELECT *, (coalesce(CAST(nkill AS BIGINT), 0) + coalesce(CAST(nwound AS BIGINT), 0)) AS cas FROM incident_docs)
SELECT region_txt, attacktype1_txt, count(*) AS incidents, CAST(sum(cas) AS BIGINT) AS casualties
FROM docs WHERE region_txt IS NOT NULL AND attacktype1_txt IS NOT NULL GROUP BY region_txt, attacktype1_txt
