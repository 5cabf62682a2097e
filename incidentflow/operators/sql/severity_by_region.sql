-- severity_by_region: DuckDB SQL over the incident tables registered as views.
SELECT region_txt, CASE WHEN (CAST(nkill AS BIGINT) + CAST(nwound AS BIGINT)) IS NULL THEN 'Critical' WHEN (CAST(nkill AS BIGINT) + CAST(nwound AS BIGINT)) = 0 THEN 'Low' WHEN (CAST(nkill AS BIGINT) + CAST(nwound AS BIGINT)) <= 10 THEN 'Medium' WHEN (CAST(nkill AS BIGINT) + CAST(nwound AS BIGINT)) <= 50 THEN 'High' ELSE 'Critical' END AS severity_level, count(*) AS incidents
FROM incident_docs WHERE region_txt IS NOT NULL GROUP BY 1, 2
