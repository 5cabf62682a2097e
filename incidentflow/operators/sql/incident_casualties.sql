-- incident_casualties: DuckDB SQL over the incident tables registered as views.
SELECT eventid, (CAST(nkill AS BIGINT) + CAST(nwound AS BIGINT)) AS casualties_strict, (coalesce(CAST(nkill AS BIGINT), 0) + coalesce(CAST(nwound AS BIGINT), 0)) AS casualties_filled,
  CASE WHEN (CAST(nkill AS BIGINT) + CAST(nwound AS BIGINT)) IS NULL THEN 'Critical' WHEN (CAST(nkill AS BIGINT) + CAST(nwound AS BIGINT)) = 0 THEN 'Low' WHEN (CAST(nkill AS BIGINT) + CAST(nwound AS BIGINT)) <= 10 THEN 'Medium' WHEN (CAST(nkill AS BIGINT) + CAST(nwound AS BIGINT)) <= 50 THEN 'High' ELSE 'Critical' END AS severity_level
FROM incident_docs
