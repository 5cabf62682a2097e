-- deadliest_incidents: DuckDB SQL over the incident tables registered as views.
SELECT eventid, country_txt, iyear, attacktype1_txt, (coalesce(CAST(nkill AS BIGINT), 0) + coalesce(CAST(nwound AS BIGINT), 0)) AS casualties,
  CAST(row_number() OVER (ORDER BY (coalesce(CAST(nkill AS BIGINT), 0) + coalesce(CAST(nwound AS BIGINT), 0)) DESC, eventid) AS INTEGER) AS rank
FROM incident_docs ORDER BY casualties DESC, eventid LIMIT 10
