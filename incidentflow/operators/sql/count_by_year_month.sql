-- count_by_year_month: DuckDB SQL over the incident tables registered as views.
WITH docs AS (SELECT *, (coalesce(CAST(nkill AS BIGINT), 0) + coalesce(CAST(nwound AS BIGINT), 0)) AS cas FROM incident_docs)
SELECT iyear, imonth, count(*) AS incidents, CAST(sum(cas) AS BIGINT) AS casualties
FROM docs WHERE iyear IS NOT NULL AND imonth IS NOT NULL GROUP BY iyear, imonth
