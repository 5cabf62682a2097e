-- top_groups: DuckDB SQL over the incident tables registered as views.
WITH g AS (
  SELECT gname, count(*) AS incidents FROM incident_docs
  WHERE gname IS NOT NULL GROUP BY gname
)
SELECT gname, incidents, CAST(row_number() OVER (ORDER BY incidents DESC, gname) AS INTEGER) AS rank
FROM g ORDER BY incidents DESC, gname LIMIT 20
