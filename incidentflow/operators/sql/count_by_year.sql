-- count_by_year: DuckDB SQL over the incident tables registered as views.
SELECT iyear, count(*) AS incidents, CAST(row_number() OVER (ORDER BY iyear) AS INTEGER) AS rank
FROM incident_docs WHERE iyear IS NOT NULL GROUP BY iyear ORDER BY iyear
