-- count_by_month: DuckDB SQL over the incident tables registered as views.
SELECT imonth, CASE WHEN imonth BETWEEN 1 AND 12 THEN ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][imonth] ELSE 'Unknown' END AS month_name,
       count(*) AS incidents
FROM incident_docs WHERE imonth IS NOT NULL GROUP BY imonth ORDER BY imonth
