-- country_share: DuckDB SQL over the incident tables registered as views.
WITH g AS (SELECT country_txt, count(*) AS incidents FROM incident_docs
  WHERE country_txt IS NOT NULL GROUP BY country_txt)
SELECT country_txt, incidents, 100.0 * incidents / sum(incidents) OVER () AS pct,
  CAST(row_number() OVER (ORDER BY incidents DESC, country_txt) AS INTEGER) AS rank
FROM g ORDER BY rank
