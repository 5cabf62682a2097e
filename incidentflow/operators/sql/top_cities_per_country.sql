-- top_cities_per_country: DuckDB SQL over the incident tables registered as views.
WITH g AS (SELECT country_txt, city, count(*) AS incidents FROM incident_docs
  WHERE country_txt IS NOT NULL AND city IS NOT NULL GROUP BY country_txt, city),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_txt ORDER BY incidents DESC, city) AS INTEGER) AS rank FROM g)
SELECT country_txt, city, incidents, rank FROM r WHERE rank <= 3
