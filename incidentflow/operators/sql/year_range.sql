-- year_range: DuckDB SQL over the incident tables registered as views.
SELECT min(iyear) AS min_year, max(iyear) AS max_year FROM incident_docs
