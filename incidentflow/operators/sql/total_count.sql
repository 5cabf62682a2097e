-- total_count: DuckDB SQL over the incident tables registered as views.
SELECT count(*) AS incidents FROM incident_docs
