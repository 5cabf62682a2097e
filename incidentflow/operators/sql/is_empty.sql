-- is_empty: DuckDB SQL over the incident tables registered as views.
SELECT count(*) = 0 AS empty FROM incident_docs
