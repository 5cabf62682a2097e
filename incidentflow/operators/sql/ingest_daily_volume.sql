-- ingest_daily_volume: DuckDB SQL over the incident tables registered as views.
SELECT CAST(timezone('UTC', processed_timestamp) AS DATE) AS day, count(*) AS documents
FROM incident_docs GROUP BY 1
