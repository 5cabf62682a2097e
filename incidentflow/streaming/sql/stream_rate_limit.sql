-- stream_rate_limit: DuckDB SQL over the incident tables registered as views.
SELECT "partition", "offset", "timestamp" FROM incident_messages
