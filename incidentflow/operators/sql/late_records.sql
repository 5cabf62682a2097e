-- late_records: DuckDB SQL over the incident tables registered as views.
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM incident_messages
),
scan AS (
  SELECT "partition", "offset", "timestamp",
    max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM records
)
SELECT "partition", "offset", "timestamp", prior_max,
  (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM scan WHERE "timestamp" < prior_max
