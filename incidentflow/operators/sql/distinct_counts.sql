-- distinct_counts: DuckDB SQL over the incident tables registered as views.
SELECT count(DISTINCT country_txt) AS countries, count(DISTINCT region_txt) AS regions,
       count(DISTINCT attacktype1_txt) AS attack_types
FROM incident_docs
