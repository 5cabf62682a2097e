-- csv_discover: DuckDB SQL over the incident tables registered as views.
SELECT src_file, max(src_modified) AS modified, count(*) AS lines FROM incident_csv_rows
WHERE regexp_extract(src_file, '[^/]*$') = 'gtd.csv' GROUP BY src_file
