-- boolean_flags: DuckDB SQL over the incident tables registered as views.
WITH lines AS (
  SELECT * FROM incident_csv_rows
  WHERE regexp_extract(src_file, '[^/]*$') = 'gtd.csv'
)
SELECT src_file, src_line, CASE WHEN lower(regexp_replace(success, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN lower(regexp_replace(success, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'f', 'no', 'n') THEN false END AS success,
  CASE WHEN lower(regexp_replace(suicide, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN lower(regexp_replace(suicide, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'f', 'no', 'n') THEN false END AS suicide,
  CASE WHEN lower(regexp_replace(extended, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN lower(regexp_replace(extended, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'f', 'no', 'n') THEN false END AS extended
FROM lines
