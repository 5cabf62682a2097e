-- geo_point: DuckDB SQL over the incident tables registered as views.
WITH lines AS (
  SELECT * FROM incident_csv_rows
  WHERE regexp_extract(src_file, '[^/]*$') = 'gtd.csv'
)
SELECT src_file, src_line, CASE WHEN CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END BETWEEN -90 AND 90 AND CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END BETWEEN -180 AND 180 THEN struct_pack(lat := CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END, lon := CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END AS location
FROM lines
