-- reject_reason_counts: DuckDB SQL over the incident tables registered as views.
WITH lines AS (
  SELECT * FROM incident_csv_rows
  WHERE regexp_extract(src_file, '[^/]*$') = 'gtd.csv'
),
parsed AS (
  SELECT *, CASE WHEN iyear IS NULL OR iyear = '' THEN 0 WHEN regexp_full_match(iyear, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(iyear, '[+-]?[0-9]+') AS INTEGER) END AS y, CASE WHEN imonth IS NULL OR imonth = '' THEN 0 WHEN regexp_full_match(imonth, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(imonth, '[+-]?[0-9]+') AS INTEGER) END AS m, CASE WHEN iday IS NULL OR iday = '' THEN 0 WHEN regexp_full_match(iday, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(iday, '[+-]?[0-9]+') AS INTEGER) END AS d FROM lines
)
SELECT CASE WHEN y IS NULL THEN 'iyear' WHEN m IS NULL THEN 'imonth' ELSE 'iday' END AS field,
  count(*) AS lines
FROM parsed WHERE y IS NULL OR m IS NULL OR d IS NULL GROUP BY 1
