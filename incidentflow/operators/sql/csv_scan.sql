-- csv_scan: DuckDB SQL over the incident tables registered as views.
WITH lines AS (
  SELECT * FROM incident_csv_rows
  WHERE regexp_extract(src_file, '[^/]*$') = 'gtd.csv'
)
SELECT src_file, src_line, eventid, iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill, nwound
FROM lines
