-- csv_duplicate_eventids: DuckDB SQL over the incident tables registered as views.
WITH lines AS (
  SELECT * FROM incident_csv_rows
  WHERE regexp_extract(src_file, '[^/]*$') = 'gtd.csv'
)
SELECT eventid, count(*) AS lines, count(DISTINCT src_file) AS files,
  count(DISTINCT struct_pack(eventid, iyear, imonth, iday, approxdate, extended, country_txt, region_txt, provstate, city, latitude, longitude, success, suicide, attacktype1_txt, targtype1_txt, gname, weaptype1_txt, nkill, nwound, summary, nperps)) AS variants
FROM lines WHERE eventid IS NOT NULL AND eventid <> '' GROUP BY eventid HAVING count(*) >= 2
