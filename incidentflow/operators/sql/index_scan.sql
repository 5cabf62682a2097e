-- index_scan: DuckDB SQL over the incident tables registered as views.
SELECT eventid, iyear, imonth, iday, country_txt, region_txt, provstate, city, attacktype1_txt,
  targtype1_txt, gname, weaptype1_txt, nkill, nwound,
  CASE
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}')
      THEN timezone('UTC', try_strptime(timestamp, '%Y-%m-%d'))
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN timezone('UTC', try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'))
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      THEN timezone('UTC', try_strptime(substr(timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(coalesce(nullif(substr(timestamp, 21), ''), '0'), 6, '0') AS BIGINT)))
    WHEN regexp_full_match(timestamp, '[0-9]{1,15}')
      THEN timezone('UTC', make_timestamp(CAST(timestamp AS BIGINT) * 1000))
  END AS timestamp,
  location, summary, success, suicide, extended, processed_timestamp
FROM incident_docs
