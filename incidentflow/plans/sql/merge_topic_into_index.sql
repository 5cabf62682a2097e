-- merge_topic_into_index: DuckDB SQL over the incident tables registered as views.
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM incident_messages
),
texts AS (
  SELECT *, decode(value) AS v FROM records
),
valid AS (
  SELECT *, CASE WHEN json_valid(v) THEN v END AS j0 FROM texts
),
checked AS (
  SELECT *, coalesce(json_type(j0) = 'OBJECT', false) AS ok,
    CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM valid
),
decoded AS (
  SELECT "partition", "offset", "timestamp" AS msg_ts, NOT ok AS corrupt,
    CASE WHEN ok AND json_type(j, '$.eventid') = 'VARCHAR' THEN json_extract_string(j, '$.eventid') END AS eventid,
    CASE WHEN ok AND json_type(j, '$.iyear') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.iyear') AS INTEGER) END AS iyear,
    CASE WHEN ok AND json_type(j, '$.imonth') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.imonth') AS INTEGER) END AS imonth,
    CASE WHEN ok AND json_type(j, '$.iday') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.iday') AS INTEGER) END AS iday,
    CASE WHEN ok AND json_type(j, '$.country_txt') = 'VARCHAR' THEN json_extract_string(j, '$.country_txt') END AS country_txt,
    CASE WHEN ok AND json_type(j, '$.region_txt') = 'VARCHAR' THEN json_extract_string(j, '$.region_txt') END AS region_txt,
    CASE WHEN ok AND json_type(j, '$.attacktype1_txt') = 'VARCHAR' THEN json_extract_string(j, '$.attacktype1_txt') END AS attacktype1_txt,
    CASE WHEN ok AND json_type(j, '$.nkill') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.nkill') AS INTEGER) END AS nkill,
    CASE WHEN ok AND json_type(j, '$.nwound') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.nwound') AS INTEGER) END AS nwound,
    CASE WHEN ok AND json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS timestamp
  FROM checked
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY msg_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM decoded WHERE eventid IS NOT NULL AND eventid <> ''
),
newest AS (SELECT * FROM ranked WHERE rn = 1),
joined AS (
  SELECT d.*, n.eventid AS n_eventid, n.msg_ts AS n_msg_ts, n.iyear AS n_iyear, n.imonth AS n_imonth,
    n.iday AS n_iday, n.country_txt AS n_country_txt, n.region_txt AS n_region_txt,
    n.attacktype1_txt AS n_attacktype1_txt, n.nkill AS n_nkill, n.nwound AS n_nwound, n.timestamp AS n_timestamp,
    n.eventid IS NOT NULL AND (d.eventid IS NULL OR n.msg_ts > d.processed_timestamp) AS take
  FROM incident_docs d FULL OUTER JOIN newest n ON d.eventid = n.eventid
)
SELECT CASE WHEN take THEN n_eventid ELSE eventid END AS eventid,
  CASE WHEN take THEN n_iyear ELSE iyear END AS iyear,
  CASE WHEN take THEN n_imonth ELSE imonth END AS imonth,
  CASE WHEN take THEN n_iday ELSE iday END AS iday,
  CASE WHEN take THEN n_country_txt ELSE country_txt END AS country_txt,
  CASE WHEN take THEN n_region_txt ELSE region_txt END AS region_txt,
  CASE WHEN take THEN CAST(NULL AS VARCHAR) ELSE provstate END AS provstate,
  CASE WHEN take THEN CAST(NULL AS VARCHAR) ELSE city END AS city,
  CASE WHEN take THEN n_attacktype1_txt ELSE attacktype1_txt END AS attacktype1_txt,
  CASE WHEN take THEN CAST(NULL AS VARCHAR) ELSE targtype1_txt END AS targtype1_txt,
  CASE WHEN take THEN CAST(NULL AS VARCHAR) ELSE gname END AS gname,
  CASE WHEN take THEN CAST(NULL AS VARCHAR) ELSE weaptype1_txt END AS weaptype1_txt,
  CASE WHEN take THEN n_nkill ELSE nkill END AS nkill,
  CASE WHEN take THEN n_nwound ELSE nwound END AS nwound,
  CASE WHEN take THEN CASE
    WHEN regexp_full_match(n_timestamp, '\d{4}-\d{2}-\d{2}')
      THEN timezone('UTC', try_strptime(n_timestamp, '%Y-%m-%d'))
    WHEN regexp_full_match(n_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN timezone('UTC', try_strptime(n_timestamp, '%Y-%m-%d %H:%M:%S'))
    WHEN regexp_full_match(n_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      THEN timezone('UTC', try_strptime(substr(n_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(coalesce(nullif(substr(n_timestamp, 21), ''), '0'), 6, '0') AS BIGINT)))
    WHEN regexp_full_match(n_timestamp, '[0-9]{1,15}')
      THEN timezone('UTC', make_timestamp(CAST(n_timestamp AS BIGINT) * 1000))
  END ELSE CASE
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}')
      THEN timezone('UTC', try_strptime(timestamp, '%Y-%m-%d'))
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN timezone('UTC', try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'))
    WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      THEN timezone('UTC', try_strptime(substr(timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(coalesce(nullif(substr(timestamp, 21), ''), '0'), 6, '0') AS BIGINT)))
    WHEN regexp_full_match(timestamp, '[0-9]{1,15}')
      THEN timezone('UTC', make_timestamp(CAST(timestamp AS BIGINT) * 1000))
  END END AS timestamp,
  CASE WHEN take THEN CAST(NULL AS STRUCT(lat DOUBLE, lon DOUBLE)) ELSE location END AS location,
  CASE WHEN take THEN CAST(NULL AS VARCHAR) ELSE summary END AS summary,
  CASE WHEN take THEN CAST(NULL AS BOOLEAN) ELSE success END AS success,
  CASE WHEN take THEN CAST(NULL AS BOOLEAN) ELSE suicide END AS suicide,
  CASE WHEN take THEN CAST(NULL AS BOOLEAN) ELSE extended END AS extended,
  CASE WHEN take THEN 'topic' ELSE 'index' END AS source
FROM joined
