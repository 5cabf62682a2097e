-- eventid_versions: DuckDB SQL over the incident tables registered as views.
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
)
SELECT eventid, count(*) AS records,
  count(DISTINCT struct_pack(iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill, nwound)) AS versions,
  min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM decoded WHERE eventid IS NOT NULL AND eventid <> ''
GROUP BY eventid HAVING count(*) >= 2
