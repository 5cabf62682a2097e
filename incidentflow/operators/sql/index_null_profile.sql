-- index_null_profile: DuckDB SQL over the incident tables registered as views.
SELECT 'eventid' AS field, count(*) FILTER (WHERE eventid IS NULL) AS nulls, count(*) FILTER (WHERE eventid = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'iyear' AS field, count(*) FILTER (WHERE iyear IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'imonth' AS field, count(*) FILTER (WHERE imonth IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'iday' AS field, count(*) FILTER (WHERE iday IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'country_txt' AS field, count(*) FILTER (WHERE country_txt IS NULL) AS nulls, count(*) FILTER (WHERE country_txt = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'region_txt' AS field, count(*) FILTER (WHERE region_txt IS NULL) AS nulls, count(*) FILTER (WHERE region_txt = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'provstate' AS field, count(*) FILTER (WHERE provstate IS NULL) AS nulls, count(*) FILTER (WHERE provstate = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'city' AS field, count(*) FILTER (WHERE city IS NULL) AS nulls, count(*) FILTER (WHERE city = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'attacktype1_txt' AS field, count(*) FILTER (WHERE attacktype1_txt IS NULL) AS nulls, count(*) FILTER (WHERE attacktype1_txt = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'targtype1_txt' AS field, count(*) FILTER (WHERE targtype1_txt IS NULL) AS nulls, count(*) FILTER (WHERE targtype1_txt = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'gname' AS field, count(*) FILTER (WHERE gname IS NULL) AS nulls, count(*) FILTER (WHERE gname = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'weaptype1_txt' AS field, count(*) FILTER (WHERE weaptype1_txt IS NULL) AS nulls, count(*) FILTER (WHERE weaptype1_txt = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'nkill' AS field, count(*) FILTER (WHERE nkill IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'nwound' AS field, count(*) FILTER (WHERE nwound IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'timestamp' AS field, count(*) FILTER (WHERE timestamp IS NULL) AS nulls, count(*) FILTER (WHERE timestamp = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'location' AS field, count(*) FILTER (WHERE location IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'summary' AS field, count(*) FILTER (WHERE summary IS NULL) AS nulls, count(*) FILTER (WHERE summary = '') AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'success' AS field, count(*) FILTER (WHERE success IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'suicide' AS field, count(*) FILTER (WHERE suicide IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'extended' AS field, count(*) FILTER (WHERE extended IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS docs FROM incident_docs
UNION ALL
SELECT 'processed_timestamp' AS field, count(*) FILTER (WHERE processed_timestamp IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS docs FROM incident_docs
