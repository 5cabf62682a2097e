-- tokenize: DuckDB SQL over the incident tables registered as views.
SELECT eventid, 'provstate' AS field, regexp_extract_all(lower(provstate), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') AS tokens FROM incident_docs WHERE provstate IS NOT NULL
UNION ALL
SELECT eventid, 'city' AS field, regexp_extract_all(lower(city), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') AS tokens FROM incident_docs WHERE city IS NOT NULL
UNION ALL
SELECT eventid, 'targtype1_txt' AS field, regexp_extract_all(lower(targtype1_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') AS tokens FROM incident_docs WHERE targtype1_txt IS NOT NULL
UNION ALL
SELECT eventid, 'gname' AS field, regexp_extract_all(lower(gname), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') AS tokens FROM incident_docs WHERE gname IS NOT NULL
UNION ALL
SELECT eventid, 'weaptype1_txt' AS field, regexp_extract_all(lower(weaptype1_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') AS tokens FROM incident_docs WHERE weaptype1_txt IS NOT NULL
