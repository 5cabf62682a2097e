-- search_hit_counts: DuckDB SQL over the incident tables registered as views.
WITH fields AS (
  SELECT eventid, 'country_txt' AS field, list_filter(regexp_extract_all(lower(country_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)) AS toks, country_txt AS value FROM incident_docs
  UNION ALL
  SELECT eventid, 'region_txt' AS field, list_filter(regexp_extract_all(lower(region_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)) AS toks, region_txt AS value FROM incident_docs
  UNION ALL
  SELECT eventid, 'provstate' AS field, regexp_extract_all(lower(provstate), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') AS toks, provstate AS value FROM incident_docs
  UNION ALL
  SELECT eventid, 'city' AS field, regexp_extract_all(lower(city), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') AS toks, city AS value FROM incident_docs
  UNION ALL
  SELECT eventid, 'attacktype1_txt' AS field, list_filter(regexp_extract_all(lower(attacktype1_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)) AS toks, attacktype1_txt AS value FROM incident_docs
  UNION ALL
  SELECT eventid, 'targtype1_txt' AS field, regexp_extract_all(lower(targtype1_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') AS toks, targtype1_txt AS value FROM incident_docs
  UNION ALL
  SELECT eventid, 'gname' AS field, regexp_extract_all(lower(gname), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') AS toks, gname AS value FROM incident_docs
  UNION ALL
  SELECT eventid, 'weaptype1_txt' AS field, regexp_extract_all(lower(weaptype1_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') AS toks, weaptype1_txt AS value FROM incident_docs
  UNION ALL
  SELECT eventid, 'summary' AS field, list_filter(regexp_extract_all(lower(summary), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)) AS toks, NULL AS value FROM incident_docs
),
reqs AS (
  SELECT request_id, lower(field) AS field, lower(mode) AS mode, query FROM search_requests
),
qtok AS (
  SELECT request_id, field, mode, query,
    CASE WHEN field IN ('country_txt', 'region_txt', 'attacktype1_txt', 'summary')
         THEN list_filter(regexp_extract_all(lower(query), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)) ELSE regexp_extract_all(lower(query), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*') END AS qt
  FROM reqs
),
hits AS (
  SELECT q.request_id, count(*) AS hits
  FROM qtok q JOIN fields f ON f.field = q.field
  WHERE (q.mode = 'match' AND len(list_intersect(f.toks, q.qt)) > 0)
     OR (q.mode = 'term' AND q.field <> 'summary' AND f.value = q.query)
  GROUP BY q.request_id
)
SELECT r.request_id, coalesce(h.hits, 0) AS hits
FROM search_requests r LEFT JOIN hits h USING (request_id)
