-- tokenize_stopwords: DuckDB SQL over the incident tables registered as views.
SELECT eventid, 'country_txt' AS field, list_filter(regexp_extract_all(lower(country_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)) AS tokens FROM incident_docs WHERE country_txt IS NOT NULL
UNION ALL
SELECT eventid, 'region_txt' AS field, list_filter(regexp_extract_all(lower(region_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)) AS tokens FROM incident_docs WHERE region_txt IS NOT NULL
UNION ALL
SELECT eventid, 'attacktype1_txt' AS field, list_filter(regexp_extract_all(lower(attacktype1_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)) AS tokens FROM incident_docs WHERE attacktype1_txt IS NOT NULL
UNION ALL
SELECT eventid, 'summary' AS field, list_filter(regexp_extract_all(lower(summary), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)) AS tokens FROM incident_docs WHERE summary IS NOT NULL
