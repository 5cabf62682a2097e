-- text_match: DuckDB SQL over the incident tables registered as views.
SELECT eventid FROM incident_docs
WHERE len(list_intersect(list_filter(regexp_extract_all(lower(country_txt), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)), list_filter(regexp_extract_all(lower('Republic'), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)))) > 0
