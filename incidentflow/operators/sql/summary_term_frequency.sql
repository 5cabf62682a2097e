-- summary_term_frequency: DuckDB SQL over the incident tables registered as views.
WITH t AS (
  SELECT eventid, unnest(list_filter(regexp_extract_all(lower(summary), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t))) AS term FROM incident_docs WHERE summary IS NOT NULL
)
SELECT term, count(DISTINCT eventid) AS docs, count(*) AS occurrences FROM t GROUP BY term
