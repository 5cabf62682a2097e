-- document_token_counts: DuckDB SQL over the incident tables registered as views.
SELECT doc_id, CAST(len(toks) AS BIGINT) AS tokens, CAST(len(list_distinct(toks)) AS BIGINT) AS distinct_tokens
FROM (SELECT doc_id, list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'], t)) AS toks FROM documents)
