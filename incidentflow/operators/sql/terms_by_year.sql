-- terms_by_year: DuckDB SQL over the incident tables registered as views.
WITH g AS (SELECT iyear, count(*) AS doc_count FROM incident_docs WHERE iyear IS NOT NULL GROUP BY iyear),
kept AS (SELECT *, CAST(row_number() OVER (ORDER BY doc_count DESC, iyear) AS INTEGER) AS rank FROM g
  ORDER BY doc_count DESC, iyear LIMIT 50)
SELECT iyear, doc_count, rank,
  (SELECT sum(doc_count) FROM g)::BIGINT - (SELECT sum(doc_count) FROM kept)::BIGINT AS other_doc_count
FROM kept ORDER BY rank
