-- terms_by_country: DuckDB SQL over the incident tables registered as views.
WITH g AS (SELECT country_txt, count(*) AS doc_count FROM incident_docs WHERE country_txt IS NOT NULL GROUP BY country_txt),
kept AS (SELECT *, CAST(row_number() OVER (ORDER BY doc_count DESC, country_txt) AS INTEGER) AS rank FROM g
  ORDER BY doc_count DESC, country_txt LIMIT 10)
SELECT country_txt, doc_count, rank,
  (SELECT sum(doc_count) FROM g)::BIGINT - (SELECT sum(doc_count) FROM kept)::BIGINT AS other_doc_count
FROM kept ORDER BY rank
