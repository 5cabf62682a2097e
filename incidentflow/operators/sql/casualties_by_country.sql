-- casualties_by_country: DuckDB SQL over the incident tables registered as views.
WITH sums AS (
  SELECT country_txt, count(*) AS incidents,
    CAST(sum(coalesce(CAST(nkill AS BIGINT), 0)) AS BIGINT) AS killed,
    CAST(sum(coalesce(CAST(nwound AS BIGINT), 0)) AS BIGINT) AS wounded
  FROM incident_docs WHERE country_txt IS NOT NULL GROUP BY country_txt
)
SELECT country_txt, incidents, killed, wounded, killed + wounded AS casualties,
  CAST(row_number() OVER (ORDER BY killed + wounded DESC, country_txt) AS INTEGER) AS rank
FROM sums ORDER BY rank
