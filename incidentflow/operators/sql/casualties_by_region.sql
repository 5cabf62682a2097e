-- casualties_by_region: DuckDB SQL over the incident tables registered as views.
WITH docs AS (SELECT *, (coalesce(CAST(nkill AS BIGINT), 0) + coalesce(CAST(nwound AS BIGINT), 0)) AS cas FROM incident_docs),
totals AS (SELECT region_txt, CAST(sum(cas) AS BIGINT) AS total FROM docs
  WHERE region_txt IS NOT NULL GROUP BY region_txt)
SELECT region_txt, total, CAST(row_number() OVER (ORDER BY total DESC, region_txt) AS INTEGER) AS rank
FROM totals ORDER BY rank
