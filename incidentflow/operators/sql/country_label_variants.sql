-- country_label_variants: DuckDB SQL over the incident tables registered as views.
WITH lines AS (
  SELECT * FROM incident_csv_rows
  WHERE regexp_extract(src_file, '[^/]*$') = 'gtd.csv'
),
v AS (
  SELECT lower(regexp_replace(country_txt, '^\s+|\s+$', '', 'g')) AS normal, country_txt AS variant, count(*) AS lines
  FROM lines WHERE country_txt IS NOT NULL AND regexp_replace(country_txt, '^\s+|\s+$', '', 'g') <> '' GROUP BY 1, 2
)
SELECT normal, variant, lines FROM v
WHERE normal IN (SELECT normal FROM v GROUP BY normal HAVING count(*) >= 2)
