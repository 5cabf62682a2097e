-- message_field_inventory: DuckDB SQL over the incident tables registered as views.
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM incident_messages
),
texts AS (SELECT "partition", "offset", decode(value) AS v FROM records),
valid AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS j0 FROM texts),
objs AS (SELECT "partition", "offset", j0 AS v FROM valid WHERE json_type(j0) = 'OBJECT'),
keys AS (SELECT "partition", "offset", unnest(list_distinct(json_keys(v))) AS field FROM objs)
SELECT field, count(*) AS records, list_contains(['eventid', 'iyear', 'imonth', 'iday', 'country_txt', 'region_txt', 'attacktype1_txt', 'nkill', 'nwound', 'timestamp'], field) AS declared FROM keys GROUP BY field
