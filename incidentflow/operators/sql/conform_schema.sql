-- conform_schema: DuckDB SQL over the incident tables registered as views.
WITH lines AS (
  SELECT * FROM incident_csv_rows
  WHERE regexp_extract(src_file, '[^/]*$') = 'gtd.csv'
)
SELECT src_file, src_line, eventid,
  CASE WHEN iyear IS NULL OR iyear = '' THEN NULL WHEN regexp_full_match(iyear, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(iyear, '[+-]?[0-9]+') AS INTEGER) END AS iyear,
  CASE WHEN imonth IS NULL OR imonth = '' THEN NULL WHEN regexp_full_match(imonth, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(imonth, '[+-]?[0-9]+') AS INTEGER) END AS imonth,
  CASE WHEN iday IS NULL OR iday = '' THEN NULL WHEN regexp_full_match(iday, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(iday, '[+-]?[0-9]+') AS INTEGER) END AS iday,
  country_txt, region_txt, provstate, city, attacktype1_txt, targtype1_txt, gname, weaptype1_txt,
  CASE WHEN nkill IS NULL OR nkill = '' THEN NULL WHEN regexp_full_match(nkill, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(nkill, '[+-]?[0-9]+') AS INTEGER) END AS nkill,
  CASE WHEN nwound IS NULL OR nwound = '' THEN NULL WHEN regexp_full_match(nwound, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(nwound, '[+-]?[0-9]+') AS INTEGER) END AS nwound,
  CASE WHEN NOT (coalesce(latitude, '') = '' AND coalesce(longitude, '') = '') THEN CASE WHEN CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END BETWEEN -90 AND 90 AND CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END BETWEEN -180 AND 180 THEN struct_pack(lat := CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END, lon := CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END END AS location,
  summary,
  CASE WHEN lower(regexp_replace(success, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN lower(regexp_replace(success, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'f', 'no', 'n') THEN false END AS success,
  CASE WHEN lower(regexp_replace(suicide, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN lower(regexp_replace(suicide, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'f', 'no', 'n') THEN false END AS suicide,
  CASE WHEN lower(regexp_replace(extended, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN lower(regexp_replace(extended, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'f', 'no', 'n') THEN false END AS extended,
  ((iyear IS NOT NULL AND iyear <> '' AND (CASE WHEN iyear IS NULL OR iyear = '' THEN NULL WHEN regexp_full_match(iyear, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(iyear, '[+-]?[0-9]+') AS INTEGER) END) IS NULL) OR (imonth IS NOT NULL AND imonth <> '' AND (CASE WHEN imonth IS NULL OR imonth = '' THEN NULL WHEN regexp_full_match(imonth, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(imonth, '[+-]?[0-9]+') AS INTEGER) END) IS NULL) OR (iday IS NOT NULL AND iday <> '' AND (CASE WHEN iday IS NULL OR iday = '' THEN NULL WHEN regexp_full_match(iday, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(iday, '[+-]?[0-9]+') AS INTEGER) END) IS NULL) OR (nkill IS NOT NULL AND nkill <> '' AND (CASE WHEN nkill IS NULL OR nkill = '' THEN NULL WHEN regexp_full_match(nkill, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(nkill, '[+-]?[0-9]+') AS INTEGER) END) IS NULL) OR (nwound IS NOT NULL AND nwound <> '' AND (CASE WHEN nwound IS NULL OR nwound = '' THEN NULL WHEN regexp_full_match(nwound, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_extract(nwound, '[+-]?[0-9]+') AS INTEGER) END) IS NULL) OR (success IS NOT NULL AND success <> '' AND (CASE WHEN lower(regexp_replace(success, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN lower(regexp_replace(success, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'f', 'no', 'n') THEN false END) IS NULL) OR (suicide IS NOT NULL AND suicide <> '' AND (CASE WHEN lower(regexp_replace(suicide, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN lower(regexp_replace(suicide, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'f', 'no', 'n') THEN false END) IS NULL) OR (extended IS NOT NULL AND extended <> '' AND (CASE WHEN lower(regexp_replace(extended, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 't', 'yes', 'y') THEN true WHEN lower(regexp_replace(extended, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'f', 'no', 'n') THEN false END) IS NULL) OR (NOT (coalesce(latitude, '') = '' AND coalesce(longitude, '') = '') AND (CASE WHEN CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END BETWEEN -90 AND 90 AND CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END BETWEEN -180 AND 180 THEN struct_pack(lat := CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END, lon := CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) IS NULL)) AS rejected
FROM lines
