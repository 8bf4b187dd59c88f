-- Validated county population rows of every good saved census reply (DuckDB dialect).
WITH payloads AS (
  SELECT payload_id, fetched_at,
         CASE WHEN http_status = 200 AND json_valid(body) THEN from_json(body, '[["VARCHAR"]]') END AS m
  FROM census_payloads
),
good AS (
  SELECT payload_id, fetched_at, m,
         list_position(m[1], 'NAME') AS i_name, list_position(m[1], 'B01001_001E') AS i_pop,
         list_position(m[1], 'state') AS i_state, list_position(m[1], 'county') AS i_county
  FROM payloads
  WHERE m IS NOT NULL AND len(m) >= 1
    AND list_contains(m[1], 'NAME') AND list_contains(m[1], 'B01001_001E')
    AND list_contains(m[1], 'state') AND list_contains(m[1], 'county')
),
census_raw AS (
  SELECT payload_id, fetched_at, r[i_name] AS name,
         CASE WHEN regexp_full_match(r[i_pop], '[+-]?[0-9]+') THEN TRY_CAST(r[i_pop] AS INTEGER) END AS population,
         r[i_state] AS state_fips, r[i_county] AS county_fips
  FROM (SELECT *, unnest(m[2:]) AS r FROM good)
),
census_stripped AS (
  SELECT payload_id, fetched_at,
         regexp_replace(name, '^[\t\n\v\f\r\x{85}\p{Z}]+|[\t\n\v\f\r\x{85}\p{Z}]+$', '', 'g') AS name, population,
         regexp_replace(state_fips, '^[\t\n\v\f\r\x{85}\p{Z}]+|[\t\n\v\f\r\x{85}\p{Z}]+$', '', 'g') AS state_fips,
         regexp_replace(county_fips, '^[\t\n\v\f\r\x{85}\p{Z}]+|[\t\n\v\f\r\x{85}\p{Z}]+$', '', 'g') AS county_fips
  FROM census_raw
  WHERE name IS NOT NULL AND population IS NOT NULL AND state_fips IS NOT NULL AND county_fips IS NOT NULL
),
census_rows AS (
  SELECT * FROM census_stripped
  WHERE NOT regexp_matches(name, '[\t\n\r]') AND NOT regexp_matches(state_fips, '[\t\n\r]')
    AND NOT regexp_matches(county_fips, '[\t\n\r]')
)
SELECT payload_id, fetched_at, name, population, state_fips, county_fips FROM census_rows
