-- requires: census_rows
-- One current population per county from the appended census rows (DuckDB dialect).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state_fips, county_fips
                               ORDER BY fetched_at DESC, population DESC, name ASC, payload_id ASC) AS rn
  FROM census_rows
),
replies AS (SELECT state_fips, county_fips, count(DISTINCT payload_id) AS replies FROM census_rows GROUP BY ALL)
SELECT r.state_fips, r.county_fips, r.state_fips || r.county_fips AS county_fips5, r.name, r.population,
       r.payload_id, replies.replies::BIGINT AS replies
FROM ranked r JOIN replies USING (state_fips, county_fips) WHERE rn = 1
