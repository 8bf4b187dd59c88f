-- requires: clean_registry
-- Clean providers whose county lies outside their practice state (DuckDB dialect).
WITH cs AS (SELECT fipscounty, list(DISTINCT state) AS states, min(state) AS county_state
            FROM county_fips_names GROUP BY fipscounty)
SELECT p.npi, p.provider_state, p.county_fips, cs.county_state
FROM clean_registry p JOIN cs ON cs.fipscounty = p.county_fips
WHERE p.provider_state IS NOT NULL AND NOT list_contains(cs.states, upper(trim(p.provider_state)))
